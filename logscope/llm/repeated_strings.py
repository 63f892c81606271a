"""Removes byte strings that occur earlier in the corpus, found in a sampled suffix array.

1. Every string of ``LENGTH`` bytes is represented by one place inside it: where
   the hash of the next ``SEED`` bytes is least. The place depends on the string
   alone, so equal strings have it at the same offset, and neighbouring strings
   mostly share it. Only suffixes that start at such places are indexed.
2. They are dealt out by their first bytes and sorted. With the lengths of common
   prefixes, one scan with a stack finds all intervals of the common-prefix tree.
3. The occurrences in an interval are told apart by the bytes to their left, again
   as intervals. Each such group is a maximal repeat with its occurrences; all but
   the earliest lose the strings that it covers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.text import mix, prepare, sorted_groups

LENGTH = 100             # bytes of a repeated string
SEED = 16                # bytes that decide where a string is represented
BEFORE = LENGTH - SEED   # most bytes of a string before that place
BLOCK_BYTES = 1 << 22    # text that is sampled at a time
PART_SUFFIXES = 120_000  # suffixes that are sorted at a time
PLACE_BITS = 23          # enough for the places in a block
NOTHING = np.uint8(255)  # fills rows of bytes, as UTF-8 has no such byte
_PACKER = pa.Codec("zstd", compression_level=6)
_PRIME = 0x9E3779B97F4A7C15

PART_DDL = "part int, ids binary, hashes binary, suffixes binary, bytes binary, size int, found binary"
SUFFIX = np.dtype([("document", "<i4"), ("at", "<i4"), ("left", "u1"), ("right", "u1")])
RANGE = np.dtype([("document", "<i4"), ("start", "<i4"), ("end", "<i4")])


def shrunk(data: bytes) -> bytes:
    """The bytes as they are shuffled."""
    return _PACKER.compress(data, asbytes=True)


def restored(data: bytes, size: int) -> bytes:
    """The ``size`` bytes that were shrunk."""
    return _PACKER.decompress(data, int(size), asbytes=True) if size else b""


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED`` bytes from each place on."""
    power = lambda width: np.uint64(pow(_PRIME, width, 1 << 64))
    sums = data.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < SEED:  # a power of two
        sums = sums[:-width] * power(width) + sums[width:]
        width *= 2
    return mix(sums)


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:])


def sample(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places that represent the strings within the given texts: place, first and last string's start, and the hash there."""
    hashes = seed_hashes(data)
    places = np.arange(len(hashes), dtype=np.uint64)
    least = least_ahead(hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places, BEFORE + 1)
    sizes = np.maximum(ends - starts - LENGTH + 1, 0)
    strings = np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    place = (least[strings] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1 if len(first) else first
    return place[first], strings[first], strings[last], hashes[place[first]]


def surroundings(data: np.ndarray, place: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``left`` bytes before and ``right`` bytes from each place on, in rows around a common column, and which ones are set."""
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + LENGTH)[place]
    held = _held(left, right)
    return np.where(held, rows, NOTHING), held


def _held(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    column = np.arange(-BEFORE, LENGTH, dtype=np.int16)
    return (column >= -left[:, None].astype(np.int16)) & (column < right[:, None].astype(np.int16))


def later_copies(rows: np.ndarray, suffixes: np.ndarray, order: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which suffixes have an earlier one with all the same surroundings."""
    by_hash = np.lexsort((order, suffixes["right"], suffixes["left"], hashes))
    same = np.zeros(len(rows), bool)
    a, b = by_hash[:-1], by_hash[1:]
    near = np.flatnonzero((hashes[a] == hashes[b]) & (suffixes["left"][a] == suffixes["left"][b]) & (suffixes["right"][a] == suffixes["right"][b]))
    equal = (rows[a[near]] == rows[b[near]]).all(axis=1)
    same[near[equal] + 1] = True
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(rows))))
    later = np.zeros(len(rows), bool)
    later[by_hash] = same & (order[by_hash] > order[by_hash[first]])
    return later


def intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals (first, last, length) of a sorted list whose members share ``length`` >= ``least``.

    ``common[i]`` is what members i and i + 1 share. Each interval is as long as it can be.
    """
    stack: list[tuple[int, int]] = []  # (first member, length), lengths rise
    for i, length in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][1] > length:
            first, shared = stack.pop()
            yield first, i, shared
        if length >= least and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def _shared(a: int, b: int, width: int) -> int:
    """Leading bytes that two numbers of ``width`` bytes share."""
    return width - ((a ^ b).bit_length() + 7) // 8


def maximal_repeats(
    common: np.ndarray, befores: list[bytes], lefts: list[int], times: list[int]
) -> Iterator[tuple[int, int, list[int]]]:
    """Maximal repeats of ``LENGTH`` bytes and more: bytes before the place, bytes from it on, and the occurrences.

    ``common`` holds the common prefixes of neighbours in the suffix array;
    ``befores`` the bytes before each suffix, nearest first, of which ``lefts``
    count; ``times`` their order in the corpus. Intervals come from the inside out.
    An occurrence that shares all that it has with an earlier one is left to it
    further out, so that many copies don't come again in every interval around them.
    """
    numbers: dict[int, int] = {}
    standing: list[int] = []
    seen = 0
    for first, last, right in intervals(common.tolist(), SEED):
        standing.extend(range(seen, last + 1))
        seen = last + 1
        mine = bisect_left(standing, first)
        members = sorted(standing[mine:], key=befores.__getitem__)
        for i in members:
            if i not in numbers:
                numbers[i] = int.from_bytes(befores[i])
        before = [
            min(_shared(numbers[i], numbers[j], BEFORE), lefts[i], lefts[j]) for i, j in zip(members, members[1:])]
        covered, group, reached = set(), [], 0
        for start, end, left in intervals(before, LENGTH - right):
            group.extend(range(reached, end + 1))
            reached = end + 1
            at = bisect_left(group, start)
            occurrences = [members[j] for j in group[at:]]
            yield left, right, occurrences
            earliest = min(group[at:], key=lambda j: times[members[j]])
            covered.update(i for i in occurrences if left >= lefts[i] and i != members[earliest])
            group[at:] = [earliest]
        if covered:
            standing[mine:] = [i for i in standing[mine:] if i not in covered]


def repeated_ranges(rows: np.ndarray, suffixes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranges of bytes in the suffixes' documents that are covered by strings which start earlier in ``order``."""
    words = np.ascontiguousarray(rows[:, BEFORE : BEFORE + SEED]).view("<u8")
    seeds = mix(words[:, 0] * np.uint64(_PRIME) + words[:, 1])
    _, group, sizes = np.unique(seeds, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(sizes[group] > 1)  # the others have no partner
    rows, suffixes, order, seeds = rows[shared], suffixes[shared], order[shared], seeds[shared]

    later = later_copies(rows, suffixes, order, mix(seeds + np.ascontiguousarray(rows[:, :8]).view("<u8")[:, 0]))
    whole = suffixes[later]
    found = [(whole["document"], whole["at"] - whole["left"], whole["at"] + whole["right"])]
    rows, suffixes, order = rows[~later], suffixes[~later], order[~later]

    after = np.ascontiguousarray(rows[:, BEFORE:])
    by_suffix = np.argsort(after.view(f"S{LENGTH}").ravel(), kind="stable")
    after, suffixes, order = after[by_suffix], suffixes[by_suffix], order[by_suffix]
    differ = after[1:] != after[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH) if len(after) > 1 else np.empty(0, np.int64)
    common = np.minimum(common, np.minimum(suffixes["right"][1:], suffixes["right"][:-1]))

    nearest_first = np.ascontiguousarray(rows[by_suffix, BEFORE - 1 :: -1]).tobytes()
    befores = [nearest_first[i : i + BEFORE] for i in range(0, len(nearest_first), BEFORE)]
    times = order.tolist()
    places, starts, ends = [], [], []
    for left, right, members in maximal_repeats(common, befores, suffixes["left"].tolist(), times):
        earliest = min(map(times.__getitem__, members))
        for i in members:
            if times[i] > earliest:
                places.append(i)
                starts.append(left)
                ends.append(right)
    one = suffixes[np.array(places, np.int64)]
    found.append((one["document"], one["at"] - np.array(starts, np.int32), one["at"] + np.array(ends, np.int32)))
    out = np.empty(sum(len(f[0]) for f in found), RANGE)
    for name, column in zip(RANGE.names, zip(*found)):
        out[name] = np.concatenate(column)
    return out


def _order(ids: np.ndarray, hashes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """A number for each suffix that rises with document and place; rows with equal id and text are one document."""
    by_key = np.lexsort((hashes, ids))
    new = np.concatenate([[True], (np.diff(ids[by_key]) != 0) | (np.diff(hashes[by_key]) != 0)])[: len(ids)]
    rank = np.empty(len(ids), np.int64)
    rank[by_key] = np.cumsum(new)
    return rank[suffixes["document"]] << 32 | suffixes["at"]


def _block_parts(texts: list[tuple[int, int, int, bytes]], parts: int) -> Iterator[tuple]:
    """The block's suffixes, dealt out by their first bytes. ``texts`` are (id, hash, offset in the document, bytes)."""
    ids, hashes, offsets = (np.array(column, np.int64) for column in list(zip(*texts))[:3])
    sizes = np.array([len(t[3]) for t in texts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(t[3] for t in texts), np.uint8)
    if len(data) < LENGTH:
        return
    place, first, last, seeds = sample(data, ends - sizes, ends)
    suffixes = np.empty(len(place), SUFFIX)
    suffixes["document"] = np.searchsorted(ends, place, "right")
    suffixes["at"] = place - (ends - sizes)[suffixes["document"]] + offsets[suffixes["document"]]
    suffixes["left"], suffixes["right"] = place - first, last + LENGTH - place
    rows, held = surroundings(data, place, suffixes["left"], suffixes["right"])

    # Copies within the block are settled here, so that a text with many copies doesn't gather in one part.
    outside = np.ascontiguousarray(rows[:, :8]).view("<u8")[:, 0] + np.ascontiguousarray(rows[:, -8:]).view("<u8")[:, 0]
    later = later_copies(rows, suffixes, _order(ids, hashes, suffixes), mix(seeds + outside))
    spread = mix(seeds ^ np.uint64(_PRIME))  # the chosen places have small hashes
    part = ((spread >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for number in np.unique(part).tolist():
        mine = order[bounds[number] : bounds[number + 1]]
        documents, numbers = np.unique(suffixes["document"][mine], return_inverse=True)
        own = suffixes[mine]
        own["document"] = numbers
        settled, kept = own[later[mine]], own[~later[mine]]
        ranges = np.empty(len(settled), RANGE)
        ranges["document"] = settled["document"]
        ranges["start"], ranges["end"] = settled["at"] - settled["left"], settled["at"] + settled["right"]
        mine = mine[~later[mine]]
        content = rows[mine][held[mine]].tobytes()
        yield (number, ids[documents].tobytes(), hashes[documents].tobytes(), kept.tobytes(),
               shrunk(content), len(content), ranges.tobytes())


def _suffixes(documents: DataFrame, parts: int) -> DataFrame:
    """Sampled suffixes of all documents, packed by part."""
    names = [field.split()[0] for field in PART_DDL.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, bytes]]:
        for batch in batches:
            for key, digest, text in zip(*(column.to_pylist() for column in batch.columns)):
                for at in range(0, max(len(text) - LENGTH + 1, 0), BLOCK_BYTES):
                    yield key, digest, at, text[at : at + BLOCK_BYTES + LENGTH - 1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(texts):
            found = list(_block_parts(texts, parts))
            if found:
                kinds = [pa.int32(), *[pa.binary()] * 4, pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

        texts, size = [], 0
        for piece in pieces(batches):
            if texts and size + len(piece[3]) > BLOCK_BYTES:
                yield from rows(texts)
                texts, size = [], 0
            texts.append(piece)
            size += len(piece[3])
        if texts:
            yield from rows(texts)

    return documents.mapInArrow(pack, PART_DDL)


def _ranges(packed: DataFrame) -> DataFrame:
    """Repeated ranges of each document, one row for each part that has some."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, hashes, suffixes, content, sizes, found in sorted_groups(batches):
            first = np.cumsum([0, *(len(i) // 8 for i in ids)])
            unpack = lambda values, kind: [np.frombuffer(v, kind).copy() for v in values]
            ids, hashes = (np.concatenate(unpack(column, "<i8")) for column in (ids, hashes))
            suffixes, found = unpack(suffixes, SUFFIX), unpack(found, RANGE)
            for column in (suffixes, found):
                for values, offset in zip(column, first.tolist()):
                    values["document"] += offset
            suffixes = np.concatenate(suffixes)
            held = _held(suffixes["left"], suffixes["right"])
            rows = np.full(held.shape, NOTHING)
            rows[held] = np.frombuffer(b"".join(
                restored(c, size) for c, size in zip(content, sizes)), np.uint8)
            ranges = np.concatenate([*found, repeated_ranges(rows, suffixes, _order(ids, hashes, suffixes))])
            if not len(ranges):
                continue
            ranges = ranges[np.argsort(ranges["document"], kind="stable")]
            starts = np.flatnonzero(np.diff(ranges["document"], prepend=-1))
            documents = ranges["document"][starts]
            spans = np.stack([ranges["start"], ranges["end"]], axis=1).astype("<i4")
            packed_spans = [s.tobytes() for s in np.split(spans, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[documents]), pa.array(hashes[documents]), pa.array(packed_spans, pa.binary())], ["id", "hash", "spans"])

    return packed.repartition("part").sortWithinPartitions("part").mapInArrow(scan, "id long, hash long, spans binary")


def merged(spans: np.ndarray) -> np.ndarray:
    """Maximal runs covered by the (start, end) rows; runs that touch are one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reached = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reached[:-1]])[: len(spans)])
    return np.stack([spans[new, 0], np.append(reached[new[1:] - 1], reached[-1:])], axis=1)


def remove_repeated_strings(documents: DataFrame, key_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the bytes covered by strings of ``LENGTH`` bytes that also start earlier.

    Earlier means in a document with a smaller key, or further left in the same
    one. Columns: the key, ``n_bytes``, ``removed`` (ranges of removed bytes as
    start and end) and ``kept`` (the remaining bytes; a cut can divide a
    character). Strings are compared as they stand in the input. A null text is
    an empty one. Rows without a key come before all others. Repeated rows are one
    document and get the same result; different texts with one key are ordered by a hash.
    """
    prepare(documents.sparkSession)
    rows = documents.select(
        F.col(key_column).cast("long").alias("key"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumns({"id": F.coalesce("key", F.lit(-(1 << 63))), "hash": F.xxhash64("text")})
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, round(2 * size / (BEFORE + 2) / PART_SUFFIXES))  # there are about two places in BEFORE + 2 bytes

    @F.arrow_udf("binary")
    def shrink(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(shrunk, texts.to_pylist())), pa.binary())

    @F.arrow_udf("struct<removed:array<struct<start:int,end:int>>, kept:binary>")
    def cut(texts: pa.Array, sizes: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept = [], []
        for packed, size, found in zip(texts.to_pylist(), sizes.to_pylist(), spans.to_pylist()):
            text = restored(packed, size)
            runs = merged(np.frombuffer(b"".join(found or []), "<i4").reshape(-1, 2)).tolist()
            removed.append([{"start": a, "end": b} for a, b in runs])
            edges = [0, *(edge for run in runs for edge in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(removed, kind), pa.array(kept, pa.binary())], ["removed", "kept"])

    spans = _ranges(_suffixes(rows.select("id", "hash", "text"), parts)).groupBy("id", "hash").agg(F.collect_list("spans").alias("spans"))
    packed = rows.select("key", "id", "hash", F.length("text").cast("long").alias("n_bytes"), shrink("text").alias("text"))
    return packed.join(spans, ["id", "hash"], "left").withColumn("cut", cut("text", "n_bytes", "spans")).select(
        F.col("key").alias(key_column), "n_bytes", "cut.removed", "cut.kept")
