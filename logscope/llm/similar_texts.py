"""Joins texts whose sets of word n-grams are similar (Jaccard), with Bayesian pruning.

1. One scan makes each text's set of n-grams into a hash of the whole set, which
   finds equal sets, and a row of MinHash values. Of equal sets one goes on.
2. Texts that agree on a band of MinHash values share a bucket. Within a bucket
   pairs are compared a few values at a time. The matches so far give the
   posterior probability that the pair reaches the threshold; below a tolerance
   the pair is dropped.
3. The n-gram sets of all remaining pairs are compared exactly, each pair in one
   of the buckets that it shares. Every text's links are counted there, and only
   pairs that connect texts anew are written: many copies of a text give rows that
   grow with their number, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.components import connected_components
from logscope.llm.text import prepare, sorted_groups, window_hashes, word_hashes, written

NGRAM_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-3       # posterior probability below which a pair is dropped
BANDS, BAND_ROWS = 21, 6
STEP = 18              # MinHash values compared at a time
BLOCK_ROWS = 500       # texts of a bucket that meet at once; larger buckets are split into blocks
MAX_BITMAP = 26        # binary logarithm of the most bits that tell which texts are compared: 8 MB
VALUES = BANDS * BAND_ROWS
_RANDOM = np.random.default_rng(11).integers(1, 1 << 63, (2, VALUES), np.uint64) | np.uint64(1)


def ngram_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; a shorter text is one n-gram."""
    hashes = word_hashes(text)
    return np.unique(window_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def min_hashes(ngrams: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set, as 32-bit integers."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(ngrams), 1024):  # stays in the processor's cache, also for long texts
        part = ngrams[at : at + 1024, None] * _RANDOM[0] + _RANDOM[1]
        np.minimum(least, part.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


@cache
def fewest_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After each number of compared values, how many must match for a pair to stay.

    With a uniform prior, m matches of n leave a Beta(m + 1, n - m + 1) posterior of the similarity.
    """
    grid, out = (np.arange(10_000) + 0.5) / 10_000, {}
    for n in range(STEP, VALUES + 1, STEP):
        m = np.arange(n + 1)[:, None]
        density = np.exp(m * np.log(grid) + (n - m) * np.log1p(-grid))
        reach = density[:, grid >= threshold].sum(axis=1) / density.sum(axis=1)
        out[n] = int(np.argmax(reach >= tolerance))
    return out


def likely_pairs(
    values: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs of rows (a, b) that survive all comparisons."""
    matches = np.zeros(len(a), np.int32)
    for n, fewest in fewest_matches(threshold, tolerance).items():
        part = values[:, n - STEP : n]
        matches += (part[a] == part[b]).sum(axis=1, dtype=np.int32)
        kept = matches >= fewest
        a, b, matches = a[kept], b[kept], matches[kept]
    return a, b


def own_pairs(buckets: np.ndarray, blocks: np.ndarray, bucket: int, i: int) -> np.ndarray:
    """Rows after ``i`` whose pair with it belongs to this cell.

    Texts can share several buckets, and the smallest one has the pair. A cell of
    two blocks has the pairs between them; those within a block have their own cell.
    """
    shared = np.where(buckets[i + 1 :] == buckets[i], buckets[i], np.iinfo(np.int64).max).min(axis=1)
    own = shared == bucket
    if blocks[0] >= 0:
        own &= blocks[i + 1 :] != blocks[i]
    return np.flatnonzero(own) + i + 1


def similar_pairs(
    values: np.ndarray, buckets: np.ndarray, blocks: np.ndarray, bucket: int, sets: list[np.ndarray],
    threshold: float, tolerance: float,
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Pairs of rows that connect all rows which similar pairs of the cell connect, and each row's similar pairs."""
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    numbers = None
    group, links, kept = np.arange(len(sets)), np.zeros(len(sets), np.int64), []
    for i in range(len(sets) - 1):
        others = own_pairs(buckets, blocks, bucket, i)
        others = likely_pairs(values, np.full(len(others), i), others, threshold, tolerance)[1]
        if not len(others):
            continue
        if numbers is None:  # n-grams of the cell, numbered
            distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            held = np.zeros(len(distinct), bool)
        mine = numbers[offsets[i] : offsets[i + 1]]
        held[mine] = True
        common = np.array([np.count_nonzero(held[numbers[offsets[j] : offsets[j + 1]]]) for j in others.tolist()])
        held[mine] = False
        others = others[common / (sizes[i] + sizes[others] - common) >= threshold]
        links[i] += len(others)
        links[others] += 1
        joined, at = np.unique(group[others], return_index=True)
        new = joined != group[i]
        kept += [(i, j) for j in others[at[new]].tolist()]
        if new.any():
            group[np.isin(group, joined[new])] = group[i]
    return kept, links


def _sketches(documents: DataFrame, key: str, text: str, width: int) -> DataFrame:
    kind = pa.struct([("whole", pa.binary()), ("values", pa.binary()), ("buckets", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<whole:binary, values:binary, buckets:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            ngrams = ngram_set(value, width)
            if not len(ngrams):
                rows.append(None)
                continue
            least = min_hashes(ngrams)
            bands = [xxhash.xxh64_intdigest(band.tobytes(), i) for i, band in enumerate(least.reshape(BANDS, -1))]
            rows.append({
                "whole": xxhash.xxh128_digest(ngrams.tobytes()), "values": least.tobytes(),
                "buckets": np.array(bands, np.uint64).view(np.int64),
            })
        return pa.array(rows, kind)

    rows = documents.select(F.col(key).alias("id"), sketch(F.col(text)).alias("s")).filter("id is not null")
    return written(rows.select("id", "s.whole", "s.values", "s.buckets"), "sketches")


def _cells(texts: DataFrame) -> DataFrame:
    """The members of every bucket with several texts, dealt into cells of at most two blocks.

    ``block`` is a member's block in a cell of two, and -1 in a cell of one.
    """
    members = texts.select("id", F.explode("buckets").alias("bucket"))
    shared = (
        members.groupBy("bucket").agg(F.count("*").alias("size"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("sum"))
        .filter("size > 1")
        .groupBy("size", "sum").agg(F.min("bucket").alias("bucket"))  # of buckets with the same members the smallest
        .select("bucket", F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("id", "bucket"), "blocks").cast("int")
    return (
        members.join(shared, "bucket").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "id", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "bucket",
            F.when(F.col("own") != F.col("other"), F.col("own")).otherwise(-1).alias("block"))
    )


def _id_bitmap(ids: DataFrame) -> np.ndarray:
    """Bits set at the hashes of the ids; its size is bounded, so with very many ids others' bits are set too."""
    bits = 1 << min(MAX_BITMAP, max(6, (16 * ids.count()).bit_length()))
    slot = F.pmod(F.xxhash64("id"), F.lit(bits))
    words = ids.select(F.floor(slot / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {bits}) % 64 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint64)


def _ngram_sets(documents: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The n-gram sets of at least the texts with these ids, as hashes in binary form.

    Which texts are needed is told by a bitmap, so texts aren't shuffled. The few
    others that it lets through have no partner in the join that follows.
    """
    bitmap = documents.sparkSession.sparkContext.broadcast(_id_bitmap(ids))

    @F.arrow_udf("binary")
    def ngrams(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        slots = hashes.to_numpy().view(np.uint64) % np.uint64(64 * len(bitmap.value))
        needed = bitmap.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)
        return pa.array([
            ngram_set(texts[i].as_py(), width).tobytes() if needed[i] else b"" for i in range(len(texts))], pa.binary())

    found = documents.filter("id is not null").select("id", ngrams("text", F.xxhash64("id")).alias("ngrams"))
    return written(found, "ngrams").filter(F.length("ngrams") > 0).dropDuplicates(["id"])


def _links(cells: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Verified pairs (a, b) that connect the similar texts of each cell, and rows without b: a's number of links there."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, bucket, blocks, buckets, values, ngrams in sorted_groups(batches):
            values = np.frombuffer(b"".join(values), np.uint32).reshape(-1, VALUES)
            sets = [np.frombuffer(s, np.uint64) for s in ngrams]
            found, links = similar_pairs(values, np.stack(buckets), blocks, bucket[0], sets, threshold, tolerance)
            rows = [(*sorted((ids[i], ids[j])), None) for i, j in found]
            rows += [(ids[i], None, links[i]) for i in np.flatnonzero(links).tolist()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    dealt = cells.select("cell", "id", "bucket", "block", "buckets", "values", "ngrams").repartition("cell").sortWithinPartitions("cell", "id")
    return written(dealt.mapInArrow(pairs, "a long, b long, links long"), "similar")


def similar_text_classes(
    documents: DataFrame,
    key_column: str = "doc_id",
    text_column: str = "text",
    width: int = NGRAM_WORDS,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Each document's class of similar texts: the key, ``class_id`` and ``n_links``.

    The class is named by its smallest key. ``n_links`` counts the different
    n-gram sets that are similar to the document's own; equal sets count once. Texts without words (null ones too) are like no other. There
    is one row for each key, so repeated rows come once. Where a key comes with
    different texts, equal texts still join it, and one of its texts is compared. Rows with a null key take no part.
    """
    prepare(documents.sparkSession)
    documents = documents.withColumn(key_column, F.col(key_column).cast("long"))
    sketches = _sketches(documents, key_column, text_column, width)
    worded = sketches.filter("whole is not null")
    firsts = written(worded.groupBy("whole").agg(F.min("id").alias("first")), "firsts")
    # A key can come with several texts; then it stands for the first one of them.
    texts = worded.join(firsts.select("whole", F.col("first").alias("id")), ["whole", "id"]).dropDuplicates(["id"])
    cells = written(_cells(texts), "cells")
    sets = _ngram_sets(
        documents.select(F.col(key_column).alias("id"), F.col(text_column).alias("text")), cells.select("id").distinct(), width
    )
    links = _links(cells.join(texts.select("id", "values", "buckets").join(sets, "id"), "id"), threshold, tolerance)

    same = worded.join(firsts, "whole").select("id", "first").distinct()
    classes = connected_components(links.filter("b is not null").select("a", "b").union(same.filter("id != first")))
    degrees = links.filter("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("n_links"))
    counts = same.join(degrees, "first").groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return (
        sketches.select("id").distinct()
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .join(counts, "id", "left")
        .select(
            F.col("id").alias(key_column),
            F.coalesce("component", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        )
    )
