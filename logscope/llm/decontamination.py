"""Finds benchmark questions in documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders, so a question and its
re-parameterised copies have the same template. Windows of template words are
joined by their hashes. Matches that keep the same distance between document and
question are one occurrence. There each value of the question stands for one
value in the document, and windows with another one don't count. Different
values can become the same one, but if nearly all do, the likeness is by chance.

Items that are too short for a template window, or are made of little but numbers
and names, are looked for word for word instead.

Of a document's windows only those leave the scan that pass a Bloom filter of
the benchmark's windows. The filter has a fixed size, however large the
benchmark is; with more windows it only lets more through to the join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.text import prepare, span_hashes, text_bytes, window_hashes, word_spans

WINDOW_WORDS = 8
MIN_COVERAGE = 0.5     # share of a question's windows that one document must hold
MIN_PLAIN_WORDS = 4    # words of a window that aren't placeholders; also the shortest item found within other text
COLLAPSED = 0.75       # share of at least three changed values that can't all have become the same one
FILTER_BITS = 24       # the Bloom filter has two to this power bits
UNITS = frozenset(
    "km m cm mm mi miles meters metres kg g mg lb lbs pounds tons l ml liters litres gallons "
    "s sec seconds min minutes h hours days weeks months years usd eur dollars euros cents "
    "percent mph kmh kwh kw w v hz c f".split()
)
# Capitalised words that aren't names. Words that can be a name or a label (a, i, may, will) are left out.
COMMON_WORDS = frozenset(
    "the an this that these those he she it we they you his her its our their your my "
    "how what when where which who whose whom why if then there here and but or so as at by for from in into of on "
    "to with without after before during while until since because although though once each every all both some "
    "any many much most more no not none one two three four five six seven eight nine ten is are was were do does did "
    "has have had can could should would must let given find also only however now today later next first second "
    "finally suppose assume calculate determine compute".split()
)
PLACEHOLDERS = {"number": np.uint64(1), "unit": np.uint64(2), "name": np.uint64(3)}
BYTES = [chr(i) if i < 128 else "" for i in range(256)]
UPPER, DIGIT = (np.array([f(c) for c in BYTES]) for f in (str.isupper, str.isdigit))
LOWER = np.array([ord(c.lower()) if c else i for i, c in enumerate(BYTES)], np.uint8)


def _hashes_of(words: frozenset[str]) -> np.ndarray:
    data = text_bytes(" ".join(sorted(words)))
    return span_hashes(data, *word_spans(data))


UNIT_HASHES, COMMON_HASHES = _hashes_of(UNITS), _hashes_of(COMMON_WORDS)


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's template value, which words are in slots, and a hash of each word.

    A number starts with a digit, a unit follows a number, and a name is a
    capitalised word that isn't a common one. Where it stands doesn't matter, as
    names often begin a sentence, and a copy can have other punctuation before it.
    """
    data = text_bytes(text)
    starts, ends = word_spans(data)
    hashes = span_hashes(LOWER[data], starts, ends)
    if not len(hashes):
        return hashes, np.zeros(0, bool), hashes
    number = DIGIT[data[starts]]
    unit = np.isin(hashes, UNIT_HASHES) & np.concatenate([[False], number[:-1]]) & ~number
    shouted = UPPER[data[ends - 1]] & (ends - starts > 1)
    name = UPPER[data[starts]] & ~shouted & ~np.isin(hashes, COMMON_HASHES)
    out = np.where(name, PLACEHOLDERS["name"], hashes)
    out = np.where(unit, PLACEHOLDERS["unit"], np.where(number, PLACEHOLDERS["number"], out))
    return out, number | unit | name, hashes


def template_windows(text: str | None, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the text's template windows with enough plain words, their positions, all words'
    hashes and which are in slots."""
    words, slots, values = template(text)
    hashes = window_hashes(words, width)
    plain = np.convolve(~slots, np.ones(width, int), "valid") if len(hashes) else np.empty(0)
    at = np.flatnonzero(plain >= min(width, MIN_PLAIN_WORDS))
    return hashes[at], at, values, slots


def literal_runs(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words as they are, and their positions.

    Runs of very few words occur in any text, so they only count if they are the whole text.
    """
    if width < MIN_PLAIN_WORDS and width != len(values):
        values = values[:0]
    hashes = window_hashes(values + np.uint64(width), width)  # other widths and templates give other hashes
    return hashes, np.arange(len(hashes))


def _windows_udf(width: int, passes=None, run_widths: Sequence[int] = ()):
    """Windows of each text as hash, position, values in their slots (offset, value) and, for
    windows that are compared word for word, their width.

    Documents have windows that pass the filter, word for word ones of the given widths.
    Items, for which there is no filter, have word for word ones if they have no others.
    """
    slot = pa.struct([("offset", pa.int32()), ("value", pa.int64())])
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("slots", pa.list_(slot)), ("run", pa.int32())]))

    @F.arrow_udf("array<struct<hash:long, at:int, slots:array<struct<offset:int, value:long>>, run:int>>")
    def windows(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            hashes, at, values, slots = template_windows(text, width)
            signed, row = values.view(np.int64), []
            runs = run_widths if passes is not None else [min(width, len(values))] if len(values) and not len(hashes) else []
            for run, (hashes, at) in [(0, (hashes, at)), *((run, literal_runs(values, run)) for run in runs)]:
                if passes is not None:
                    kept = passes(hashes)
                    hashes, at = hashes[kept], at[kept]
                row += [
                    {"hash": h, "at": a, "run": run, "slots": [] if run else [
                        {"offset": o, "value": signed[a + o]} for o in np.flatnonzero(slots[a : a + width]).tolist()]}
                    for h, a in zip(hashes.view(np.int64).tolist(), at.tolist())
                ]
            rows.append(row)
        return pa.array(rows, kind)

    return windows


def consistent_windows(windows: list[dict]) -> tuple[list[int], bool]:
    """Places of an occurrence's windows whose slots agree, and whether a value in them was changed.

    Each value of the question stands for the document's value that it meets in
    most places; if several do, for itself or else for the smallest.
    """
    met = {(s["place"], s["item"], s["document"]) for w in windows for s in w["slots"]}
    votes = Counter((item, document) for _, item, document in met)
    stands_for: dict[int, int] = {}
    for item, document in sorted(votes, key=lambda pair: (-votes[pair], pair[0] != pair[1], pair)):
        stands_for.setdefault(item, document)
    changed = Counter(document for item, document in stands_for.items() if item != document)
    if changed and max(changed.values()) >= max(3, COLLAPSED * changed.total()):
        return [], False
    kept = [w for w in windows if all(stands_for[s["item"]] == s["document"] for s in w["slots"])]
    return sorted({w["at"] for w in kept}), any(s["item"] != s["document"] for w in kept for s in w["slots"])


def _consistent_udf():
    """The consistent windows of each occurrence."""
    kind = pa.struct([("places", pa.list_(pa.int32())), ("changed", pa.bool_())])

    @F.arrow_udf("struct<places:array<int>, changed:boolean>")
    def consistent(occurrences: pa.Array) -> pa.Array:
        found = [consistent_windows(windows) for windows in occurrences.to_pylist()]
        return pa.array([{"places": places, "changed": changed} for places, changed in found], kind)

    return consistent


def _bloom_filter(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bit for each value that the highest bits of the hashes take, as 64-bit words, and the
    widths of windows that are compared word for word."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    rows = (
        windows.groupBy(F.shiftright(bit, 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"),
             F.collect_set("run").alias("runs"))  # as many as a window has words, at most
        .toArrow()  # 2^18 rows at most
    )
    words = np.zeros(1 << FILTER_BITS - 6, np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words.view(np.uint64), sorted({run for runs in rows["runs"].to_pylist() for run in runs} - {0})


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    document_key: str = "doc_id",
    item_key: str = "item_id",
    text_column: str = "text",
    width: int = WINDOW_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Columns: the two keys, ``coverage`` (share of the item's windows found with
    consistent slots) and ``reparameterised`` (a slot has another value than in
    the item). Items without a window of ``width`` words, four of them plain ones, are only
    found word for word; those of fewer than four words only where they are a
    document's whole text. Null and empty texts hold nothing. Each pair comes once, however often
    rows or passages repeat; rows with a null key take no part.
    """
    spark = documents.sparkSession
    prepare(spark)
    items = (
        benchmark.select(F.col(item_key).alias("item"), F.col(text_column).alias("text")).dropna()
        .dropDuplicates(["item", "text"])
        .select("item", F.xxhash64("text").alias("version"), F.explode(_windows_udf(width)("text")).alias("w"))
        .select("item", "version", "w.hash", F.col("w.at").alias("item_at"), F.col("w.slots").alias("item_slots"), "w.run")
    )
    words, run_widths = _bloom_filter(items)
    bits = spark.sparkContext.broadcast(words)  # of fixed size

    def passes(hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> np.uint64(64 - FILTER_BITS)
        return bits.value[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1

    found = (
        documents.select(F.col(document_key).alias("document"), F.col(text_column).alias("text"))
        .filter(F.col("document").isNotNull())
        .select("document", F.explode(_windows_udf(width, passes, run_widths)("text")).alias("w"))
        .select("document", "w.hash", "w.at", "w.slots")
    )
    slots = F.zip_with("slots", "item_slots", lambda a, b: F.struct(
        (F.col("item_at") + b["offset"]).alias("place"), b["value"].alias("item"), a["value"].alias("document")))
    sizes = items.groupBy("item", "version").agg(F.count_distinct("item_at").alias("windows"))
    occurrences = (
        found.join(items, "hash")
        .groupBy("document", "item", "version", (F.col("at") - F.col("item_at")).alias("distance"))
        .agg(F.collect_set(F.struct(F.col("item_at").alias("at"), slots.alias("slots"))).alias("w"))  # a question's windows at most
        .select("document", "item", "version", _consistent_udf()("w").alias("c")).select("document", "item", "version", "c.*")
        .filter(F.size("places") > 0)
    )
    return (
        occurrences.groupBy("document", "item", "version")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("found"), F.bool_and("changed").alias("changed"))
        .join(sizes, ["item", "version"])
        .withColumn("coverage", F.col("found") / F.col("windows"))
        .filter(F.col("coverage") >= min_coverage)
        .groupBy(F.col("document").alias(document_key), F.col("item").alias(item_key))
        .agg(F.max("coverage").alias("coverage"), F.bool_and("changed").alias("reparameterised"))
    )
