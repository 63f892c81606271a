"""Helpers the text operators share: Arrow batch size, word hashes and word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from logscope.session import ensure_utc, new_output_dir, ship_package

BATCH_ROWS = 500          # rows of text that a Python worker holds at once
MAX_CACHED_WORDS = 400_000  # words in each of a cache's two generations
MAX_CACHED_LENGTH = 100     # longer words are computed each time
PUNCTUATION = ".,;:!?\"'()[]{}"

_PRIME = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse among 64-bit integers
HASH_BLOCK = 1 << 18
POWERS = np.cumprod(np.full(HASH_BLOCK, _PRIME))
INVERSE_POWERS = np.cumprod(np.full(HASH_BLOCK, pow(int(_PRIME), -1, 1 << 64), np.uint64))
IN_WORD = np.array([i > 127 or chr(i).isalnum() for i in range(256)])


def prepare(spark: SparkSession) -> None:
    """Let workers import the package, and send them texts in small Arrow batches.

    Texts can be very long, so Spark's default of 10,000 rows a batch could
    fill a worker's memory. The setting stays, since plans run lazily.
    """
    ensure_utc(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


class WordCache(dict):
    """Maps words to values that are computed once per word and worker.

    When it is full, its words become the older generation, from which those
    that are used again come back. So memory stays bounded, and frequent words stay.
    """

    def __init__(self, compute, limit: int = MAX_CACHED_WORDS):
        super().__init__()
        self._compute, self._limit, self._older = compute, limit, {}

    def __missing__(self, word):
        value = self._older.get(word)
        if value is None:
            value = self._compute(word)
        if len(word) <= MAX_CACHED_LENGTH:
            if len(self) >= self._limit:
                self._older = dict(self)
                self.clear()
            self[word] = value
        return value


def plain_word(word: str) -> str:
    """The word in lower case without punctuation around it (unless that is all it has)."""
    return word.lower().strip(PUNCTUATION) or word


def hash_word(word: str) -> int:
    """A 64-bit hash of the plain word."""
    return xxhash.xxh64_intdigest(plain_word(word))


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; none for a null one."""
    return np.frombuffer((text or "").encode(), np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of letters, digits and non-ASCII characters."""
    edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, from differences of one running sum."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # in blocks, as the sums take eight times the text's memory
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + HASH_BLOCK, "right")))
        part = data[base : ends[last - 1]].astype(np.uint64) + np.uint64(1)
        if len(part) > HASH_BLOCK:  # one word longer than a block
            out[first] = xxhash.xxh64_intdigest(data[base : ends[first]].tobytes())
        else:
            sums = np.concatenate([[np.uint64(0)], np.cumsum(part * POWERS[: len(part)])])
            a, b = starts[first:last] - base, ends[first:last] - base
            out[first:last] = mix((sums[b] - sums[a]) * INVERSE_POWERS[a])
        first = last
    return out


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, regardless of case."""
    data = text_bytes((text or "").lower())
    return span_hashes(data, *word_spans(data))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser of multiply and shift steps)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive values; none if there are fewer."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = out * _PRIME + hashes[i : i + count]
    return mix(out)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[list[np.ndarray]]:
    """The columns of each run of rows whose first ``keys`` columns are equal, in sorted batches."""
    rest: list[np.ndarray] = []
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if rest:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        ends = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns[:keys]], axis=0)) + 1
        start = 0
        for end in ends.tolist():
            yield [column[start:end] for column in columns]
            start = end
        rest = [column[start:] for column in columns]
    if rest and len(rest[0]):
        yield rest


def written(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared folder and read from there, so that nothing is computed twice."""
    path = new_output_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling operator wrote itself and doesn't read again."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
