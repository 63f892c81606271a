"""Token ids of documents in keyed binary shards.

A store is a Parquet folder with one row for each shard: the raw ids of
consecutive documents in key order, the offset of each document in them, and a
minimal perfect hash from keys to documents. Spark writes and reads it, so it
works on any file system that Spark reaches, and a lost executor's shards are
written again.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logscope.llm.perfect_hash import PerfectHash
from logscope.llm.text import WordCache, prepare

SHARD_IDS = 4_000_000  # ids after which a shard is closed
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")  # letters, then punctuation but for apostrophes
WORD_END = "</w>"
SHARD_SCHEMA = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()),
    ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("payload", pa.binary()), ("keys", pa.list_(pa.int64())),
    ("offsets", pa.binary()), ("seeds", pa.binary()), ("prints", pa.binary()), ("places", pa.binary()),
])
SHARD_DDL = (
    "part int, shard int, first_key long, last_key long, n_ids long, id_bytes int, payload binary, "
    "keys array<long>, offsets binary, seeds binary, prints binary, places binary"
)


def word_ranks(definition: str) -> dict[bytes, int]:
    """Ids by token bytes, with a space for the end of a word, if merging by ids equals merging by the model's rules.

    That is so when the rules are in the order of the distinct tokens they make.
    Otherwise, and for models without an end of word, there are none.
    """
    model = json.loads(definition)["model"]
    if model.get("end_of_word_suffix") != WORD_END or model.get("dropout") or model.get("ignore_merges"):
        return {}
    ids = model["vocab"]
    made = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if any(a >= b for a, b in zip(made, made[1:])):
        return {}
    # Byte-level vocabularies show printable bytes as themselves and the others as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    single = [c + end for c in to_byte for end in ("", WORD_END)]
    if made and not all(ids.get(token, made[0]) < made[0] for token in single):
        return {}
    tokens = {*single, *("".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])}
    as_bytes = lambda token: bytes(map(to_byte.__getitem__, token.removesuffix(WORD_END)))
    return {as_bytes(t) + b" " * t.endswith(WORD_END): ids[t] for t in tokens}


class WordEncoder:
    """Encodes texts with a tokenizer that treats words apart from each other.

    The tokenizer drops white space and never joins letters with punctuation, so
    the ids of a text are those of its words. Each word is encoded once. Words of
    Latin letters and punctuation, which need no normalising, are merged by the
    ranks of the vocabulary; all others go to the tokenizer itself.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        ranks = word_ranks(definition)
        self._merge = ranks and tiktoken.Encoding(
            "words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._ids = WordCache(self._encode)

    def _encode(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():  # the stop is a word of its own
            return self._ids[word[:-1]] + self._ids[word[-1:]]
        text = word.decode().lower() if word.isascii() else word.decode()
        if self._merge and word.isalpha():  # ASCII letters alone
            ids = self._merge(text + " ")
        elif self._merge and (plain := PLAIN_WORD.fullmatch(text.lower())):
            ids = self._merge("".join(f"{part} " for part in plain.groups() if part))
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self.dtype.char, ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text in ``dtype``; none for a null or empty text."""
        data = (text or "").encode()
        # Other words stay as they are: in lower case their letters can compose in another way.
        return b"".join(map(self._ids.__getitem__, (data.lower() if data.isascii() else data).split()))


@cache
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a worker process, which keeps the words of earlier tasks."""
    return WordEncoder(definition)


def _shard(part: int, number: int, keys: list, pieces: list[bytes], dtype: np.dtype) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, pieces)], dtype=np.int64) // dtype.itemsize
    known = np.array([(k, i) for i, k in enumerate(keys) if k is not None], np.int64).reshape(-1, 2)
    distinct, first = np.unique(known[:, 0], return_index=True)
    index = PerfectHash.build(distinct, known[first, 1])
    ends = (int(distinct[0]), int(distinct[-1])) if len(distinct) else (None, None)
    values = (
        part, number, *ends, int(offsets[-1]), dtype.itemsize, b"".join(pieces), keys,
        offsets.tobytes(), index.seeds.tobytes(), index.prints.tobytes(), index.places.tobytes(),
    )
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, SHARD_SCHEMA)], schema=SHARD_SCHEMA)


def write_id_store(
    documents: DataFrame,
    tokenizer_file: str,
    path: str,
    end_id: int,
    key_column: str = "doc_id",
    text_column: str = "text",
    shard_ids: int = SHARD_IDS,
) -> None:
    """Encode every text, put ``end_id`` after it and write the store in ascending key order.

    A null or empty text has the end id alone. Rows with a null key come first;
    they are stored but no key finds them. Rows with equal keys are all stored,
    next to each other, ordered by text. No rows give a store without shards.
    """
    spark = documents.sparkSession
    prepare(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, number, keys, pieces, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns)):
                keys.append(key)
                pieces.append(encoder.encode(text) + end)
                size += len(pieces[-1])
                if size >= shard_ids * encoder.dtype.itemsize:
                    yield _shard(part, number, keys, pieces, encoder.dtype)
                    number, keys, pieces, size = number + 1, [], [], 0
        if keys:
            yield _shard(part, number, keys, pieces, encoder.dtype)

    rows = documents.select(F.col(key_column).cast("long").alias("key"), F.col(text_column).alias("text"))
    (
        rows.repartitionByRange("key").sortWithinPartitions("key", "text")
        .mapInArrow(pack, SHARD_DDL)
        .write.option("compression", "zstd").parquet(path)
    )


def _index(row: dict) -> tuple[np.ndarray, np.ndarray, PerfectHash]:
    """A shard's ids, offsets and key index."""
    index = PerfectHash(*(np.frombuffer(row[c], t) for c, t in (("seeds", "<i4"), ("prints", "<u4"), ("places", "<i4"))))
    return np.frombuffer(row["payload"], f"<u{row['id_bytes']}"), np.frombuffer(row["offsets"], "<i8"), index


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def read_id_store(spark: SparkSession, path: str) -> DataFrame:
    """One row for each stored document: key, ``start`` (ids before it in the store), its number of
    ids and their CRC-32 as little-endian unsigned 32-bit integers.

    Documents are found through the key index; rows with repeated keys follow the first one.
    """
    prepare(spark)
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _one_by_one(batches):
            ids, offsets, index = _index(row)
            at, previous, place = [], None, -1
            found = iter(index.find(np.array([k for k in row["keys"] if k is not None], np.int64)).tolist())
            for key in row["keys"]:
                first = next(found) if key is not None else place + 1
                place = place + 1 if key == previous else first
                at.append(place)
                previous = key
            at = np.array(at, np.int64)
            start, end = offsets[at], offsets[at + 1]
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(start.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["keys"], pa.int64()), pa.array(start + row["before"]), pa.array(end - start),
                 pa.array(sums, pa.int64())], schema=schema)

    shards = spark.read.schema(SHARD_DDL).parquet(path)
    # One small row for each shard of millions of ids.
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return shards.drop("first_key", "last_key").join(before, ["part", "shard"]).mapInArrow(
        documents, "key long, start long, n_tokens long, ids_crc32 long"
    )


def fetch_ids(spark: SparkSession, path: str, keys: Iterable[int]) -> DataFrame:
    """The ids of the documents with the given keys, as (key, ids); unknown keys give no row.

    Only shards whose key range holds a key are read.
    """
    prepare(spark)
    wanted = np.unique(np.array(list(keys), np.int64))
    low, high = (int(wanted[0]), int(wanted[-1])) if len(wanted) else (0, -1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _one_by_one(batches):
            ids, offsets, index = _index(row)
            places = index.find(wanted)
            for key, place in zip(wanted[places >= 0].tolist(), places[places >= 0].tolist()):
                while place < len(row["keys"]) and row["keys"][place] == key:
                    piece = ids[offsets[place] : offsets[place + 1]].tolist()
                    yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.int64()), "ids": pa.array([piece], pa.list_(pa.int64()))})
                    place += 1

    shards = spark.read.schema(SHARD_DDL).parquet(path)
    return shards.filter((F.col("last_key") >= low) & (F.col("first_key") <= high)).mapInArrow(look_up, "key long, ids array<long>")
