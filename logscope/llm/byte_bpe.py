"""Byte-level BPE encoding and decoding of whole documents.

Documents up to ``chunk_chars`` characters are encoded as they are. Longer
ones are cut into overlapping chunks that are pre-tokenised in parallel. A
match of the split pattern depends only on the text from its start on, so as
soon as two neighbouring chunks share one boundary in their overlap they agree
on all that follow. There the document is cut, and the pieces are encoded in
parallel as well. Where an overlap has no common boundary (one match longer
than the overlap), the piece goes on to the document's end, which stays right.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.text import prepare

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 2_000
LOOKAHEAD = 3  # characters after its start that can decide a match besides those it covers


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``<base64> <rank>`` lines."""
    lines = (line.split() for line in data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def encoding(data: bytes) -> tiktoken.Encoding:
    """The encoding that a rank file describes, without special tokens."""
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(data), special_tokens={}
    )


def boundaries(text: str, at_end: bool) -> list[int]:
    """Ends of the pattern's matches in ``text`` that no later text can change."""
    last = len(text) if at_end else len(text) - LOOKAHEAD
    ends = (m.end() for m in regex.finditer(SPLIT_PATTERN, text))
    return [0, *(end for end in ends if end <= last)]


def _encode_udf(ranks):
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_ids = encoding(ranks.value).encode_ordinary
        for texts in batches:
            ids = (np.array(to_ids(text or ""), "<u4").tobytes() for text in texts.to_pylist())
            yield pa.array(ids, pa.binary())

    return encode


def _cut_points(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Per text key the sorted positions at which the text can be cut."""

    @F.arrow_udf("struct<head:array<int>, tail:array<int>>")
    def split(part: pa.Array, start: pa.Array, at_end: pa.Array) -> pa.Array:
        rows = []
        for text, offset, last in zip(part.to_pylist(), start.to_pylist(), at_end.to_pylist()):
            found = boundaries(text, last)
            rows.append({
                "head": [offset + b for b in found if b < overlap_chars],
                "tail": [offset + b for b in found if b >= chunk_chars],
            })
        return pa.array(rows, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    length = F.length("text")
    chunks = texts.select(
        "key", "text", length.alias("size"),
        F.explode(F.sequence(F.lit(0), length - 1, F.lit(chunk_chars))).alias("start"),
    ).select(
        "key", "start",
        F.expr(f"substring(text, start + 1, {chunk_chars + overlap_chars})").alias("part"),
        (F.col("start") + chunk_chars + overlap_chars >= F.col("size")).alias("at_end"),
    )
    in_order = Window.partitionBy("key").orderBy("start")
    found = chunks.repartition("key", "start").select("key", "start", split("part", "start", "at_end").alias("found"))
    common = F.array_min(F.array_intersect("found.head", F.lag("found.tail").over(in_order)))
    return (
        found.withColumn("cut", F.when(F.col("start") == 0, F.lit(0)).otherwise(common))
        .withColumn("sure", F.min(F.col("cut").isNotNull()).over(in_order))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.when(F.col("sure"), F.col("cut")))).alias("cuts"))
    )


def encode_documents(
    documents: DataFrame,
    ranks_file: str,
    text_column: str = "text",
    output_column: str = "ids",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add the token ids of each text, as little-endian unsigned 32-bit integers.

    All rows and columns stay, repeated rows included. A null or empty text has
    no ids (an empty value). A column already named like the output is replaced.
    """
    spark = documents.sparkSession
    prepare(spark)
    with open(ranks_file, "rb") as file:
        encode = _encode_udf(spark.sparkContext.broadcast(file.read()))

    @F.arrow_udf("binary")
    def join(parts: pa.Array) -> pa.Array:
        return pa.array([b"".join(p) for p in parts.to_pylist()], pa.binary())

    text = F.col(text_column)
    is_long = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    short = documents.filter(~is_long).withColumn(output_column, encode(text))
    long = documents.filter(is_long)
    # Equal texts are encoded once; the hash of a text names it in the joins.
    texts = long.select(F.sha2(text, 256).alias("key"), text.alias("text")).dropDuplicates(["key"])
    ids = (
        texts.join(_cut_points(texts, chunk_chars, overlap_chars), "key")
        .select("key", "text", "cuts", F.posexplode("cuts").alias("piece", "cut"))
        .select(
            "key", "piece",
            F.expr("substring(text, cut + 1, coalesce(try_element_at(cuts, piece + 2), length(text)) - cut)").alias("part"),
        )
        .repartition("key", "piece")
        .select("key", "piece", encode("part").alias("ids"))
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
        .select(F.col("key").alias("__key"), join("parts.ids").alias("__ids"))
    )
    encoded = long.withColumn("__sha", F.sha2(text, 256)).join(ids, F.col("__sha") == F.col("__key"))
    encoded = encoded.withColumn(output_column, F.col("__ids")).drop("__sha", "__key", "__ids")
    return short.unionByName(encoded)


def decode_ids(
    frame: DataFrame, ranks_file: str, ids_column: str = "ids", output_column: str = "decoded"
) -> DataFrame:
    """Add the bytes that the ids stand for: the raw bytes of each token, one after another.

    Null ids give null. An id that the rank file lacks fails the job.
    """
    spark = frame.sparkSession
    prepare(spark)
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: value for value, rank in parse_ranks(ranks.value).items()}.__getitem__
        for column in batches:
            yield pa.array(
                (None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))
                 for ids in column.to_pylist()),
                pa.binary(),
            )

    return frame.withColumn(output_column, decode(F.col(ids_column)))
