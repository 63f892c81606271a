"""Prepares a corpus for training: from a table of documents to token ids.

Each stage is a function of the session, the documents left by the stage before
and the folder of input tables. It returns documents with the same columns; the
last stage returns their token ids.

Null and empty texts, rows without an id and repeated rows pass every stage: they
hold nothing to object to, and have no token ids or those of their own text. No
documents give no documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import byte_bpe, decontamination, secrets, similar_texts, toxicity
from logscope.llm.queries import tokenizer_file
from logscope.llm.text import written
from logscope.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the severity model, trained on the labelled ones, finds toxic."""
    model = toxicity.train_severity(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_severity(docs, model, output_column="__toxicity")
    return scored.filter("not __toxicity.toxic").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by id, of each class of copies and near copies, and rows without an id."""
    classes = similar_texts.similar_text_classes(docs)
    others = classes.filter("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    leaks = decontamination.find_benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    masked = secrets.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-level BPE ids of each document, as little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
