"""Each operator applied to its whole table of a data folder.

The functions take a session and a folder of Parquet tables. Tokenizer files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import (
    alignment,
    byte_bpe,
    clustering,
    decontamination,
    id_store,
    neighbours,
    quality,
    repeated_strings,
    secrets,
    similar_texts,
    token_counts,
    toxicity,
)
from logscope.session import new_output_dir
from logscope.tables import read_table

END_ID = 1
GOOD_QUALITY = 0.5
QUERY_STEP = 50  # every 50th vector is a query


def tokenizer_file(name: str) -> str:
    """Path of a file in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other values."""
    return decontamination.find_benchmark_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of copies and near copies."""
    return similar_texts.similar_text_classes(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality from 0 to 1, and whether to keep it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train_quality(documents)
    return quality.score_quality(documents, model).select(
        "doc_id", "quality", (F.col("quality") >= GOOD_QUALITY).alias("keep")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine of every 50th one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and digest of the decoded text."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode_ids(encoded.drop("text"), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(number, secrets.BASE_KINDS),
        F.sha2(secrets.spans_text(F.col("secrets"), secrets.BASE_KINDS), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's expected severity of toxic language, its grade, and whether it counts as toxic."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train_severity(documents, read_table(spark, tables_dir, "labels"))
    return toxicity.score_severity(documents, model).select("doc_id", "toxicity.*")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of each document's ids, as read back from a new id store."""
    path = new_output_dir(spark, "token-ids")
    id_store.write_id_store(
        read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path, END_ID
    )
    return id_store.read_id_store(spark, path).withColumnRenamed("key", "doc_id")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens under a unigram vocabulary."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster, its distance from the centroid and how tight the clusters are."""
    found = clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, and how usual its pairs of tokens are."""
    documents, index = alignment.align_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.add_link_scores(documents.withColumn("groups_sha256", digest).drop("groups"), index)


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes from earlier in the corpus, and a digest of the rest."""
    found = repeated_strings.remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    length = lambda run: run["end"].cast("long") - run["start"]
    return found.select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + length(run)).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
