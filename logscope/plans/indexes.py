"""Persistent retrieval indexes: the dense incident index and the TF-IDF index."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import incidents as inc
from logscope.operators.inference import materialize
from logscope.operators.tfidf import tfidf_index
from logscope.sources import storage
from logscope.sources.incidents import validate_incidents


def incident_index_rows(incidents: DataFrame, vectors: DataFrame) -> DataFrame:
    """Labelled document, metadata and vector of every incident with a vector."""
    docs = incidents.select(
        "incident_id",
        inc.labelled_document().alias("document"),
        inc.metadata_struct().alias("metadata"),
    )
    return docs.join(vectors.filter(F.col("embedding").isNotNull()), "incident_id").select(
        "incident_id", "document", "metadata", "embedding"
    )


def build_incident_index(
    incidents: DataFrame, vectors: DataFrame, root: str, force: bool = False
) -> tuple[DataFrame, int]:
    """Validate incidents, then write the dense index unless one exists.

    Validation (rows present, ids non-null and unique) runs before anything
    is written. An existing non-empty index is left untouched unless
    ``force`` is set, in which case a new version replaces it whole for
    readers (:func:`read_incident_index`); earlier versions are not deleted.
    Returns the index table and its row count.
    """
    spark = incidents.sparkSession
    validate_incidents(incidents)
    current = storage.latest_version(spark, root)
    present = current is not None and not spark.read.parquet(f"{current}/index").isEmpty()
    if force or not present:
        version = storage.new_version(root)
        incident_index_rows(incidents, vectors).write.mode("errorifexists").parquet(f"{version}/index")
        storage.commit(spark, version)
    index = read_incident_index(spark, root)
    return index, index.count()


def read_incident_index(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed dense index under ``root``."""
    version = storage.latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed incident index under {root}")
    return spark.read.parquet(f"{version}/index")


def build_tfidf_index(
    incidents: DataFrame, root: str, stop_words: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    """Fit the TF-IDF index and write ``vocabulary`` and ``postings`` together.

    Each fit goes to a new version folder under ``root``; a commit marker is
    written only after both tables, and readers take the newest committed
    version, so they never mix a vocabulary and postings of different fits.
    Returns the postings joined with idf, read back, and the version path.
    """
    spark = incidents.sparkSession
    version = storage.new_version(root)
    index = materialize(tfidf_index(incidents, stop_words), "tfidf")
    index.select("incident_id", "term", "weight").write.mode("errorifexists").parquet(os.path.join(version, "postings"))
    index.groupBy("term").agg(F.first("idf").alias("idf")).write.mode("errorifexists").parquet(
        os.path.join(version, "vocabulary")
    )
    storage.commit(spark, version)
    return read_tfidf_index(spark, root), version


def latest_tfidf_version(spark: SparkSession, root: str) -> str:
    """The newest committed index version under ``root``."""
    version = storage.latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed TF-IDF index under {root}")
    return version


def read_tfidf_index(spark: SparkSession, root: str) -> DataFrame:
    """``incident_id, term, weight, idf`` of the newest committed version."""
    version = latest_tfidf_version(spark, root)
    postings = spark.read.parquet(os.path.join(version, "postings")).select("incident_id", "term", "weight")
    vocabulary = spark.read.parquet(os.path.join(version, "vocabulary"))
    return postings.join(vocabulary, "term").select("incident_id", "term", "weight", "idf")
