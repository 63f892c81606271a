"""Search indexes of past incidents that grow as incidents are recorded.

An index is a folder. Each addition writes one segment: the added incidents with
their documents and vectors, and how often each term occurs in them. Then comes a
new catalog with one row for each incident, naming the segment that holds its
current record. Readers join the segments with the newest catalog, so an addition
shows in both indexes at once or not at all, and a replaced record drops out.

Term weights depend on the whole set of incidents, so every addition changes those
of earlier ones. They are computed from the stored counts when the index is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators.tfidf import term_counts, weighted_terms
from logscope.plans.indexes import incident_index_rows
from logscope.session import ensure_utc
from logscope.sources import storage
from logscope.sources.incidents import validate_incidents

CATALOG_SCHEMA = "incident_id string, recorded_at timestamp, segment string"
MAX_SEGMENTS = 16


def _catalog(spark: SparkSession, path: str) -> DataFrame:
    version = storage.latest_version(spark, f"{path}/catalog")
    if version is None:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(version)


def _current(spark: SparkSession, path: str, part: str, catalog: DataFrame) -> DataFrame | None:
    """The rows of one part of all segments that belong to current records; None without segments."""
    found = None
    for row in catalog.select("segment").distinct().collect():  # at most MAX_SEGMENTS
        ids = catalog.filter(F.col("segment") == row.segment).select("incident_id")
        rows = spark.read.parquet(f"{path}/segments/{row.segment}/{part}").join(ids, "incident_id", "left_semi")
        found = rows if found is None else found.unionByName(rows)
    return found


def _write_catalog(spark: SparkSession, path: str, catalog: DataFrame) -> None:
    version = storage.new_version(f"{path}/catalog")
    catalog.select("incident_id", "recorded_at", "segment").write.parquet(version)
    storage.commit(spark, version)


def _merge_segments(spark: SparkSession, path: str) -> None:
    """Write all current records to one new segment."""
    catalog = _catalog(spark, path)
    segment = storage.new_version(f"{path}/segments")
    for part in ("dense", "terms"):
        _current(spark, path, part, catalog).write.parquet(f"{segment}/{part}")
    _write_catalog(spark, path, catalog.withColumn("segment", F.lit(segment.rsplit("/", 1)[-1])))


def add_incidents(incidents: DataFrame, vectors: DataFrame, path: str, max_segments: int = MAX_SEGMENTS) -> int:
    """Add incidents to both indexes at ``path``; returns how many records are new or replaced.

    An incident whose id is indexed already replaces that record if its
    ``recorded_at`` is later, and changes nothing otherwise. A null or repeated
    ``incident_id`` among the additions fails before anything is written. Only
    additions are read and divided into terms. Once there are more than
    ``max_segments`` segments, they are merged into one. Additions to one index run
    one after another.
    """
    spark = incidents.sparkSession
    ensure_utc(spark)
    if incidents.isEmpty():
        return 0
    validate_incidents(incidents)
    catalog = _catalog(spark, path)
    known = catalog.select("incident_id", F.col("recorded_at").alias("_known_at"))
    changed = incidents.join(known, "incident_id", "left").filter(
        F.col("_known_at").isNull() | (F.col("recorded_at") > F.col("_known_at"))).drop("_known_at")
    segment = storage.new_version(f"{path}/segments")
    changed.write.parquet(f"{segment}/records")
    records = spark.read.schema(changed.schema).parquet(f"{segment}/records")
    count = records.count()
    if not count:
        return 0
    incident_index_rows(records, vectors).write.parquet(f"{segment}/dense")
    term_counts(records).write.parquet(f"{segment}/terms")
    added = records.select("incident_id", "recorded_at", F.lit(segment.rsplit("/", 1)[-1]).alias("segment"))
    _write_catalog(spark, path, catalog.join(added, "incident_id", "left_anti").unionByName(added))
    if _catalog(spark, path).select("segment").distinct().count() > max_segments:
        _merge_segments(spark, path)
    return count


def read_dense_index(spark: SparkSession, path: str) -> DataFrame:
    """Document, metadata and vector of every current incident that has a vector."""
    rows = _current(spark, path, "dense", _catalog(spark, path))
    if rows is None:
        raise FileNotFoundError(f"no incidents were added to {path}")
    return rows


def read_sparse_index(spark: SparkSession, path: str) -> DataFrame:
    """Per current incident and distinct term its weight and idf over all current incidents."""
    catalog = _catalog(spark, path)
    counts = _current(spark, path, "terms", catalog)
    if counts is None:
        raise FileNotFoundError(f"no incidents were added to {path}")
    return weighted_terms(counts, catalog.count())
