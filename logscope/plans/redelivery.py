"""A logs table that stays current when files are delivered again.

The table is a folder. Each merge adds one segment with the parsed lines of the
files it brought anew, and then a new catalog: one row for each file, naming the
delivery whose lines count. Readers join the segments with the newest catalog, so
a file changes from one delivery to the next at once, rows of other files stay
where they are, and a merge that was cut short leaves nothing that is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope import config
from logscope.operators.parsing import LOG_COLUMNS, LOGS_SCHEMA
from logscope.plans.ingest import ingest_raw_lines
from logscope.session import ensure_utc, ship_package
from logscope.sources import storage
from logscope.sources.deliveries import base_name, scan_log_deliveries

CATALOG_SCHEMA = "source_path string, delivered_at timestamp, delivery_id long, segment string"


def _catalog(spark: SparkSession, path: str) -> DataFrame:
    version = storage.latest_version(spark, f"{path}/catalog")
    if version is None:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(version)


def newer_deliveries(deliveries: DataFrame, catalog: DataFrame, names: Sequence[str] = config.LOG_FILES) -> DataFrame:
    """The newest delivery of each path, where the catalog doesn't have it or a newer one yet.

    The later ``delivered_at`` is newer; of equal ones, the larger ``delivery_id``.
    """
    newest = (
        deliveries.filter(base_name(F.col("source_path")).isin(*names))
        .groupBy("source_path").agg(F.max(F.struct("delivered_at", "delivery_id")).alias("new"))
    )
    known = catalog.select("source_path", F.struct("delivered_at", "delivery_id").alias("old"))
    return (
        newest.join(known, "source_path", "left").filter(F.col("old").isNull() | (F.col("new") > F.col("old")))
        .select("source_path", "new.delivered_at", "new.delivery_id")
    )


def merge_deliveries(deliveries: DataFrame, path: str, names: Sequence[str] = config.LOG_FILES) -> int:
    """Bring the logs table at ``path`` up to date with these deliveries; returns how many files changed.

    ``deliveries`` has ``delivery_id``, ``source_path``, ``delivered_at`` and
    ``content``. Only files with a newer delivery than the table's are parsed and
    written. Merging again, or merging an older delivery late, changes nothing. An
    empty newest delivery leaves its file without rows. Merges of one table run one
    after another.
    """
    spark = deliveries.sparkSession
    ensure_utc(spark)
    ship_package(spark)
    segment = storage.new_version(f"{path}/segments")
    catalog = _catalog(spark, path)
    newer_deliveries(deliveries, catalog, names).write.parquet(f"{segment}/files")
    files = spark.read.schema(CATALOG_SCHEMA).parquet(f"{segment}/files").drop("segment")
    changed = files.count()
    if not changed:
        return 0
    keys = ["source_path", "delivered_at", "delivery_id"]
    lines = scan_log_deliveries(deliveries.join(files, keys, "left_semi"), names)
    ingest_raw_lines(lines).select(*LOG_COLUMNS, "delivery_id").write.parquet(f"{segment}/rows")
    current = catalog.join(files, "source_path", "left_anti").unionByName(
        files.withColumn("segment", F.lit(segment.rsplit("/", 1)[-1])))
    version = storage.new_version(f"{path}/catalog")
    current.select("source_path", "delivered_at", "delivery_id", "segment").write.parquet(version)
    storage.commit(spark, version)
    return changed


def read_current_logs(spark: SparkSession, path: str) -> DataFrame:
    """The rows of each file's newest delivery, with its ``delivery_id``.

    Segments in which no file counts any more aren't read.
    """
    catalog = _catalog(spark, path)
    segments = [row.segment for row in catalog.select("segment").distinct().collect()]  # one for each merge
    folders = [f"{path}/segments/{segment}/rows" for segment in segments]
    schema = f"{LOGS_SCHEMA}, delivery_id long"
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.join(catalog.select("source_path", "delivery_id"), ["source_path", "delivery_id"], "left_semi")
