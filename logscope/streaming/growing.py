"""Log files ingested while they are still being written.

The lines of a file arrive in pieces, in line order. A line without a valid time
takes the last one of the lines before it, which may have come in an earlier
piece; so the last time of every file is kept between batches. Lines before a
file's first timed line can't have their time yet. They are written without one,
the file's first time is kept as soon as it is known, and readers put it in. No
written row is ever changed.

Each batch has a folder of rows and then one of file times. A batch that is
repeated after a failure finds what it had written already, and computes the rest
from the times of the batch before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logscope import config
from logscope.operators.parsing import LOG_COLUMNS, LOGS_SCHEMA
from logscope.plans.ingest import ingest_raw_lines, parse_partitions
from logscope.session import ensure_utc
from logscope.sources import storage
from logscope.sources.log_lines import scan_log_files

TIMES_SCHEMA = "source_path string, first_time timestamp, last_time timestamp"


def _batches(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in storage.list_dirs(spark, folder) if name.startswith("batch=")]


def file_times(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The first and the last valid time of every file, after all batches or those before one."""
    names = [n for n in _batches(spark, f"{path}/times") if before is None or int(n[6:]) < before]
    if not names:
        return spark.createDataFrame([], TIMES_SCHEMA)
    return spark.read.schema(TIMES_SCHEMA).parquet(f"{path}/times/{names[-1]}")


def _updated_times(known: DataFrame, rows: DataFrame) -> DataFrame:
    """``known`` with the times of a batch's rows, which are filled already."""
    timed_line = F.when(F.col("timestamp").isNotNull(), F.col("line_no"))
    arrived = rows.groupBy("source_path").agg(
        F.min_by("timestamp", timed_line).alias("_first"), F.max_by("timestamp", timed_line).alias("_last"))
    return known.join(arrived, "source_path", "full").select(
        "source_path",
        F.coalesce("first_time", "_first").alias("first_time"),
        F.coalesce("_last", "last_time").alias("last_time"),
    )


def ingest_growing_logs(
    lines: DataFrame,
    path: str,
    checkpoint_path: str,
    names: Sequence[str] = config.LOG_FILES,
    available_now: bool = True,
) -> StreamingQuery:
    """Append a stream of line pieces to the logs table at ``path``.

    A file's pieces must arrive in line order; pieces of several files may be
    mixed, and a piece may have any size. The table then equals that of files
    which arrived whole. Read it with :func:`read_growing_logs`.
    """
    ensure_utc(lines.sparkSession)

    def each_batch(batch: DataFrame, number: int) -> None:
        spark, name = batch.sparkSession, f"batch={number:012d}"
        known = file_times(spark, path, before=number)
        rows = ingest_raw_lines(scan_log_files(batch, names), partitions=parse_partitions(batch), earlier_times=known).select(*LOG_COLUMNS)
        storage.publish(spark, rows, f"{path}/rows/{name}", f"{path}/rows/_staging")
        written = spark.read.schema(LOGS_SCHEMA).parquet(f"{path}/rows/{name}")
        storage.publish(spark, _updated_times(known, written), f"{path}/times/{name}", f"{path}/times/_staging")

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_growing_logs(spark: SparkSession, path: str) -> DataFrame:
    """All rows so far; leading lines have their file's first time once there is one.

    Only rows without a time are joined with the files' times.
    """
    if not _batches(spark, f"{path}/rows"):
        return spark.createDataFrame([], LOGS_SCHEMA)
    rows = spark.read.schema(LOGS_SCHEMA).parquet(f"{path}/rows/batch=*")
    leading = rows.filter(F.col("timestamp").isNull()).drop("timestamp").join(
        file_times(spark, path).select("source_path", F.col("first_time").alias("timestamp")), "source_path", "left")
    return rows.filter(F.col("timestamp").isNotNull()).unionByName(leading).select(*LOG_COLUMNS)
