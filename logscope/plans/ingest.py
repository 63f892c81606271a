"""Log ingestion: numbered raw lines to the unified, time-filled ``logs`` table."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope import config
from logscope.operators.filling import DEFAULT_BUCKET_LINES, bucket_bounds, bucket_of, fill_timestamps
from logscope.operators.layouts import parse_all_layouts
from logscope.operators.parsing import cap_lines_per_source, drop_blank_lines, line_times, parse_log_lines
from logscope.sources.archives import scan_log_archives
from logscope.sources.log_lines import scan_log_files, union_log_sources
from logscope.sources.text_files import read_log_text_tree

UNKNOWN_BYTES = 1 << 60  # Spark's estimate for input whose size it can't tell is beyond this
BEFORE_ALL_BUCKETS = -(1 << 62)
LINES_PER_TASK = 2 * DEFAULT_BUCKET_LINES


def parse_partitions(raw_lines: DataFrame, bytes_per_task: int = 8 << 20) -> int:
    """Tasks for the parse: about one per 8 MiB of estimated input.

    Compressed log lines take many times that as parsed rows, which each task sorts.

    At least the default parallelism; ``spark.sql.shuffle.partitions`` where
    the size is unknown.
    """
    spark = raw_lines.sparkSession
    floor = spark.sparkContext.defaultParallelism
    try:
        size = int(str(raw_lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except (Py4JError, ValueError):
        size = UNKNOWN_BYTES
    if size >= UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, floor, -(-size // bytes_per_task))


def line_partitions(raw_lines: DataFrame, lines_per_task: int = LINES_PER_TASK) -> int:
    """:func:`parse_partitions`, and more where the input holds many lines for its size.

    Lines that resemble each other compress to almost nothing, but each takes its
    full room when it is parsed. So the lines are counted, which reads few columns.
    """
    return max(parse_partitions(raw_lines), -(-raw_lines.count() // lines_per_task))


def ingest_raw_lines(
    raw_lines: DataFrame,
    cap: int | None = None,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
    partitions: int | None = None,
    earlier_times: DataFrame | None = None,
) -> DataFrame:
    """Drop blank lines, parse, then fill times per file; ``cap`` keeps only each file's first lines.

    The raw lines are shuffled once by (file, line bucket), the distribution
    the time fill needs, and parsed after that shuffle: raw lines are smaller
    than parsed rows, and the regular-expression work then runs in
    ``partitions`` tasks (default: :func:`line_partitions`) however few
    splits the input has. Per-bucket time bounds come from a light parse
    of the same shuffled lines. ``earlier_times`` (``source_path, last_time``)
    gives the last valid time before these lines, for files that come in pieces.
    """
    capped = cap_lines_per_source(raw_lines, cap)
    n = partitions or line_partitions(capped)
    shuffled = (
        drop_blank_lines(capped)
        # The join below needs paths that aren't null. Said here, both its sides read the same shuffle.
        .filter(F.col("source_path").isNotNull())
        .withColumn("_bucket", bucket_of(F.col("line_no"), bucket_lines))
        .repartition(n, "source_path", "_bucket")
    )
    keys = ["source_path", "_bucket", "source_file", "source_rank"]
    bounds = bucket_bounds(line_times(shuffled), keys).drop("source_file", "source_rank")
    if earlier_times is not None:
        bounds = bounds.unionByName(earlier_times.select(
            "source_path",
            F.lit(BEFORE_ALL_BUCKETS).alias("_bucket"),
            F.col("last_time").alias("_bfirst"),
            F.col("last_time").alias("_blast"),
        ))
    return fill_timestamps(parse_log_lines(shuffled), bucket_lines=bucket_lines, bounds=bounds)


def ingest_all_layouts(
    raw_lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES, partitions: int | None = None
) -> DataFrame:
    """The ``logs`` rows of lines in any known layout, with ``layout``; see :func:`parse_all_layouts`.

    Times are filled after all layouts are read, so lines without one can take a
    neighbour's of another layout.
    """
    shuffled = (
        drop_blank_lines(raw_lines)
        .withColumn("_bucket", bucket_of(F.col("line_no"), bucket_lines))
        .repartition(partitions or line_partitions(raw_lines), "source_path", "_bucket")
    )
    return fill_timestamps(parse_all_layouts(shuffled), bucket_lines)


def ingest_log_files(
    log_lines: DataFrame,
    names: Sequence[str] = config.LOG_FILES,
    cap: int | None = None,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
    check_empty: bool = True,
) -> DataFrame:
    """The ``logs`` table from a collected line table; fails when it is empty."""
    scanned = scan_log_files(log_lines, names)
    if check_empty and scanned.isEmpty():
        raise RuntimeError("no log lines were found for " + ", ".join(names))
    return ingest_raw_lines(scanned, cap=cap, bucket_lines=bucket_lines)


def ingest_log_archives(
    archives: DataFrame,
    names: Sequence[str] = config.LOG_FILES,
    cap: int | None = None,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
) -> DataFrame:
    """The ``logs`` table from zip archives, exactly as from loose files."""
    return ingest_raw_lines(scan_log_archives(archives, names), cap=cap, bucket_lines=bucket_lines)


def ingest_log_text_files(
    spark: SparkSession, root: str, names: Sequence[str] = config.LOG_FILES, cap: int | None = None
) -> DataFrame:
    """The ``logs`` table from all text files with a configured name below a folder; fails when they hold no text."""
    lines = read_log_text_tree(spark, root, names)
    if drop_blank_lines(lines).isEmpty():
        raise RuntimeError(f"no log lines were found under {root} in files named " + ", ".join(names))
    return ingest_raw_lines(lines, cap=cap)


def ingest_logs(
    log_lines: DataFrame | None = None,
    archives: DataFrame | None = None,
    names: Sequence[str] = config.LOG_FILES,
    cap: int | None = None,
) -> DataFrame:
    """The ``logs`` table from loose-file lines and archives together.

    Both sources are scanned, concatenated with duplicates kept, and ingested
    as one table; the job fails when neither holds a line.
    """
    sources = []
    if log_lines is not None:
        sources.append(scan_log_files(log_lines, names))
    if archives is not None:
        sources.append(scan_log_archives(archives, names))
    return ingest_raw_lines(union_log_sources(*sources), cap=cap)


def write_logs(logs: DataFrame, path: str) -> None:
    """Write the logs table as Parquet to a new path, partitioned by UTC day.

    Rows without a time go to the null-day partition. An existing path is
    an error, never overwritten.
    """
    (
        logs.withColumn("day", F.to_date("timestamp"))
        .write.mode("errorifexists")
        .partitionBy("day")
        .parquet(path)
    )
