"""Headline counts, distributions and the ordered timeline of the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions import columns as C
from logscope.operators.parsing import LOGS_SQL, split_lines
from logscope.session import new_output_dir

RANGE_ROWS = 250_000  # rows of the timeline that one task sorts


def _rows():
    return F.count(F.lit(1)).alias("rows")


def log_overview(logs: DataFrame) -> DataFrame:
    """One row: total rows, failure rows, distinct source files."""
    return logs.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(C.is_critical(F.col("severity"))).cast("long").alias("critical_rows"),
        F.count_distinct("source_file").alias("distinct_sources"),
    )


def severity_distribution(logs: DataFrame) -> DataFrame:
    """Rows per normalised severity."""
    return logs.groupBy("severity").agg(_rows())


def records_per_source(logs: DataFrame) -> DataFrame:
    """Rows per source file base name."""
    return logs.groupBy("source_file").agg(_rows())


def severity_by_source(logs: DataFrame) -> DataFrame:
    """Rows per source file and severity."""
    return logs.groupBy("source_file", "severity").agg(_rows())


def daily_log_overview(logs: DataFrame) -> DataFrame:
    """Headline counts per UTC day; untimed rows form the null day.

    Source files per day come from a set bounded by the configured names,
    so no distinct-aggregation expand is needed.
    """
    return logs.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(C.is_critical(F.col("severity"))).cast("long").alias("critical_rows"),
        F.size(F.collect_set("source_file")).cast("long").alias("distinct_sources"),
    )


def hourly_failures_by_source(logs: DataFrame) -> DataFrame:
    """Timed failure events per UTC hour and source file."""
    return (
        logs.filter(C.is_critical(F.col("severity")) & F.col("timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), "source_file")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def parse_quality_by_file(scanned: DataFrame) -> DataFrame:
    """Per file: lines, blank, unparsed, unknown-level, untimed and unfilled lines.

    ``scanned`` holds the numbered lines of the configured files. The time
    fill copies a neighbour's time within a file, so after it a line stays
    untimed exactly when its file has no valid time at all; that follows
    from the same single aggregation, without running the fill.
    """
    flags = split_lines(scanned).withColumn("_blank", C.is_blank(F.col("raw_line")))
    parsed_ok = ~F.col("_blank")
    level = C.severity_of_level(F.col("_raw_level"))
    timed = F.col("_matched") & C.parse_time_token(F.col("_time_token")).isNotNull()
    per_file = flags.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_blank")).cast("long").alias("blank_lines"),
        F.count_if(parsed_ok & ~F.col("_matched")).cast("long").alias("unparsed_lines"),
        F.count_if(parsed_ok & (level == "UNKNOWN")).cast("long").alias("unknown_severity"),
        F.count_if(parsed_ok & ~timed).cast("long").alias("untimed_lines"),
        F.count_if(parsed_ok & timed).alias("_timed"),
    )
    return per_file.select(
        "source_path",
        "lines",
        "blank_lines",
        "unparsed_lines",
        "unknown_severity",
        "untimed_lines",
        F.when(F.col("_timed") == 0, F.col("lines") - F.col("blank_lines"))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("unfilled_lines"),
    )


def in_event_order(logs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """The rows with their range of the event order (``_range``) and place in it (``_place``, from 0).

    Spark samples the limits of the ranges over the whole order, so events of one
    time are divided by source, path and line. There are as many ranges as the rows
    need. Range and place are written down with the rows, since a second run would
    sample other limits.
    """
    spark = logs.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-logs.count() // range_rows))
    order = C.event_sort_columns()
    row = F.monotonically_increasing_id()  # the partition's number in the upper 31 bits, the row's in the lower 33
    ordered = logs.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_row", row)
    path = new_output_dir(spark, "timeline")
    ordered.write.parquet(path)
    return (
        spark.read.schema(ordered.schema).parquet(path)
        .withColumn("_range", F.shiftright("_row", 33))
        .withColumn("_place", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_row")
    )


def log_timeline(logs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Every log row with its 1-based position in event order.

    A row's position is its place in its range of the order plus the number of
    rows in all ranges before. Only the small table of ranges is summed up in one task.
    """
    ordered = in_event_order(logs, range_rows)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
        .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    return ordered.join(F.broadcast(offsets), "_range").select(  # 16 bytes for each range of RANGE_ROWS rows
        (F.col("_offset") + F.col("_place") + 1).cast("long").alias("position"),
        "timestamp", "source_file", "source_path", "line_no", "component", "severity", "message",
    )


# Reference SQL (DuckDB); see parsing.LOGS_SQL.
LOG_OVERVIEW_SQL = LOGS_SQL + """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS critical_rows,
       count(DISTINCT source_file) AS distinct_sources FROM logs"""
SEVERITY_DISTRIBUTION_SQL = LOGS_SQL + "SELECT severity, count(*) AS rows FROM logs GROUP BY severity"
RECORDS_PER_SOURCE_SQL = LOGS_SQL + "SELECT source_file, count(*) AS rows FROM logs GROUP BY source_file"
SEVERITY_BY_SOURCE_SQL = LOGS_SQL + "SELECT source_file, severity, count(*) AS rows FROM logs GROUP BY source_file, severity"
DAILY_LOG_OVERVIEW_SQL = LOGS_SQL + """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS total_rows,
       count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL')) AS critical_rows,
       count(DISTINCT source_file) AS distinct_sources FROM logs GROUP BY day"""
HOURLY_FAILURES_BY_SOURCE_SQL = LOGS_SQL + """
SELECT date_trunc('hour', timestamp) AS hour_start, source_file, count(*) AS failures
FROM critical WHERE timestamp IS NOT NULL GROUP BY hour_start, source_file"""
LOG_TIMELINE_SQL = LOGS_SQL + """
SELECT row_number() OVER (ORDER BY timestamp IS NULL, timestamp, source_rank, source_path, line_no) AS position,
       timestamp, source_file, source_path, line_no, component, severity, message FROM logs"""
PARSE_QUALITY_BY_FILE_SQL = LOGS_SQL + """
, per_file AS (
    SELECT source_path, count(*) AS lines,
           count(*) FILTER (WHERE trim(raw_line, '""" + "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]) + """') = '') AS blank_lines
    FROM scanned GROUP BY source_path
), parsed_counts AS (
    SELECT source_path, count(*) FILTER (WHERE NOT _matched) AS unparsed_lines,
           count(*) FILTER (WHERE severity = 'UNKNOWN') AS unknown_severity,
           count(*) FILTER (WHERE _ts IS NULL) AS untimed_lines
    FROM parsed GROUP BY source_path
), unfilled AS (
    SELECT source_path, count(*) FILTER (WHERE timestamp IS NULL) AS unfilled_lines FROM filled GROUP BY source_path
)
SELECT f.source_path, f.lines, f.blank_lines, coalesce(p.unparsed_lines, 0) AS unparsed_lines,
       coalesce(p.unknown_severity, 0) AS unknown_severity, coalesce(p.untimed_lines, 0) AS untimed_lines,
       coalesce(u.unfilled_lines, 0) AS unfilled_lines
FROM per_file f LEFT JOIN parsed_counts p USING (source_path) LEFT JOIN unfilled u USING (source_path)"""
