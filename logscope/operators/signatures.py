"""Failure events and their grouping by masked message signature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope import config
from logscope.functions import columns as C
from logscope.operators.parsing import ALL_LOGS_SQL, LOGS_SQL

EVENT_COLUMNS = [
    "source_path",
    "line_no",
    "timestamp",
    "source_file",
    "component",
    "severity",
    "message",
]


def critical_rows(logs: DataFrame) -> DataFrame:
    """Log rows with severity ERROR or CRITICAL, every column kept."""
    return logs.filter(C.is_critical(F.col("severity")))


def critical_events(logs: DataFrame) -> DataFrame:
    """The failure events, untimed and duplicated rows included."""
    return critical_rows(logs).select(*EVENT_COLUMNS)


def with_signature(rows: DataFrame) -> DataFrame:
    """Add the masked ``signature`` of each row's message."""
    return rows.withColumn("signature", C.message_signature(F.col("message")))


def message_signature(logs: DataFrame) -> DataFrame:
    """Each failure event with its signature."""
    return with_signature(critical_rows(logs)).select("source_path", "line_no", "message", "signature")


def error_signatures(logs: DataFrame) -> DataFrame:
    """Per signature: count, sources, components, first and last time, example.

    The example is the message of the signature's first event in event
    order. Aggregation is partial per task, so hot signatures cost no more
    shuffle than rare ones.
    """
    return (
        with_signature(critical_rows(logs))
        .groupBy("signature")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sort_array(F.collect_set("source_file")).alias("sources"),
            F.sort_array(F.collect_set("component")).alias("components"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.min_by("message", C.event_order()).alias("example"),
        )
    )


def ranked(df: DataFrame, order: list, n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    The limit runs first as a distributed top-k, so the numbering window
    sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_error_signatures(logs: DataFrame, n: int = config.TOP_SIGNATURES) -> DataFrame:
    """The ``n`` most frequent signatures; ties to the smaller signature."""
    order = [F.col("count").desc(), F.col("signature").asc()]
    return ranked(error_signatures(logs), order, n).select(
        "rank", "signature", "count", "sources", "components", "first_seen", "last_seen", "example"
    )


def failures_by_component(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` components with the most failure events."""
    counts = critical_rows(logs).groupBy("component").agg(F.count(F.lit(1)).alias("failures"))
    order = [F.col("failures").desc(), F.col("component").asc()]
    return ranked(counts, order, n).select("rank", "component", "failures")


def repeated_failures(logs: DataFrame, min_count: int = 2) -> DataFrame:
    """Component and signature pairs with at least ``min_count`` failures."""
    return (
        with_signature(critical_rows(logs))
        .groupBy("component", "signature")
        .agg(F.count(F.lit(1)).alias("failures"))
        .filter(F.col("failures") >= min_count)
    )


def signature_daily_counts(logs: DataFrame) -> DataFrame:
    """Timed failure events per signature and UTC day."""
    return (
        with_signature(critical_rows(logs).filter(F.col("timestamp").isNotNull()))
        .groupBy("signature", F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def signature_source_onsets(logs: DataFrame) -> DataFrame:
    """Per signature and source file: first failure time, failures, onset order.

    ``onset_rank`` 1 is the source where the signature appeared first (ties
    to the smaller file name), showing where a failure started before it
    spread. Untimed events count but never set the onset. The ranking
    window sees one row per signature and source, not events.
    """
    per_source = (
        with_signature(critical_rows(logs))
        .groupBy("signature", "source_file")
        .agg(F.min("timestamp").alias("first_failure"), F.count(F.lit(1)).alias("failures"))
    )
    order = Window.partitionBy("signature").orderBy(
        F.col("first_failure").asc_nulls_last(), F.col("source_file").asc()
    )
    return per_source.withColumn("onset_rank", F.row_number().over(order).cast("int"))


# Reference SQL (DuckDB) for the failure queries; see parsing.LOGS_SQL.
SIGNATURE_SQL_EXPR = (
    "left(trim(regexp_replace(regexp_replace(regexp_replace(message, "
    "'\\b[0-9a-fA-F]{8}-[0-9a-fA-F-]{27,}\\b', '<uuid>', 'g'), '\\b\\d+\\b', '<n>', 'g'), "
    "'[\\t\\n\\x{0b}\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+', ' ', 'g'), "
    "' '), 200)"
)
_SQL_SIGNATURES = f"""
, signed AS (SELECT *, {SIGNATURE_SQL_EXPR} AS signature FROM critical)
, groups AS (
    SELECT signature, count(*) AS count,
           list_sort(list_distinct(list(source_file))) AS sources,
           list_sort(list_distinct(list(component))) AS components,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen,
           first(message ORDER BY timestamp IS NULL, timestamp, source_rank, source_path, line_no) AS example
    FROM signed GROUP BY signature
)
"""


CRITICAL_EVENTS_SQL = LOGS_SQL + (
    "SELECT source_path, line_no, timestamp, source_file, component, severity, message FROM critical"
)
MESSAGE_SIGNATURE_SQL = LOGS_SQL + _SQL_SIGNATURES + "SELECT source_path, line_no, message, signature FROM signed"
ERROR_SIGNATURES_SQL = LOGS_SQL + _SQL_SIGNATURES + "SELECT * FROM groups"
TOP_ERROR_SIGNATURES_SQL = LOGS_SQL + _SQL_SIGNATURES + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, signature) AS INTEGER) AS rank, *
FROM groups ORDER BY count DESC, signature LIMIT 15"""
FAILURES_BY_COMPONENT_SQL = LOGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, component) AS INTEGER) AS rank, component, count(*) AS failures
FROM critical GROUP BY component ORDER BY failures DESC, component LIMIT 10"""
REPEATED_FAILURES_SQL = LOGS_SQL + _SQL_SIGNATURES + """
SELECT component, signature, count(*) AS failures FROM signed GROUP BY component, signature HAVING count(*) >= 2"""
SIGNATURE_DAILY_COUNTS_SQL = LOGS_SQL + _SQL_SIGNATURES + """
SELECT signature, CAST(timestamp AS DATE) AS day, count(*) AS failures FROM signed
WHERE timestamp IS NOT NULL GROUP BY signature, day"""
SIGNATURE_SOURCE_ONSETS_SQL = ALL_LOGS_SQL + _SQL_SIGNATURES + """
, per_source AS (
    SELECT signature, source_file, min(timestamp) AS first_failure, count(*) AS failures
    FROM signed GROUP BY signature, source_file
)
SELECT *, CAST(row_number() OVER (PARTITION BY signature ORDER BY first_failure NULLS LAST, source_file) AS INTEGER) AS onset_rank
FROM per_source"""
