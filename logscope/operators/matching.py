"""Failure events that mention a phrase, and what failed after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.operators.parsing import LOGS_SQL
from logscope.operators.signatures import EVENT_COLUMNS, critical_rows


def _mentions(phrase: str):
    """Case-insensitive literal substring test on the message."""
    return F.lower(F.col("message")).contains(F.lower(F.lit(phrase)))


def errors_matching(logs: DataFrame, phrase: str = "kiln temperature probe") -> DataFrame:
    """Failure events whose lower-cased message contains the lower-cased phrase."""
    return critical_rows(logs).filter(_mentions(phrase)).select(*EVENT_COLUMNS)


def count_errors_matching(logs: DataFrame, phrase: str = "kiln temperature probe") -> DataFrame:
    """One row: how many failure events mention the phrase (0 when none)."""
    return critical_rows(logs).agg(F.count_if(_mentions(phrase)).cast("long").alias("matches"))


def affected_after_first(logs: DataFrame, phrase: str = "conveyor encoder read") -> DataFrame:
    """Per component, failures strictly after the first timed mention of the phrase.

    The first mention's time is a scalar subquery (a one-row aggregate), so
    the filter adds no shuffle of the failure events.
    """
    critical = critical_rows(logs)
    first = critical.filter(_mentions(phrase)).agg(F.min("timestamp"))
    return (
        critical.filter(F.col("timestamp") > first.scalar())
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("failures"), F.min("timestamp").alias("first_failure"))
    )


# Reference SQL (DuckDB); see parsing.LOGS_SQL.
ERRORS_MATCHING_SQL = LOGS_SQL + """
SELECT source_path, line_no, timestamp, source_file, component, severity, message FROM critical
WHERE contains(lower(message), lower('kiln temperature probe'))"""
COUNT_ERRORS_MATCHING_SQL = LOGS_SQL + """
SELECT count(*) FILTER (WHERE contains(lower(message), lower('kiln temperature probe'))) AS matches FROM critical"""
AFFECTED_AFTER_FIRST_SQL = LOGS_SQL + """
, first_mention AS (
    SELECT min(timestamp) AS t0 FROM critical WHERE contains(lower(message), lower('conveyor encoder read'))
)
SELECT component, count(*) AS failures, min(timestamp) AS first_failure
FROM critical, first_mention WHERE timestamp > t0 GROUP BY component"""
