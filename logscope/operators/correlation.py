"""Time windows in which failures come from several log sources at once.

Timed failure events go to fixed, half-open bins. Bins are aligned to whole
multiples of the width from midnight UTC, which for widths that divide a day
equals alignment to the epoch; other widths count from midnight of the first
failure's day. Every aggregate is first reduced per (bin, source file), so
the shuffle carries one row per bin and source per task, however many
events a burst holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope import config
from logscope.operators.parsing import LOGS_SQL
from logscope.operators.signatures import SIGNATURE_SQL_EXPR, critical_rows, ranked, with_signature

WINDOW_COLUMNS = ["window_start", "window_end", "anchor_timestamp", "sources_involved", "event_count"]
_DAY_MINUTES = 1440


def timed_failures(logs: DataFrame) -> DataFrame:
    """Failure events that have a time."""
    return critical_rows(logs).filter(F.col("timestamp").isNotNull())


def _bin_start(ts: Column, minutes: int, origin: Column | None) -> Column:
    width = minutes * 60_000_000
    us = F.unix_micros(ts)
    if origin is None:
        return F.timestamp_micros(F.floor(us / width) * width)
    base = F.unix_micros(origin)
    return F.timestamp_micros(base + F.floor((us - base) / width) * width)


def binned_failures(logs: DataFrame, minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Timed failure events with their bin's ``window_start``."""
    failures = timed_failures(logs)
    origin = None
    if _DAY_MINUTES % minutes != 0:
        first_day = failures.agg(F.date_trunc("day", F.min("timestamp")))
        origin = first_day.scalar()
    return failures.withColumn("window_start", _bin_start(F.col("timestamp"), minutes, origin))


def window_source_totals(logs: DataFrame, minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Events and earliest time per bin and source file (all bins)."""
    return (
        binned_failures(logs, minutes)
        .groupBy("window_start", "source_file")
        .agg(F.count(F.lit(1)).alias("event_count"), F.min("timestamp").alias("_anchor"))
    )


def correlated_windows(logs: DataFrame, minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Bins whose failures come from at least two distinct source files."""
    per_source = window_source_totals(logs, minutes)
    return (
        per_source.groupBy("window_start")
        .agg(
            F.min("_anchor").alias("anchor_timestamp"),
            F.sort_array(F.collect_list("source_file")).alias("sources_involved"),
            F.sum("event_count").cast("long").alias("event_count"),
        )
        .filter(F.size("sources_involved") >= 2)
        .select(
            "window_start",
            (F.col("window_start") + F.make_dt_interval(mins=F.lit(minutes))).alias("window_end"),
            "anchor_timestamp",
            "sources_involved",
            "event_count",
        )
    )


def top_correlated_windows(
    logs: DataFrame, n: int = config.MAX_WINDOWS, minutes: int = config.WINDOW_MINUTES
) -> DataFrame:
    """The ``n`` busiest correlated windows; the earlier window wins a tie."""
    order = [F.col("event_count").desc(), F.col("window_start").asc()]
    return ranked(correlated_windows(logs, minutes), order, n).select("rank", *WINDOW_COLUMNS)


def window_events(
    logs: DataFrame, n: int = config.MAX_WINDOWS, minutes: int = config.WINDOW_MINUTES
) -> DataFrame:
    """Every failure event of the top ``n`` windows, tagged with start and rank.

    The top windows are at most ``n`` rows, so they are broadcast.
    """
    top = top_correlated_windows(logs, n, minutes).select("window_start", "rank")
    return binned_failures(logs, minutes).join(F.broadcast(top), "window_start")


def window_event_samples(
    logs: DataFrame,
    windows: int = config.SAMPLE_WINDOWS,
    per_window: int = config.SAMPLE_EVENTS,
    minutes: int = config.WINDOW_MINUTES,
) -> DataFrame:
    """The earliest ``per_window`` events of each of the top ``windows`` windows.

    The per-window limit is planned as a group limit that runs before the
    shuffle, so even a window holding most events sends few rows.
    """
    events = window_events(logs, windows, minutes)
    order = Window.partitionBy("window_start").orderBy(
        F.col("timestamp"), F.col("source_rank"), F.col("source_path"), F.col("line_no")
    )
    return (
        events.withColumn("pos", F.row_number().over(order).cast("int"))
        .filter(F.col("pos") <= per_window)
        .select(
            "rank",
            "window_start",
            "pos",
            "source_path",
            "line_no",
            "timestamp",
            "source_file",
            "component",
            "severity",
            "message",
        )
    )


def window_source_counts(logs: DataFrame, minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Failure events per correlated window and source file."""
    per_source = window_source_totals(logs, minutes)
    multi = Window.partitionBy("window_start")
    return (
        per_source.withColumn("_sources", F.count(F.lit(1)).over(multi))
        .filter(F.col("_sources") >= 2)
        .select("window_start", "source_file", "event_count")
    )


def window_signature_pairs(logs: DataFrame, minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Pairs of distinct signatures seen together in correlated windows.

    Events are first reduced to distinct (window, signature) rows, so pairs
    are formed from the signature sets of the windows, not from events.
    """
    binned = with_signature(binned_failures(logs, minutes))
    windows = correlated_windows(logs, minutes).select("window_start")
    sigs = (
        binned.select("window_start", "signature")
        .distinct()
        .join(windows, "window_start", "left_semi")
    )
    a = sigs.select("window_start", F.col("signature").alias("signature_a"))
    b = sigs.select("window_start", F.col("signature").alias("signature_b"))
    return (
        a.join(b, "window_start")
        .filter(F.col("signature_a") < F.col("signature_b"))
        .groupBy("signature_a", "signature_b")
        .agg(F.count(F.lit(1)).alias("windows"))
    )


def correlated_windows_custom_width(logs: DataFrame, minutes: int = 7) -> DataFrame:
    """Correlated windows of any width, binned from midnight of the first failure's day."""
    return correlated_windows(logs, minutes)



# Reference SQL (DuckDB); see parsing.LOGS_SQL.
_SQL_BINS = """
, binned AS (
    SELECT *, make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300000000) AS window_start
    FROM critical WHERE timestamp IS NOT NULL
), windows AS (
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, min(timestamp) AS anchor_timestamp,
           list_sort(list_distinct(list(source_file))) AS sources_involved, count(*) AS event_count
    FROM binned GROUP BY window_start HAVING count(DISTINCT source_file) >= 2
), top AS (
    SELECT CAST(row_number() OVER (ORDER BY event_count DESC, window_start) AS INTEGER) AS rank, *
    FROM windows ORDER BY event_count DESC, window_start LIMIT 10
)
"""
CORRELATED_WINDOWS_SQL = LOGS_SQL + _SQL_BINS + "SELECT * FROM windows"
TOP_CORRELATED_WINDOWS_SQL = LOGS_SQL + _SQL_BINS + "SELECT * FROM top"
WINDOW_EVENTS_SQL = LOGS_SQL + _SQL_BINS + """
SELECT b.window_start, t.rank, b.source_path, b.line_no, b.timestamp, b.source_file, b.component, b.severity, b.message
FROM binned b JOIN top t USING (window_start)"""
WINDOW_EVENT_SAMPLES_SQL = LOGS_SQL + _SQL_BINS + """
, ranked AS (
    SELECT t.rank, b.window_start,
           CAST(row_number() OVER (PARTITION BY b.window_start ORDER BY b.timestamp, b.source_rank, b.source_path, b.line_no) AS INTEGER) AS pos,
           b.source_path, b.line_no, b.timestamp, b.source_file, b.component, b.severity, b.message
    FROM binned b JOIN top t USING (window_start) WHERE t.rank <= 5
)
SELECT * FROM ranked WHERE pos <= 8"""
WINDOW_SOURCE_COUNTS_SQL = LOGS_SQL + _SQL_BINS + """
SELECT b.window_start, b.source_file, count(*) AS event_count
FROM binned b JOIN windows w USING (window_start) GROUP BY b.window_start, b.source_file"""
WINDOW_SIGNATURE_PAIRS_SQL = LOGS_SQL + _SQL_BINS + """
, sigs AS (
    SELECT DISTINCT b.window_start, """ + SIGNATURE_SQL_EXPR + """ AS signature
    FROM binned b JOIN windows w USING (window_start)
)
SELECT a.signature AS signature_a, c.signature AS signature_b, count(*) AS windows
FROM sigs a JOIN sigs c ON a.window_start = c.window_start AND a.signature < c.signature
GROUP BY a.signature, c.signature"""
CORRELATED_WINDOWS_CUSTOM_WIDTH_SQL = LOGS_SQL + """
, timed AS (SELECT * FROM critical WHERE timestamp IS NOT NULL)
, origin AS (SELECT date_trunc('day', min(timestamp)) AS o FROM timed)
, binned AS (
    SELECT timed.*, o + to_microseconds(CAST(floor((epoch_us(timestamp) - epoch_us(o)) / 420000000) AS BIGINT) * 420000000) AS window_start
    FROM timed, origin
)
SELECT window_start, window_start + INTERVAL 7 MINUTE AS window_end, min(timestamp) AS anchor_timestamp,
       list_sort(list_distinct(list(source_file))) AS sources_involved, count(*) AS event_count
FROM binned GROUP BY window_start HAVING count(DISTINCT source_file) >= 2"""
