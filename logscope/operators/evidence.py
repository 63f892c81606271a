"""Facts from the logs as text, for prompts and reports.

A text is put together from small result tables: each row becomes one line,
and the lines are joined in order. The logs themselves are read once for the
volumes by source, severity and component, once for the failure signatures and
once for the windows; results that a caller has already are not computed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope import config
from logscope.operators import chat, correlation, signatures
from logscope.operators.inference import materialize

NO_WINDOWS_TEXT = "Failures never hit two sources in the same time window."
NO_HITS_TEXT = "Nothing comparable is on record."
NO_MATCH_TEXT = "None of the question's words occur in the logs."
_CLOCK = "d MMM HH:mm:ss"


def ordered_text(order: Column, line: Column, sep: str = "\n") -> Column:
    """Aggregate: the lines joined in ``order``. Use only on bounded groups."""
    return F.array_join(
        F.transform(F.sort_array(F.collect_list(F.struct(order.alias("o"), line.alias("l")))), lambda x: x["l"]),
        sep,
    )


def clock(time: str) -> Column:
    """A time as day and clock, or a question mark if there is none."""
    return F.coalesce(F.date_format(time, _CLOCK), F.lit("?"))


def _words(*parts: str | Column) -> Column:
    """The parts as one text; plain strings are taken as they are."""
    return F.concat(*(F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit("")) for p in parts))


def _table(title: str, position: int, rows: DataFrame, order: Column, line: Column) -> DataFrame:
    """A heading and one line for each row, or a dash if there are none."""
    body = F.coalesce(F.nullif(ordered_text(order, line), F.lit("")), F.lit("-"))
    return rows.agg(_words(f"{title}\n", body).alias("block")).select(F.lit(position).alias("position"), "block")


def log_volumes(logs: DataFrame) -> DataFrame:
    """Rows by source, severity and component: the table that all counts come from."""
    return logs.groupBy("source_file", "severity", "component").agg(F.count("*").alias("rows"))


def evidence_summary(
    logs: DataFrame, top_signatures: DataFrame | None = None, top_windows: DataFrame | None = None
) -> DataFrame:
    """One row, ``summary``: what was logged where, what failed most, and when sources failed together."""
    volumes = materialize(log_volumes(logs), "volumes")
    failures = F.when(F.col("severity").isin(*config.CRITICAL_SEVERITIES), F.col("rows")).otherwise(0)
    sources = (
        volumes.groupBy("source_file", "severity").agg(F.sum("rows").alias("rows"), F.sum(failures).alias("failed"))
        .groupBy("source_file")
        .agg(F.sum("rows").alias("rows"), F.sum("failed").alias("failed"),
             ordered_text(-F.col("rows"), _words(F.col("severity"), " ", F.col("rows")), ", ").alias("levels"))
    )
    total = sources.agg(F.sum("rows").alias("rows"), F.sum("failed").alias("failed"), F.count("*").alias("sources"))
    components = (
        volumes.groupBy("component").agg(F.sum(failures).alias("failed")).filter("failed > 0")
        .orderBy(F.desc("failed"), "component").limit(10)
    )
    if top_signatures is None:
        top_signatures = signatures.top_error_signatures(logs)
    if top_windows is None:
        top_windows = correlation.top_correlated_windows(logs)
    by_rank, listed = F.col("rank"), lambda column: F.array_join(column, " + ")
    blocks = [
        _table("VOLUME", 1, total, F.lit(0), _words(
            F.coalesce("failed", F.lit(0)), " failures in ", F.coalesce("rows", F.lit(0)), " log rows of ", F.col("sources"), " sources")),
        _table("BY SOURCE", 2, sources, F.struct(-F.col("rows"), "source_file"), _words(F.col("source_file"), ": ", F.col("levels"))),
        _table("FAILURES BY COMPONENT", 3, components, F.struct(-F.col("failed"), "component"),
               _words(F.col("failed"), " ", F.col("component"))),
        _table("FREQUENT FAILURES", 4, top_signatures.filter(by_rank <= 10), by_rank, _words(
            by_rank, ". ", F.col("example"), "\n   ", F.col("count"), " times from ", clock("first_seen"), " to ", clock("last_seen"),
            "; logged in ", listed("sources"), "; by ", listed("components"))),
        _table("SOURCES FAILING TOGETHER", 5, top_windows.filter(by_rank <= config.SAMPLE_WINDOWS), by_rank, _words(
            clock("window_start"), ": ", F.col("event_count"), " failures in ", listed("sources_involved"))),
    ]
    return reduce(DataFrame.unionByName, blocks).agg(ordered_text(F.col("position"), F.col("block"), "\n\n").alias("summary"))


def event_line() -> Column:
    """A log event on one line: when, how bad, where and what."""
    return _words(clock("timestamp"), " ", F.col("severity"), " ", F.col("component"), " in ", F.col("source_file"), " | ", F.col("message"))


def correlated_events_summary(
    logs: DataFrame,
    windows: int = config.SAMPLE_WINDOWS,
    per_window: int = config.SAMPLE_EVENTS,
) -> DataFrame:
    """Per top window: ``rank, window_start, window_end, text`` (a heading and its first events)."""
    top = correlation.top_correlated_windows(logs, windows)
    samples = correlation.window_event_samples(logs, windows, per_window)
    events = samples.groupBy("rank").agg(ordered_text(F.col("pos"), event_line()).alias("events"))
    heading = _words(F.col("event_count"), " failures from ", clock("window_start"), " to ", clock("window_end"), ", beginning with\n")
    return top.join(events, "rank", "left").select(
        "rank", "window_start", "window_end", _words(heading, F.col("events")).alias("text")
    )


def correlated_events_text(logs: DataFrame, **kwargs) -> DataFrame:
    """One row, ``text``: all window texts, or a fixed sentence when there are none."""
    joined = correlated_events_summary(logs, **kwargs).agg(ordered_text(F.col("rank"), F.col("text"), "\n\n").alias("t"))
    return joined.select(F.coalesce(F.nullif("t", F.lit("")), F.lit(NO_WINDOWS_TEXT)).alias("text"))


def hit_line() -> Column:
    """A past incident on one line, with how far it is from what was searched for."""
    distance = F.format_string("%.3f", F.bround("distance", 3))
    return _words(
        F.col("incident_id"), " at distance ", distance, ": ", F.col("title"),
        " / ", F.col("component_affected"), " / ", F.col("severity"),
    )


def hits_text(hits: DataFrame) -> DataFrame:
    """One row, ``context``: the lines of one query's hits, or a fixed sentence."""
    text = hits.agg(ordered_text(F.col("rank"), hit_line()).alias("t"))
    return text.select(F.coalesce(F.nullif("t", F.lit("")), F.lit(NO_HITS_TEXT)).alias("context"))


def historical_context(queries: DataFrame, key_cols: list[str], hits: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per query: ``key_cols`` and ``context``, the lines of its hits or a fixed sentence.

    ``hits`` has ``key_cols, rank, incident_id, distance``; ``metadata`` is
    :func:`logscope.operators.incidents.incident_metadata`. Causes and fixes are
    left out, so that a model doesn't take them for those of the present incident.
    """
    texts = hits.join(metadata, "incident_id", "left").groupBy(*key_cols).agg(ordered_text(F.col("rank"), hit_line()).alias("found"))
    return queries.select(*key_cols).join(texts, key_cols, "left").select(
        *key_cols, F.coalesce("found", F.lit(NO_HITS_TEXT)).alias("context")
    )


def question_evidence(
    chat_turns: DataFrame, logs: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Per question: the evidence summary, then the log events that its keywords find or a marker."""
    summary = materialize(evidence_summary(logs) if summary is None else summary, "summary")
    found = chat.keyword_search(chat_turns, logs)
    events = found.groupBy(*chat.KEYS).agg(ordered_text(F.col("pos"), event_line()).alias("events"))
    matched = F.coalesce(F.concat(F.lit("EVENTS WITH WORDS OF THE QUESTION\n"), F.col("events")), F.lit(NO_MATCH_TEXT))
    return (
        chat.distinct_turns(chat_turns)
        .select(*chat.KEYS)
        .join(events, chat.KEYS, "left")
        .select(*chat.KEYS, F.concat_ws("\n\n", summary.scalar(), matched).alias("evidence"))
    )
