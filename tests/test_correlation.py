"""Window binning, ranking and per-window samples on hand-made events."""

from __future__ import annotations

import datetime as dt

from logscope.operators import correlation

SCHEMA = "timestamp timestamp, source_file string, source_rank int, source_path string, line_no long, severity string, component string, message string"


def _events(spark, rows):
    ranks = {"application.log": 0, "docker.log": 1, "plc.log": 2}
    data = [
        (ts, src, ranks[src], "/" + src, i, sev, "c", f"m{i}") for i, (ts, src, sev) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(data, SCHEMA)


def at(hms):
    return dt.datetime.fromisoformat("2026-08-01T" + hms)


def test_fixture_windows(spark):
    rows = [
        (at("09:00:00"), "application.log", "ERROR"), (at("09:04:59.999999"), "plc.log", "ERROR"),
        (at("09:05:00"), "application.log", "ERROR"), (at("09:06:00"), "application.log", "ERROR"),
        (at("09:07:00"), "application.log", "ERROR"), (at("09:06:00"), "docker.log", "WARN"),
        (at("09:14:59"), "application.log", "ERROR"), (at("09:15:01"), "docker.log", "ERROR"),
        (at("09:20:10"), "docker.log", "ERROR"), (at("09:21:00"), "plc.log", "ERROR"),
        (at("09:25:00"), "application.log", "ERROR"), (at("09:26:00"), "application.log", "ERROR"),
        (at("09:27:00"), "docker.log", "ERROR"), (None, "plc.log", "ERROR"),
    ]
    logs = _events(spark, rows)
    top = {r.window_start: (r.rank, r.event_count, r.anchor_timestamp) for r in correlation.top_correlated_windows(logs).collect()}
    assert top == {
        at("09:25:00"): (1, 3, at("09:25:00")),
        at("09:00:00"): (2, 2, at("09:00:00")),
        at("09:20:00"): (3, 2, at("09:20:10")),
    }
    samples = correlation.window_event_samples(logs, windows=2, per_window=1).collect()
    assert sorted((r["rank"], r.pos, r.message) for r in samples) == [(1, 1, "m11"), (2, 1, "m1")]


def test_custom_width_counts_from_first_failure_day(spark):
    rows = [(at("00:01:00"), "application.log", "ERROR"), (at("00:06:59"), "docker.log", "ERROR")]
    got = correlation.correlated_windows(_events(spark, rows), 7).collect()
    assert [(r.window_start, r.window_end) for r in got] == [(at("00:00:00"), at("00:07:00"))]


def test_signature_pairs(spark):
    rows = [(at("09:00:00"), "application.log", "ERROR"), (at("09:01:00"), "plc.log", "ERROR"),
            (at("09:02:00"), "plc.log", "ERROR")]
    events = _events(spark, rows)
    logs = events.withColumn("message", events.source_file)
    pairs = correlation.window_signature_pairs(logs).collect()
    assert [(r.signature_a, r.signature_b, r.windows) for r in pairs] == [("application.log", "plc.log", 1)]


def test_timeline_orders_timed_then_untimed(spark):
    from logscope.operators.overview import log_timeline

    rows = [
        (at("09:00:05"), "docker.log", "ERROR"), (at("09:00:01"), "plc.log", "INFO"),
        (None, "plc.log", "INFO"), (None, "application.log", "INFO"), (None, "application.log", "INFO"),
        (at("09:00:01"), "application.log", "INFO"), (None, "docker.log", "INFO"),
    ]
    logs = _events(spark, rows)
    got = [(r.position, r.source_file, r.line_no) for r in log_timeline(logs, range_rows=1).orderBy("position").collect()]
    assert got == [
        (1, "application.log", 6), (2, "plc.log", 2), (3, "docker.log", 1),
        (4, "application.log", 4), (5, "application.log", 5), (6, "docker.log", 7), (7, "plc.log", 3),
    ]
