"""Lines in other layouts, failed requests by trace id, and components that answers name."""

import datetime as dt

from conftest import lines_df
from pyspark.sql import functions as F

from logscope.operators import claims, requests
from logscope.plans.ingest import ingest_all_layouts, ingest_log_files


def at(hour, minute=0, second=0, micros=0):
    return dt.datetime(2026, 5, 4, hour, minute, second, micros)


def test_every_layout_is_read_and_its_times_fill_neighbours(spark):
    lines = [
        "free text",
        " 2026-05-04 10:00:01,250 err [kiln-ctl] probe  lost ",
        "2026-05-04T11:00:00+01:00 container=cart level=Warning msg=slow  reply",
        "[2026-05-04 12:00:00] belt-2 FATAL torn",
        "[2026-05-04 25:00:00] belt-2 notice odd",
        "[2026-05-04 12:00:00] belt-2 FATAL",
        "2026-05-04T13:00:00Z [ERROR] service=pump dry",
        "2026-05-04 10:00:01.250 ERROR [kiln] a full stop, not a comma",
    ]
    rows = ingest_all_layouts(lines_df(spark, list(enumerate(lines, 1)))).orderBy("line_no").collect()
    assert [(r.layout, r.timestamp, r.component, r.severity, r.message) for r in rows] == [
        (None, at(10, 0, 1, 250000), "unknown", "UNKNOWN", "free text"),
        (1, at(10, 0, 1, 250000), "kiln-ctl", "ERROR", "probe  lost"),
        (2, at(10), "cart", "WARN", "slow  reply"),
        (3, at(12), "belt-2", "CRITICAL", "torn"),
        (3, at(12), "belt-2", "UNKNOWN", "odd"),
        (None, at(12), "unknown", "UNKNOWN", lines[5]),
        (0, at(13), "pump", "ERROR", "dry"),
        (None, at(13), "unknown", "UNKNOWN", lines[7]),
    ]


def test_requests_are_followed_over_files_and_days(spark):
    line = "2026-05-0{}T10:00:00Z [{}] service={} traceId={} orderId={} {}"
    first = [line.format(5, "ERROR", "pay", "t1", "o2", "card 12 refused"), line.format(5, "INFO", "pay", "t2", "o9", "fine")]
    second = [line.format(4, "INFO", "cart", "t1", "o1", "added"), line.format(6, "ERROR", "mail", "t1", "o1", "bounced"), "[ERROR]"]
    logs = ingest_log_files(lines_df(spark, list(enumerate(first, 1))).union(
        lines_df(spark, list(enumerate(second, 1)), "/b/docker.log", "docker.log", 1)))
    assert [tuple(r) for r in requests.trace_failed_requests(logs).collect()] == [
        ("t1", dt.datetime(2026, 5, 5, 10), "pay", "card <n> refused", 3, 2, ["cart", "mail", "pay"], ["o1", "o2"])]
    assert requests.trace_failed_requests(logs.limit(0)).count() == 0


def test_answers_name_whole_components_only(spark):
    line = "2026-05-04T{}:{:02}:00Z [ERROR] service={} down"
    lines = [line.format(10, m, "kiln-1") for m in (0, 0, 30)] + [line.format(12, 5, "kiln-1"), line.format(10, 0, "kiln-12"), line.format(10, 0, "(*)")]
    logs = ingest_log_files(lines_df(spark, list(enumerate(lines, 1))))
    incidents = spark.createDataFrame([("Press line",), (r"a\E.b",), ("unknown",), (" ",), (None,)], "component_affected string")
    turns = [  # Made up for the test.
        (1, 1, "kiln-1, kiln-1 and xkiln-12", at(10, 30)), (1, 1, "kiln-1, kiln-1 and xkiln-12", at(10, 30)),
        (1, 2, "the Press line or kiln-12; unknown", at(9)), (1, 3, r"(kiln-1) a\E.b, Press lines", at(12, 6)),
        (1, 4, None, at(12)), (1, 5, r"(*) and a\Exb, Kiln-1", at(23)), (1, 6, "", at(12)), (1, 7, "äkiln-1 kiln-1", at(12)),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, answer string, asked_at timestamp")
    found = claims.audit_answer_claims(frame, logs, incidents)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (1, "kiln-1", 2), (2, "Press line", 0), (2, "kiln-12", 0), (3, r"a\E.b", 0), (3, "kiln-1", 4), (5, "(*)", 1), (7, "kiln-1", 3)]


def test_answers_are_not_sent_to_every_task(spark, tmp_path):
    """Answers that compress well look small to Spark; still the names must go to them, not they to the names."""
    turns = spark.createDataFrame([(1, 1, "press1 failed", None)], "conv_id long, turn long, answer string, asked_at timestamp")
    turns.write.parquet(str(tmp_path / "turns"))
    names = spark.range(1000).select(F.format_string("press%d", "id").alias("component"))
    found = claims.named_components(spark.read.parquet(str(tmp_path / "turns")), names)
    assert [r.component for r in found.collect()] == ["press1"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
