"""Line parsing, severity, time parsing, fields and signatures on hand-made lines."""

from __future__ import annotations

import datetime as dt

from conftest import lines_df
from pyspark.sql import functions as F

from logscope.sources.log_lines import scan_log_files
from logscope.functions import columns as C
from logscope.operators import parsing
from logscope.operators.filling import fill_timestamps
from logscope.plans.ingest import ingest_raw_lines

# Made-up log lines covering the parser's edge cases.
EDGE_LINES = [
    (1, "boot banner"),
    (2, "2026-08-01T09:00:02.214000Z [ERROR] source=application service=auth host=h1 traceId=t1  Retry 1/3 failed"),
    (3, "   "),
    (4, "2026-08-01T09:00:03.000000Z [FATAL] orderId=7 service=pay Disk full"),
    (5, "2026-08-01T09:00:04.000000Z [WARNING] service=a service=b=c slow x=1"),
    (6, "2026-08-01T09:00:05.000000Z [NOTICE] service=a hello"),
    (7, "2026-08-01T09:00:06.000000Z [error] service=a lower case"),
    (8, "2026-08-01T09:00:07.000000Z [ERROR] no pairs here"),
    (9, "not-a-time [ERR] service=a Retry 2/3 failed"),
    (10, "2026-08-01T09:00:09.000000Z [INFO] host=h1 service=a"),
    (11, "2026-08-01T09:00:10.000000Z [INFO] host=h1 traceId= service=a hi"),
    (12, '2026-08-01T09:00:11.000000Z [INFO] service="a b" hi'),
]


def t(hms: str) -> dt.datetime:
    return dt.datetime.fromisoformat("2026-08-01T" + hms)


def test_edge_lines_parse_and_fill(spark):
    logs = ingest_raw_lines(lines_df(spark, EDGE_LINES), cap=None)
    got = {r.line_no: r for r in logs.collect()}
    assert 3 not in got and len(got) == 11
    expected = {
        1: (t("09:00:02.214"), "UNKNOWN", "unknown", "boot banner"),
        2: (t("09:00:02.214"), "ERROR", "auth", "Retry 1/3 failed"),
        4: (t("09:00:03"), "CRITICAL", "pay", "Disk full"),
        5: (t("09:00:04"), "WARN", "b=c", "slow x=1"),
        6: (t("09:00:05"), "UNKNOWN", "a", "hello"),
        7: (t("09:00:05"), "UNKNOWN", "unknown", EDGE_LINES[6][1]),
        8: (t("09:00:05"), "UNKNOWN", "unknown", EDGE_LINES[7][1]),
        9: (t("09:00:05"), "ERROR", "a", "Retry 2/3 failed"),
        10: (t("09:00:09"), "INFO", "unknown", "service=a"),
        11: (t("09:00:10"), "INFO", "unknown", "traceId= service=a hi"),
        12: (t("09:00:11"), "INFO", '"a', 'b" hi'),
    }
    for line_no, (ts, severity, component, message) in expected.items():
        row = got[line_no]
        assert (row.timestamp, row.severity, row.component, row.message) == (ts, severity, component, message), line_no
    assert got[4].order_id == "7" and got[2].trace_id == "t1" and got[2].host == "h1"
    assert got[1].trace_id == "" and got[1].log_source == "unknown"


def test_cap_applies_before_blank_lines_and_filling(spark):
    logs = ingest_raw_lines(lines_df(spark, EDGE_LINES), cap=4)
    assert sorted(r.line_no for r in logs.collect()) == [1, 2, 4]


def test_foreign_layouts_are_unknown_and_untimed(spark):
    # Made-up lines in three layouts the parser does not accept.
    rows = [
        (1, "2026-08-01 09:00:00,123 ERROR [Billing] payment failed"),
        (2, "2026-08-01T09:00:00Z container=api level=error msg=boom"),
        (3, "[2026-08-01 09:00:00] PLC-7 ERROR motor stalled"),
    ]
    got = ingest_raw_lines(lines_df(spark, rows), cap=None).collect()
    assert all(r.severity == "UNKNOWN" and r.timestamp is None for r in got)


def test_time_tokens(spark):
    cases = {
        "2026-05-04T06:27:33.816071Z": dt.datetime(2026, 5, 4, 6, 27, 33, 816071),
        "2026-05-08T21:33:12": dt.datetime(2026, 5, 8, 21, 33, 12),
        "2026-05-08T22:36:46.878+02:00": dt.datetime(2026, 5, 8, 20, 36, 46, 878000),
        "2026-05-08T21:33Z": dt.datetime(2026, 5, 8, 21, 33),
        "2026-05-08T21:33:12.1234567Z": dt.datetime(2026, 5, 8, 21, 33, 12, 123456),
        "2026-05-07": dt.datetime(2026, 5, 7),
        "19:18:58": None,
        "not-a-time": None,
        "-": None,
        "2026-02-30T00:00:00Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "tok string")
    got = dict(df.select("tok", C.parse_time_token(F.col("tok")).alias("ts")).collect())
    assert got == cases


def test_signatures(spark):
    cases = {
        "Retry 1/3 failed": "Retry <n>/<n> failed",
        "took 30s on line3": "took 30s on line3",
        "host 10.0.0.12:5432": "host <n>.<n>.<n>.<n>:<n>",
        "delta -1.5": "delta -<n>.<n>",
        "trace-781453 id_42": "trace-<n> id_42",
        "req 123e4567-e89b-12d3-a456-426614174000 lost": "req <uuid> lost",
        "0xFF at 2026-08-01T09:00:02Z": "0xFF at <n>-<n>-01T09:<n>:02Z",
        "x" * 199 + " yz": "x" * 199 + " ",
        "  a \t b  ": "a b",
    }
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = dict(df.select("m", C.message_signature(F.col("m")).alias("s")).collect())
    assert got == cases


def test_severity_mapping(spark):
    levels = ["WARNING", "FATAL", "ERR", "DEBUG", "INFO", "WARN", "ERROR", "CRITICAL", "NOTICE", "TRACE"]
    rows = [(i + 1, f"2026-08-01T09:00:00Z [{lv}] service=s m") for i, lv in enumerate(levels)]
    got = {r.raw_level: (r.severity, r.lines) for r in parsing.normalize_severity(lines_df(spark, rows)).collect()}
    assert got["WARNING"] == ("WARN", 1) and got["FATAL"] == ("CRITICAL", 1) and got["ERR"] == ("ERROR", 1)
    assert got["NOTICE"][0] == "UNKNOWN" and got["TRACE"][0] == "UNKNOWN" and got["INFO"][0] == "INFO"


def test_crlf_and_long_lines(spark):
    long_line = "2026-08-01T09:00:00Z [ERROR] service=s " + " ".join(f"k{i}=v" for i in range(20000)) + " end"
    rows = [(1, "2026-08-01T09:00:00Z [INFO] service=s ok\r"), (2, long_line)]
    got = {r.line_no: r for r in parsing.parse_log_lines(scan_log_files(lines_df(spark, rows))).collect()}
    assert got[1].raw_line.endswith("ok") and got[1].message == "ok"
    assert got[2].severity == "ERROR" and got[2].message == "end"


def test_fill_is_independent_of_bucket_size(spark):
    rows = [(n, f"2026-08-01T09:00:{n:02d}Z [INFO] service=s m" if n % 4 == 0 else "stack line") for n in range(1, 40)]
    parsed = parsing.parse_log_lines(lines_df(spark, rows))
    results = [
        sorted((r.line_no, r.timestamp) for r in fill_timestamps(parsed, bucket_lines=b).collect()) for b in (1, 2, 5, 100)
    ]
    assert all(r == results[0] for r in results)
    first = dict(results[0])
    assert first[1] == first[4] == dt.datetime(2026, 8, 1, 9, 0, 4)
    assert first[7] == dt.datetime(2026, 8, 1, 9, 0, 4) and first[39] == dt.datetime(2026, 8, 1, 9, 0, 36)


def test_file_without_times_stays_untimed(spark):
    rows = [(1, "plain text"), (2, "more text")]
    assert all(r.timestamp is None for r in ingest_raw_lines(lines_df(spark, rows), cap=None).collect())


def test_parse_quality_counts(spark):
    from logscope.operators.overview import parse_quality_by_file

    timed = lines_df(spark, EDGE_LINES)
    untimed = lines_df(spark, [(1, "plain"), (2, " "), (3, "not-a-time [INFO] service=a x")], "/logs/plc.log", "plc.log", 2)
    got = {r.source_path: r for r in parse_quality_by_file(timed.unionByName(untimed)).collect()}
    a = got["/logs/app/application.log"]
    assert (a.lines, a.blank_lines, a.unparsed_lines, a.unknown_severity, a.untimed_lines, a.unfilled_lines) == (12, 1, 3, 4, 4, 0)
    b = got["/logs/plc.log"]
    assert (b.lines, b.blank_lines, b.unparsed_lines, b.untimed_lines, b.unfilled_lines) == (3, 1, 1, 2, 2)


def test_reading_times_matches_each_line_once(spark):
    lines = spark.range(3).select(F.col("id").cast("string").alias("raw_line"))
    plan = parsing.line_times(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(parsing._LEVEL_PATTERN) == 1
