"""Model calls with in-process stand-in models, reports and batch answering."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import sys

import pytest
from conftest import lines_df
from pyspark import cloudpickle

from logscope.operators import inference
from logscope.plans import answers, ingest, report

# The stand-in models below run on Python workers, which cannot import tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INC_SCHEMA = (
    "incident_id string, title string, component_affected string, error_signature string, "
    "root_cause string, resolution_steps array<string>, severity string, tags array<string>"
)


class Flaky:
    """Fails on its first call for each prompt, then answers."""

    def __init__(self):
        self.seen = set()

    def __call__(self, prompt, system=None, json_mode=False):
        if prompt not in self.seen:
            self.seen.add(prompt)
            raise ConnectionError("first call fails")
        return " ok "


def always_fails(prompt, system=None, json_mode=False):
    raise TimeoutError("model timed out")


def echo(prompt, system=None, json_mode=False):
    return "  answer: " + prompt[-20:] + "  "


def test_generate_replies_attempts(spark):
    prompts = spark.createDataFrame([(1, "p1"), (2, "p2")], "id long, prompt string")
    ok = {r.id: r for r in inference.generate_replies(prompts, echo).collect()}
    assert ok[1].attempts == 1 and ok[1].reply == "answer: p1" and ok[1].error is None
    flaky = {r.id: r for r in inference.generate_replies(prompts, Flaky()).collect()}
    assert flaky[1].attempts == 2 and flaky[1].reply == "ok" and flaky[1].error is None
    bad = {r.id: r for r in inference.generate_replies(prompts, always_fails, concurrency=2).collect()}
    assert bad[1].attempts == 2 and bad[1].reply is None and "timed out" in bad[1].error


def test_hashing_embedder(spark):
    df = spark.createDataFrame([("disk full on node",), ("",)], "t string")
    rows = inference.embed_texts(df, "t", inference.HashingEmbedder(16)).collect()
    assert len(rows[0].embedding) == 16 and abs(sum(x * x for x in rows[0].embedding) - 1) < 1e-5
    assert all(x == 0 for x in rows[1].embedding)


@pytest.fixture(scope="module")
def small_logs(spark):
    # Made-up failure bursts from two sources.
    app = [(i, f"2026-08-01T09:0{i % 5}:00Z [ERROR] service=api Disk full on volume {i}") for i in range(1, 9)]
    plc = [(i, f"2026-08-01T09:0{i % 5}:30Z [CRITICAL] service=plc-1 Conveyor stalled {i}") for i in range(1, 5)]
    raw = lines_df(spark, app).unionByName(lines_df(spark, plc, "/logs/plc.log", "plc.log", 2))
    return ingest.ingest_raw_lines(raw, cap=None)


@pytest.fixture(scope="module")
def small_incidents(spark):
    return spark.createDataFrame(
        [("INC-1", "Disk full", "api", "Disk full on volume", "log growth", ["rotate logs"], "HIGH", ["disk"]),
         ("INC-2", "Conveyor stall", "plc", "Conveyor stalled", "belt jam", ["clear jam"], "MEDIUM", ["plc"])],
        INC_SCHEMA,
    )


@pytest.mark.parametrize("model,origin", [(None, "offline"), (always_fails, "fallback")])
def test_report_keeps_evidence(spark, small_logs, small_incidents, model, origin):
    stamp = dt.datetime(2026, 8, 2, tzinfo=dt.timezone.utc)
    result = report.incident_analysis(small_logs, small_incidents, model, run_time=stamp)
    sections = {r.position: r for r in result.sections.collect()}
    assert [sections[i].section for i in range(1, 10)] == [
        "Executive summary", "Incident summary", "Major issues", "Timeline", "Root causes",
        "Supporting evidence", "Similar incidents", "Recommended actions", "Confidence",
    ]
    assert sections[3].origin == "CURRENT EVIDENCE" and "Disk full on volume <n>" in sections[3].body
    assert "INC-" in sections[7].body and sections[7].origin == "HISTORICAL CONTEXT"
    assert result.analysis.first().origin == origin
    if origin == "fallback":
        assert "Low" in sections[9].body
    out = tempfile.mkdtemp(prefix="logscope-report-")
    written = {r.output: r.rows for r in report.write_report(result, small_logs, out).collect()}
    assert written["report"] == 9 and written["analysis"] == 1 and written["hits"] == 2
    text = "\n".join(r.value for r in report.read_report_output(spark, out, "report").collect())
    assert "Generated: 2026-08-02 00:00:00 UTC" in text and "## Timeline [CURRENT EVIDENCE]" in text


def test_a_report_replaces_the_one_before_under_the_same_names(spark, small_logs, small_incidents, tmp_path):
    for minute, logs in enumerate([small_logs, small_logs.limit(0)]):
        stamp = dt.datetime(2026, 8, 2, 0, minute, tzinfo=dt.timezone.utc)
        result = report.incident_analysis(logs, small_incidents, run_time=stamp)
        written = {r.output: r.rows for r in report.write_report(result, logs, str(tmp_path), "shift").collect()}
        tables = {name: spark.table(f"shift_{name}") for name in written}
        text = "\n".join(r.value for r in tables.pop("report").collect())
        assert f"00:0{minute}:00 UTC" in text
        assert {name: table.count() for name, table in tables.items()} == {n: c for n, c in written.items() if n != "report"}
        assert (written["signatures"] > 0) == (minute == 0)


def test_answers_turn_failures_into_text(spark, small_logs, small_incidents):
    # Made-up chat turns.
    turns = spark.createDataFrame(
        [(1, 1, "Why is the disk full?", "Because logs grew.", dt.datetime(2026, 8, 1)),
         (1, 2, "What about conveyor stalls?", None, dt.datetime(2026, 8, 1, 0, 1))],
        "conv_id long, turn long, question string, answer string, asked_at timestamp",
    )
    prompts = answers.question_prompts(turns, small_logs, small_incidents).collect()
    assert len(prompts) == 1 and "Conveyor stalled" in prompts[0].prompt
    assert "User: Why is the disk full?" in prompts[0].prompt and "INC-2" in prompts[0].prompt
    got = answers.answer_questions(turns, small_logs, small_incidents, always_fails).collect()
    assert len(got) == 1 and got[0].answer.startswith("Error: ") and got[0].attempts == 2
