"""Empty and tiny inputs, long files, and facts in evidence texts."""

import pytest
from conftest import lines_df
from pyspark.sql import functions as F

from logscope import jobs
from logscope.operators import evidence, signatures
from logscope.plans import indexes, ingest, report

LINES = "source_path string, source_file string, source_rank int, line_no long, raw_line string, received_at timestamp"


@pytest.fixture(params=[[], [("/a", "application.log", 0, 1, "  ", None)]], ids=["no lines", "blank line"])
def empty_folder(spark, request, tmp_path):
    spark.createDataFrame(request.param, LINES).write.parquet(str(tmp_path / "log_lines.parquet"))
    return str(tmp_path)


def test_jobs_on_logs_without_rows(spark, empty_folder):
    assert tuple(jobs.log_overview(spark, empty_folder).first()) == (0, 0, 0)
    assert jobs.error_signatures(spark, empty_folder).collect() == []
    assert [r[0] for r in jobs.count_errors_matching(spark, empty_folder).collect()] == [0]
    assert [r.query for r in jobs.retrieval_query(spark, empty_folder).collect()] == ["system failure"]


def test_long_files_are_kept_whole_unless_a_cap_is_given(spark):
    lines = spark.range(1, 60_001).select(
        F.lit("application.log").alias("source_file"), F.lit(0).alias("source_rank"), F.lit("/long").alias("source_path"),
        F.col("id").alias("line_no"), F.lit("text").alias("raw_line"))
    assert ingest.ingest_raw_lines(lines).count() == 60_000
    assert ingest.ingest_raw_lines(lines, cap=50_000).count() == 50_000


def test_signature_onsets_count_failures_late_in_long_files(spark, tmp_path):
    rows = [("/long", "application.log", 0, n, f"2026-05-04T10:00:00Z [ERROR] service=press host=h belt {name} stopped", None)
            for n, name in ((1, "early"), (50_001, "early"), (50_002, "late"))]
    spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / "log_lines.parquet"))
    assert sorted(r.failures for r in jobs.signature_source_onsets(spark, str(tmp_path)).collect()) == [1, 2]


def _logs(spark):
    return ingest.ingest_raw_lines(lines_df(spark, [
        (i, f"2026-05-04T10:0{i % 3}:00Z [{'ERROR' if i % 2 else 'INFO'}] service=press{i % 2} host=h belt number {i} stopped")
        for i in range(1, 9)
    ]))


def test_evidence_states_the_counts_of_the_logs(spark):
    text = evidence.evidence_summary(_logs(spark)).first().summary
    assert "4 failures in 8 log rows of 1 sources" in text
    assert "4 press1" in text and "press0" not in text.split("FAILURES BY COMPONENT")[1].split("\n\n")[0]
    assert "4 times from 4 May 10:00:00 to 4 May 10:02:00" in text


def test_evidence_reads_the_logs_at_most_three_times(spark, tmp_path, monkeypatch):
    reads = []
    for module, name in ((evidence, "log_volumes"), (signatures, "top_error_signatures")):
        monkeypatch.setattr(module, name, lambda logs, f=getattr(module, name), n=name: reads.append(n) or f(logs))
    _logs(spark).write.parquet(str(tmp_path / "logs"))
    plan = evidence.evidence_summary(spark.read.parquet(str(tmp_path / "logs")))._jdf.queryExecution().optimizedPlan().toString()
    assert reads == ["log_volumes", "top_error_signatures"] and plan.count("raw_line") <= 2


def test_one_carriage_return_is_the_line_ending(spark):
    from logscope.sources.log_lines import scan_log_files

    parsed = ingest.ingest_raw_lines(scan_log_files(lines_df(spark, [(1, "abc\r\r")])))
    assert parsed.first().raw_line == "abc\r"


def test_postings_hold_the_weights_only(spark, tmp_path):
    incidents = spark.createDataFrame(
        [("INC-1", "belt torn", None, None, None, None, None, None)],
        "incident_id string, title string, component_affected string, error_signature string, root_cause string, "
        "resolution_steps array<string>, severity string, tags array<string>")
    _, version = indexes.build_tfidf_index(incidents, str(tmp_path / "index"))
    assert spark.read.parquet(f"{version}/postings").columns == ["incident_id", "term", "weight"]


def test_report_shows_whole_examples(spark):
    message = "stopped " + "very " * 60 + "hard"
    logs = ingest.ingest_raw_lines(lines_df(spark, [(1, f"2026-05-04T10:00:00Z [ERROR] service=a {message}")]))
    top = signatures.top_error_signatures(logs)
    from logscope.operators import correlation

    hits = spark.createDataFrame([], "rank int, incident_id string, title string, component_affected string, severity string, distance double")
    analysis = report.analysis_with_fallback(logs, None, hits=hits)
    sections = report.report_sections(top, correlation.top_correlated_windows(logs), hits, analysis)
    assert message in sections.filter("position = 3").first().body
