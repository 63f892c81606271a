"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from logscope import jobs
from logscope.plans.ingest import ingest_all_layouts, ingest_raw_lines, parse_partitions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled_columns(df) -> set[str]:
    """Names of all columns that the plan's shuffles carry."""
    execution = df._jdf.queryExecution()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", execution.explainString(mode))
    assert inputs
    return {re.sub(r"#\d+L?$", "", name) for columns in inputs for name in columns.split(", ")}


LOG_JOBS = [
    "top_error_signatures",
    "failures_by_component",
    "correlated_windows",
    "window_event_samples",
    "window_signature_pairs",
    "log_overview",
    "errors_matching",
    "affected_after_first",
]


@pytest.mark.parametrize("name", LOG_JOBS)
def test_log_jobs_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scans_prune_columns_and_push_filters(spark, sf001):
    ingest = _plan(jobs.fill_timestamps(spark, sf001))
    assert "ReadSchema: struct<source_path:string,source_file:string,line_no:bigint,raw_line:string>" in ingest
    assert "received_at" not in ingest
    failures = _plan(jobs.top_error_signatures(spark, sf001))
    assert "In(severity, [CRITICAL,ERROR])" in failures
    assert "raw_line" not in failures


def test_ingest_shuffles_raw_lines_once_by_file_and_bucket(spark, sf001):
    plan = _plan(jobs.fill_timestamps(spark, sf001))
    assert plan.count("hashpartitioning(source_path") >= 1
    assert "CartesianProduct" not in plan


def test_parsing_tasks_stay_small(spark):
    input_of_160_mb = spark.range(20_000_000)
    assert parse_partitions(input_of_160_mb) >= 19


def _lines_that_compress_well(spark, path):
    """800,000 equal lines of one file in a table of a few hundred kilobytes."""
    spark.range(1, 800_001, 1, 1).select(
        F.lit("plc.log").alias("source_file"), F.lit(2).alias("source_rank"), F.lit("/logs/plc.log").alias("source_path"),
        F.col("id").alias("line_no"), F.lit("2026-05-04T10:00:00Z [INFO] service=press ready").alias("raw_line"),
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("ingestion", [ingest_raw_lines, ingest_all_layouts])
def test_lines_that_compress_well_get_enough_tasks(spark, tmp_path, ingestion):
    plan = _plan(ingestion(_lines_that_compress_well(spark, str(tmp_path / "lines"))))
    tasks = re.findall(r"hashpartitioning\(source_path#\d+, _bucket#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)
    assert tasks and min(map(int, tasks)) >= 7


def test_keyword_search_limits_per_keyword_before_joining(spark, sf001):
    plan = _plan(jobs.keyword_search(spark, sf001))
    assert "WindowGroupLimit" in plan and "MapInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_keyword_search_shuffles_numbers_instead_of_log_rows(spark, sf001):
    shuffled = _shuffled_columns(jobs.keyword_search(spark, sf001))
    assert "_number" in shuffled and "message" not in shuffled


def test_question_evidence_does_not_shuffle_log_rows(spark, sf001):
    assert "message" not in _shuffled_columns(jobs.question_evidence(spark, sf001))


def test_retrieval_scores_in_cells(spark, sf001):
    for name in ("similar_incidents_dense", "similar_incidents_tfidf"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "MapInArrow" in plan and "CoGroups" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_window_samples_limit_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.window_event_samples(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2
