"""Log files and incident indexes that grow piece by piece, and alerts on new failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logscope import tables
from logscope.operators.tfidf import tfidf_index
from logscope.plans import growing_indexes, indexes
from logscope.plans.ingest import ingest_log_files
from logscope.streaming import alerts, growing

LINE = "2026-05-04T10:{:02}:00Z [ERROR] service={} {}"


def same(got, want):
    return got.count() == want.count() and got.exceptAll(want).count() == 0


def rounded(index):
    return index.select("incident_id", "term", F.round("weight", 9), F.round("idf", 9))


def test_nothing_ingested_is_an_empty_table(spark, tmp_path):
    assert growing.read_growing_logs(spark, str(tmp_path)).count() == alerts.read_alerts(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("max_segments", [1, 16])
def test_added_incidents_equal_a_full_rebuild(spark, sf001, tmp_path, max_segments):
    incidents, vectors = (tables.read_table(spark, sf001, name) for name in ("incidents", "incident_vectors"))
    path, part = str(tmp_path / "grown"), F.abs(F.xxhash64("incident_id")) % 3
    for chosen in (2, 0, 1, 0):
        growing_indexes.add_incidents(incidents.filter(part == chosen), vectors, path, max_segments)
    assert same(rounded(growing_indexes.read_sparse_index(spark, path)), rounded(tfidf_index(incidents)))
    whole, _ = indexes.build_incident_index(incidents, vectors, str(tmp_path / "whole"), force=True)
    assert same(growing_indexes.read_dense_index(spark, path), whole)


def test_later_records_replace_and_bad_additions_change_nothing(spark, sf001, tmp_path):
    some = tables.read_table(spark, sf001, "incidents").orderBy("incident_id").limit(5)
    vectors, path = tables.read_table(spark, sf001, "incident_vectors"), str(tmp_path)
    assert growing_indexes.add_incidents(some, vectors, path) == 5
    one = some.limit(1).withColumn("title", F.lit("renamed zebra"))
    later, earlier = (one.withColumn("recorded_at", F.expr(f"recorded_at {sign} INTERVAL 1 DAY")) for sign in "+-")
    assert growing_indexes.add_incidents(earlier, vectors, path) == 0
    assert growing_indexes.add_incidents(some.limit(0), vectors, path) == 0
    assert growing_indexes.add_incidents(later, vectors, path) == 1
    want = rounded(tfidf_index(some.join(later, "incident_id", "left_anti").unionByName(later)))
    assert same(rounded(growing_indexes.read_sparse_index(spark, path)), want)
    for bad in (later.union(later), later.withColumn("incident_id", F.lit(None).cast("string"))):
        with pytest.raises(ValueError):
            growing_indexes.add_incidents(bad, vectors, path)
    assert same(rounded(growing_indexes.read_sparse_index(spark, path)), want)
