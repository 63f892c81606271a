"""TF-IDF index laws and distances, incident text forms and index builds."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logscope.operators import incidents as inc
from logscope.operators import tfidf
from logscope.plans import indexes

SCHEMA = (
    "incident_id string, title string, component_affected string, error_signature string, "
    "root_cause string, resolution_steps array<string>, severity string, tags array<string>"
)


def _incidents(spark, titles):
    return spark.createDataFrame(
        [(f"INC-{i}", t, None, None, None, None, None, None) for i, t in enumerate(titles, 1)], SCHEMA
    )


def test_tfidf_distances(spark):
    docs = _incidents(spark, ["plc timeout timeout", "database timeout", "disk quota"])
    queries = spark.createDataFrame([(1, "plc timeout unseen"), (2, "   ")], "qid long, q string")
    got = {r.incident_id: r.distance for r in tfidf.similar_incidents_tfidf(queries, ["qid"], "q", docs).collect()}
    assert got == pytest.approx({"INC-1": 0.056914, "INC-2": 0.633553, "INC-3": 1.0}, abs=1e-6)


def test_unknown_terms_still_get_k_hits(spark):
    docs = _incidents(spark, ["alpha beta", "gamma", "delta", "", "epsilon"])
    queries = spark.createDataFrame([(1, "zzz")], "qid long, q string")
    rows = tfidf.similar_incidents_tfidf(queries, ["qid"], "q", docs).orderBy("rank").collect()
    assert [r.incident_id for r in rows] == ["INC-1", "INC-2", "INC-3", "INC-4"]
    assert all(r.distance == 1.0 for r in rows)


def test_weights_are_unit_length(spark):
    docs = _incidents(spark, ["a bb bb ccc", "Bb dd_1 ÉÉ", "x"])
    index = tfidf.tfidf_index(docs).groupBy("incident_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    got = {r.incident_id: r.s for r in index.collect()}
    assert set(got) == {"INC-1", "INC-2"} and all(math.isclose(v, 1.0) for v in got.values())


def test_documents_and_metadata(spark):
    row = ("INC-7", " T ", "", "sig", None, ["s1", "s2"], "high", ["a", "a", "B "])
    df = spark.createDataFrame([row], SCHEMA)
    d = inc.incident_documents(df).first()
    assert d.labelled.split("\n") == [
        "Incident INC-7:  T ",
        "Component affected: ",
        "Error signature: sig",
        "Root cause: ",
        "Resolution steps: s1; s2",
        "Severity: high",
        "Tags: a, a, B ",
    ]
    assert d.compact == " T   sig  s1; s2 a, a, B "
    m = inc.incident_metadata(df).first()
    assert (m.title, m.component_affected, m.severity, m.tags) == (" T ", "", "high", "a, a, B ")


def test_index_builds(spark):
    root = tempfile.mkdtemp(prefix="logscope-idx-")
    docs = _incidents(spark, ["plc timeout", "disk full"])
    vectors = spark.createDataFrame([("INC-1", [1.0, 0.0]), ("INC-2", None)], "incident_id string, embedding array<float>")
    index, count = indexes.build_incident_index(docs, vectors, os.path.join(root, "dense"))
    assert count == 1
    again, count2 = indexes.build_incident_index(_incidents(spark, ["x", "y", "z"]), vectors, os.path.join(root, "dense"))
    assert count2 == 1 and again.first().document.startswith("Incident INC-1: plc timeout")
    _, count3 = indexes.build_incident_index(
        _incidents(spark, ["x"]), vectors, os.path.join(root, "dense"), force=True
    )
    assert count3 == 1 and indexes.read_incident_index(spark, os.path.join(root, "dense")).first().document.startswith("Incident INC-1: x")
    postings, version = indexes.build_tfidf_index(docs, os.path.join(root, "tfidf"))
    assert postings.count() == 4
    _, version2 = indexes.build_tfidf_index(_incidents(spark, ["one"]), os.path.join(root, "tfidf"))
    latest = indexes.read_tfidf_index(spark, os.path.join(root, "tfidf"))
    assert version2 > version and {r.term for r in latest.collect()} == {"one"}
