"""Search by meaning agrees with a plain numpy search over the same texts."""

from __future__ import annotations

import numpy as np
import pytest

from logscope import jobs, tables
from logscope.operators.incidents import labelled_document
from logscope.operators.inference import TermCountEmbedder
from logscope.operators.signatures import with_signature


def unit(texts):
    vectors = np.array(TermCountEmbedder()(texts), float)
    sizes = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(sizes > 0, sizes, 1)[:, None], sizes > 0


def nearest(queries: dict, index: dict, k: int) -> set:
    """(query, rank, hit, distance) of the k smallest distances, ties to the smaller key."""
    (q, asked), (x, indexed), keys = unit(queries.values()), unit(index.values()), list(index)
    out = set()
    for query, distances, live in zip(queries, np.round(1 - q @ x.T, 6), asked):
        if live:
            best = sorted((d + 0.0, key) for d, key, ok in zip(distances.tolist(), keys, indexed) if ok)[:k]
            out |= {(query, rank, key, d) for rank, (d, key) in enumerate(best, 1)}
    return out


def test_incidents_found_by_text(spark, sf001):
    incidents = spark.read.parquet(f"{sf001}/incidents.parquet")
    index = {r.incident_id: r.text for r in incidents.select("incident_id", labelled_document().alias("text")).collect()}
    turns = spark.read.parquet(f"{sf001}/chat_turns.parquet").collect()
    queries = {f"{r.conv_id}/{r.turn}": r.question for r in turns}
    queries["report"] = jobs.retrieval_query(spark, sf001).first()[0]
    got = {tuple(r) for r in jobs.search_incidents_by_text(spark, sf001).collect()}
    assert got == nearest(queries, index, 4)


def test_log_messages_found_by_text(spark, sf001):
    logs = with_signature(tables.logs(spark, sf001, cap=None)).select("signature", "timestamp").collect()
    queries = {(r.conv_id, r.turn): r.question for r in spark.read.parquet(f"{sf001}/chat_turns.parquet").limit(20).collect()}
    rows = [r for r in jobs.semantic_log_search(spark, sf001).collect() if (r.conv_id, r.turn) in queries]
    got = {((r.conv_id, r.turn), r.rank, r.signature, r.distance) for r in rows}
    assert got == nearest(queries, {r.signature: r.signature for r in logs}, 40)
    one = rows[0]
    assert one.lines == sum(r.signature == one.signature for r in logs)
    assert one.last_seen == max(r.timestamp for r in logs if r.signature == one.signature and r.timestamp)


@pytest.mark.parametrize("name", ["incident_signature_matches", "recommend_fixes_by_window", "component_failure_bursts",
                                  "search_incidents_by_text", "semantic_log_search", "evaluate_incident_retrieval"])
def test_odd_tables(spark, odd_dir, name):
    frame = getattr(jobs, name)(spark, odd_dir)
    assert frame.collect(), "the odd tables hold failures, questions and incidents"
