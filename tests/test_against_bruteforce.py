"""Jobs over whole test tables compared with the plain-Python statements."""

from __future__ import annotations

import os

import bruteforce as B
import numpy as np
import pandas as pd
import pytest

from logscope import jobs

LOG_COLS = ["source_path", "line_no", "raw_line", "timestamp", "log_source", "component", "host",
            "trace_id", "order_id", "severity", "message"]


def _table(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def _norm(df):
    df = df[LOG_COLS].copy()
    df["timestamp"] = pd.to_datetime(df["timestamp"]).astype("datetime64[us]").astype(str)
    return df.sort_values(LOG_COLS).reset_index(drop=True)


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected_logs(folder):
    return B.logs(_table(folder, "log_lines"))


def test_logs_match(spark, folder, expected_logs):
    got = jobs.ingest_log_files(spark, folder).toPandas()
    pd.testing.assert_frame_equal(_norm(got), _norm(expected_logs))


def test_signatures_match(spark, folder, expected_logs):
    exp = B.error_signatures(expected_logs)
    got = {
        r.signature: (r["count"], list(r.sources), list(r.components), r.first_seen, r.last_seen, r.example)
        for r in jobs.error_signatures(spark, folder).collect()
    }
    assert set(got) == set(exp)
    for sig, (count, sources, components, first, last, example) in exp.items():
        g = got[sig]
        assert (g[0], g[1], g[2], g[5]) == (count, sources, components, example)
        assert pd.Timestamp(g[3]) == pd.Timestamp(first) and pd.Timestamp(g[4]) == pd.Timestamp(last)


def test_top_signatures_order(spark, folder, expected_logs):
    exp = B.error_signatures(expected_logs)
    order = sorted(exp, key=lambda s: (-exp[s][0], s.encode("utf-8")))[:15]
    got = [r.signature for r in jobs.top_error_signatures(spark, folder).orderBy("rank").collect()]
    assert got == order


@pytest.mark.parametrize("minutes", [5, 7])
def test_windows_match(spark, folder, expected_logs, minutes):
    exp = B.correlated_windows(expected_logs, minutes)
    job = jobs.correlated_windows if minutes == 5 else jobs.correlated_windows_custom_width
    got = {
        pd.Timestamp(r.window_start): (pd.Timestamp(r.window_end), pd.Timestamp(r.anchor_timestamp),
                                       list(r.sources_involved), r.event_count)
        for r in job(spark, folder).collect()
    }
    assert got == {k: (v[0], pd.Timestamp(v[1]), v[2], v[3]) for k, v in exp.items()}


def test_overview_laws(spark, folder):
    total = jobs.log_overview(spark, folder).first()
    assert sum(r.rows for r in jobs.severity_distribution(spark, folder).collect()) == total.total_rows
    assert sum(r.rows for r in jobs.records_per_source(spark, folder).collect()) == total.total_rows
    assert sum(r.total_rows for r in jobs.daily_log_overview(spark, folder).collect()) == total.total_rows
    per_window = jobs.window_source_counts(spark, folder).groupBy("window_start").sum("event_count")
    windows = {r.window_start: r.event_count for r in jobs.correlated_windows(spark, folder).collect()}
    assert {r[0]: r[1] for r in per_window.collect()} == windows


def test_timeline_positions(spark, folder, expected_logs):
    got = jobs.log_timeline(spark, folder).orderBy("position").toPandas()
    assert list(got["position"]) == list(range(1, len(expected_logs) + 1))
    keys = expected_logs.apply(B.event_key, axis=1).sort_values().tolist()
    got_keys = [
        (pd.isna(r.timestamp), pd.Timestamp(0) if pd.isna(r.timestamp) else pd.Timestamp(r.timestamp), 0, r.source_path, r.line_no)
        for r in got.itertuples()
    ]
    assert [(k[0], k[1], k[3], k[4]) for k in got_keys] == [(k[0], pd.Timestamp(k[1]), k[3], k[4]) for k in keys]


def test_keyword_search_matches(spark, folder, expected_logs):
    turns = _table(folder, "chat_turns").drop_duplicates(["conv_id", "turn"])
    lg = expected_logs.copy()
    lg["_lower"] = lg["message"].str.lower()
    lg["_key"] = lg.apply(B.event_key, axis=1)
    lg = lg.sort_values("_key", key=lambda s: s.map(lambda k: (k[0], k[1].value, k[2], k[3], k[4])))
    got = {}
    for r in jobs.keyword_search(spark, folder).collect():
        got.setdefault((r.conv_id, r.turn), []).append((r.pos, r.source_path, r.line_no))
    checked = 0
    for t in turns.itertuples():
        kws = B.keywords(t.question)
        mask = lg["_lower"].map(lambda m: any(k in m for k in kws)) if kws else pd.Series(False, index=lg.index)
        exp = list(zip(lg[mask]["source_path"], lg[mask]["line_no"]))[-40:]
        g = [(p, n) for _, p, n in sorted(got.get((t.conv_id, t.turn), []))]
        assert g == exp, (t.question, kws)
        checked += 1
    assert checked == len(turns)


def test_tfidf_retrieval_matches(spark, folder):
    inc = _table(folder, "incidents")

    def compact(r):
        text = lambda x: x if isinstance(x, str) else ""
        joined = lambda a, s: s.join(a) if a is not None else ""
        return " ".join([text(r.title), text(r.component_affected), text(r.error_signature), text(r.root_cause),
                         joined(r.resolution_steps, "; "), joined(r.tags, ", ")])

    weights, idf = B.tfidf({r.incident_id: compact(r) for r in inc.itertuples()})
    got = {}
    for r in jobs.similar_incidents_tfidf(spark, folder).collect():
        got.setdefault((r.conv_id, r.turn), []).append((r["rank"], r.incident_id, r.distance))
    turns = _table(folder, "chat_turns").drop_duplicates(["conv_id", "turn"])
    live = [t for t in turns.itertuples() if t.question.strip()]
    assert len(got) == len(live)
    for t in live:
        q = B.query_vector(t.question, idf)
        dist = {i: 1 - sum(q.get(term, 0) * x for term, x in w.items()) for i, w in weights.items()}
        exp = B.top_k(dist, 4)
        g = sorted(got[(t.conv_id, t.turn)])
        assert [x[1] for x in g] == [e[0] for e in exp]
        assert np.allclose([x[2] for x in g], [e[1] for e in exp], atol=1e-9)


def _usable(v):
    return v is not None and len(v) > 0 and np.linalg.norm(np.asarray(v, dtype=float)) > 0


def _dense_expected(folder):
    qv = _table(folder, "question_vectors").drop_duplicates(["conv_id", "turn"])
    iv = _table(folder, "incident_vectors")
    queries = {(r.conv_id, r.turn): r.embedding for r in qv.itertuples() if _usable(r.embedding)}
    index = {r.incident_id: r.embedding for r in iv.itertuples() if _usable(r.embedding)}
    return B.cosine_top_k(queries, index, 4)


def test_dense_retrieval_matches(spark, folder):
    exp = _dense_expected(folder)
    got = {}
    for r in jobs.similar_incidents_dense(spark, folder).collect():
        got.setdefault((r.conv_id, r.turn), []).append((r["rank"], r.incident_id, r.distance))
    assert set(got) == set(exp)
    for key, hits in exp.items():
        g = sorted(got[key])
        assert [x[1] for x in g] == [h[0] for h in hits]
        assert np.allclose([x[2] for x in g], [h[1] for h in hits], atol=1e-9)


def test_approximate_retrieval_recall(spark, folder):
    exp = _dense_expected(folder)
    got = {}
    rows = jobs.approx_similar_incidents(spark, folder).collect()
    for r in rows:
        got.setdefault((r.conv_id, r.turn), []).append(r)
    assert set(got) == set(exp)
    assert all(sorted(x["rank"] for x in v) == [1, 2, 3, 4] and len({x.incident_id for x in v}) == 4 for v in got.values())
    pairs = sum(len(v) for v in exp.values())
    found = sum(len({h[0] for h in v} & {x.incident_id for x in got[k]}) for k, v in exp.items())
    assert found / pairs >= 0.9


def test_json_recovery_matches(spark, folder):
    replies = _table(folder, "model_replies")
    replies = replies[replies["kind"] == "analysis"]
    got = {r.reply_id: r for r in jobs.extract_json_replies(spark, folder).collect()}
    assert len(got) == len(replies)
    for r in replies.itertuples():
        exp = None if (r.error is not None or r.reply is None) else B.extract_analysis(r.reply)
        g = got[r.reply_id]
        assert g.ok == (exp is not None), r.reply
        if exp is None:
            assert g.error
        else:
            summary = exp.get("executive_summary")
            assert g.executive_summary == (summary if isinstance(summary, str) else None)


def test_recent_turns_match(spark, folder):
    turns = _table(folder, "chat_turns").drop_duplicates(["conv_id", "turn"])
    got = {(r.conv_id, r.turn): r.history for r in jobs.recent_turns(spark, folder).collect()}
    for _, g in turns.groupby("conv_id"):
        g = g.sort_values("turn")
        for t in g.itertuples():
            prev = g[(g.turn < t.turn) & g.answer.notna()].tail(3)
            exp = "\n".join(f"User: {p.question}\nAssistant: {p.answer}" for p in prev.itertuples())
            assert got[(t.conv_id, t.turn)] == exp
