"""Properties of the time fill and of parsing, over generated files."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logscope.operators.filling import fill_timestamps
from logscope.operators.parsing import parse_log_lines

BASE = dt.datetime(2026, 8, 1, 9, 0, 0)

files = st.lists(
    st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=3600)), min_size=1, max_size=30),
    min_size=1,
    max_size=4,
)


def _rows(spec):
    rows = []
    for f, lines in enumerate(spec):
        for n, sec in enumerate(lines, start=1):
            ts = None if sec is None else BASE + dt.timedelta(seconds=sec)
            rows.append((f"f{f}.log", 0, f"/p/f{f}.log", n, "x", ts))
    return rows


def _expected(rows):
    """Times by (path, line): the last one seen in the file so far, else the file's first."""
    seen, first, out = {}, {}, {}
    for _, _, path, line_no, _, time in sorted(rows, key=lambda r: (r[2], r[3])):
        if time is not None:
            seen[path] = time
            first.setdefault(path, time)
        out[path, line_no] = seen.get(path)
    filled = {key: first.get(key[0]) if time is None else time for key, time in out.items()}
    return {key: None if time is None else pd.Timestamp(time) for key, time in filled.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=files, bucket=st.integers(min_value=1, max_value=12), parts=st.integers(min_value=1, max_value=5))
def test_fill_matches_forward_then_backward_fill(spark, spec, bucket, parts):
    rows = _rows(spec)
    df = spark.createDataFrame(
        rows, "source_file string, source_rank int, source_path string, line_no long, raw_line string, timestamp timestamp"
    ).repartition(parts)
    got = {(r.source_path, r.line_no): r.timestamp for r in fill_timestamps(df, bucket_lines=bucket).collect()}
    assert {k: (None if v is None else pd.Timestamp(v)) for k, v in got.items()} == _expected(rows)


words = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r"), max_size=40)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(words, min_size=1, max_size=20))
def test_every_line_gives_one_row(spark, lines):
    df = spark.createDataFrame(
        [("a.log", 0, "/a.log", i + 1, text) for i, text in enumerate(lines)],
        "source_file string, source_rank int, source_path string, line_no long, raw_line string",
    )
    parsed = parse_log_lines(df).collect()
    assert sorted(r.line_no for r in parsed) == list(range(1, len(lines) + 1))
    assert all(r.severity in {"DEBUG", "INFO", "WARN", "ERROR", "CRITICAL", "UNKNOWN"} for r in parsed)
