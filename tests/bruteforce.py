"""Plain-Python statements of what the jobs compute, used as test oracles.

Written line by line from the behaviour the library documents, with Python's
``re`` and pandas instead of Spark, so that a shared mistake is unlikely.
They load whole tables into memory and are only meant for small test data.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

NAMES = ["application.log", "docker.log", "plc.log"]
ALIASES = {"WARNING": "WARN", "FATAL": "CRITICAL", "ERR": "ERROR"}
KNOWN = {"DEBUG", "INFO", "WARN", "ERROR", "CRITICAL"}
UNICODE_SPACE = "".join(
    chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def ustrip(text: str) -> str:
    return text.strip(UNICODE_SPACE)


def is_blank(text: str) -> bool:
    return ustrip(text) == ""


def parse_time(token: str):
    m = re.match(
        r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?$", token
    )
    if not m:
        return None
    try:
        ts = pd.Timestamp(token)
    except (ValueError, OverflowError):
        return None
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.floor("us")


def severity(raw: str) -> str:
    level = raw.strip().upper()
    level = ALIASES.get(level, level)
    return level if level in KNOWN else "UNKNOWN"


def word_end(text: str, at: int) -> int:
    while at < len(text) and not text[at].isspace():
        at += 1
    return at


def space_end(text: str, at: int) -> int:
    while at < len(text) and text[at].isspace():
        at += 1
    return at


def read_fields(text: str) -> tuple[dict[str, str], str]:
    """Leading key=value words and the text after them; at least one character stays as text."""
    fields, at = {}, 0
    while True:
        end = word_end(text, at)
        after = space_end(text, end)
        name, _, value = text[at:end].partition("=")
        is_name = name[:1].isalpha() and name[:1].isascii() or name[:1] == "_"
        if not (is_name and value and all(c.isalnum() or c == "_" for c in name)):
            break
        if after == len(text):  # only white space would be left
            after -= 1
            if after <= end:
                break
        fields[name] = value
        at = after
    return fields, text[at:]


def parse_line(line: str) -> dict:
    time_end = word_end(line, 0)
    level_start = space_end(line, time_end)
    level_end = word_end(line, level_start)
    level, rest = line[level_start:level_end], space_end(line, level_end)
    named = level[:1] == "[" and level[-1:] == "]" and level[1:-1].isalpha() and level.isascii() and level.isupper()
    fields, message = read_fields(line[rest:]) if time_end and named and rest > level_end else ({}, line)
    kept = {"log_source": "source", "component": "service", "host": "host", "trace_id": "traceId", "order_id": "orderId"}
    out = {column: fields.get(key, "" if column.endswith("_id") else "unknown") for column, key in kept.items()}
    matched = bool(fields)
    return out | {
        "timestamp": parse_time(line[:time_end]) if matched else None,
        "severity": severity(level[1:-1]) if matched else "UNKNOWN",
        "message": ustrip(message if matched else line),
        "matched": matched,
        "token": line[:time_end] if matched else None,
        "level": level[1:-1] if matched else None,
    }


def scan(log_lines: pd.DataFrame, names=NAMES) -> pd.DataFrame:
    df = log_lines[log_lines["source_file"].isin(names)].copy()
    df["source_rank"] = df["source_file"].map({n: i for i, n in enumerate(names)})
    df["raw_line"] = df["raw_line"].map(lambda s: s[:-1] if s.endswith("\r") else s)
    return df[["source_file", "source_rank", "source_path", "line_no", "raw_line"]]


def logs(log_lines: pd.DataFrame, cap: int | None = 50_000, fill: bool = True) -> pd.DataFrame:
    df = scan(log_lines)
    if cap is not None:
        df = df[df["line_no"] <= cap]
    df = df[~df["raw_line"].map(is_blank)]
    parsed = pd.DataFrame([parse_line(s) for s in df["raw_line"]], index=df.index)
    out = pd.concat([df, parsed], axis=1)
    if fill:
        filled = []
        for _, g in out.sort_values(["source_path", "line_no"], kind="stable").groupby("source_path", sort=False):
            t = g["timestamp"].astype("datetime64[us]")
            filled.append(t.ffill().bfill())
        out["timestamp"] = pd.concat(filled) if filled else out["timestamp"]
    return out


def event_key(row) -> tuple:
    ts = row["timestamp"]
    missing = ts is None or pd.isna(ts)
    return (missing, pd.Timestamp(0) if missing else ts, row["source_rank"], row["source_path"], row["line_no"])


def critical(lg: pd.DataFrame) -> pd.DataFrame:
    return lg[lg["severity"].isin(["ERROR", "CRITICAL"])]


UUID = re.compile(r"\b[0-9a-fA-F]{8}-[0-9a-fA-F-]{27,}\b")
NUM = re.compile(r"\b\d+\b")


def signature(message: str) -> str:
    s = UUID.sub("<uuid>", message)
    s = NUM.sub("<n>", s)
    s = re.sub(r"\s+", " ", s)
    return ustrip(s)[:200]


def error_signatures(lg: pd.DataFrame) -> dict:
    out = {}
    crit = critical(lg)
    for _, row in crit.iterrows():
        sig = signature(row["message"])
        g = out.setdefault(sig, dict(count=0, sources=set(), components=set(), times=[], first=None))
        g["count"] += 1
        g["sources"].add(row["source_file"])
        g["components"].add(row["component"])
        if not pd.isna(row["timestamp"]):
            g["times"].append(row["timestamp"])
        key = event_key(row)
        if g["first"] is None or key < g["first"][0]:
            g["first"] = (key, row["message"])
    return {
        s: (g["count"], sorted(g["sources"]), sorted(g["components"]),
            min(g["times"]) if g["times"] else None, max(g["times"]) if g["times"] else None, g["first"][1])
        for s, g in out.items()
    }


def correlated_windows(lg: pd.DataFrame, minutes: int = 5) -> dict:
    crit = critical(lg)
    crit = crit[crit["timestamp"].notna()]
    if crit.empty:
        return {}
    origin = pd.Timestamp(crit["timestamp"].min()).normalize()
    width = pd.Timedelta(minutes=minutes)
    bins = defaultdict(list)
    for _, row in crit.iterrows():
        k = (pd.Timestamp(row["timestamp"]) - origin) // width
        bins[origin + k * width].append(row)
    out = {}
    for start, rows in bins.items():
        sources = sorted({r["source_file"] for r in rows})
        if len(sources) >= 2:
            out[start] = (start + width, min(r["timestamp"] for r in rows), sources, len(rows))
    return out


def keywords(question: str) -> list[str]:
    return [w.lower() for w in question.split() if len(w) > 3]


def terms(text: str) -> list[str]:
    return re.findall(r"[^\W]{2,}", text.lower())


def tfidf(docs: dict[str, str]) -> dict[str, dict[str, float]]:
    n = len(docs)
    counts = {d: Counter(terms(t)) for d, t in docs.items()}
    df = Counter(t for c in counts.values() for t in c)
    idf = {t: math.log((1 + n) / (1 + v)) + 1 for t, v in df.items()}
    weights = {}
    for d, c in counts.items():
        raw = {t: v * idf[t] for t, v in c.items()}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        weights[d] = {t: x / norm for t, x in raw.items()} if norm else {}
    return weights, idf


def query_vector(text: str, idf: dict) -> dict:
    c = Counter(t for t in terms(text) if t in idf)
    raw = {t: v * idf[t] for t, v in c.items()}
    norm = math.sqrt(sum(x * x for x in raw.values()))
    return {t: x / norm for t, x in raw.items()} if norm else {}


def top_k(dist: dict[str, float], k: int) -> list[tuple[str, float]]:
    return sorted(dist.items(), key=lambda kv: (round(kv[1], 6), kv[0]))[:k]


def strict_json(text: str):
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def reject_constant(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=no_dupes, parse_constant=reject_constant)


def extract_analysis(reply: str):
    """The reply as JSON without its fence lines; else what its outer braces hold."""
    lines = [line for line in ustrip(reply).split("\n")]
    text = "\n".join(line.removeprefix("```json").removeprefix("```").removesuffix("```") for line in lines)
    first, last = text.find("{"), text.rfind("}")
    for candidate in (text, text[first : last + 1] if 0 <= first < last else ""):
        try:
            value = strict_json(ustrip(candidate))
        except ValueError:
            continue
        while isinstance(value, list) and len(value) == 1:
            value = value[0]
        return value if isinstance(value, dict) else None
    return None


def cosine_top_k(queries: dict, index: dict, k: int) -> dict:
    ids = sorted(index)
    mat = np.array([index[i] for i in ids], dtype=np.float64)
    mat /= np.linalg.norm(mat, axis=1)[:, None]
    out = {}
    for key, v in queries.items():
        q = np.asarray(v, dtype=np.float64)
        q = q / np.linalg.norm(q)
        d = 1 - mat @ q
        out[key] = top_k(dict(zip(ids, d)), k)
    return out
