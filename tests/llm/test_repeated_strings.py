"""Removal of repeated strings against a plain search that looks at every string."""

import random

import pytest

from logscope.llm import repeated_strings
from logscope.llm.repeated_strings import LENGTH


def plain_removal(documents):
    """(key, removed runs, kept bytes) of each document, from a dictionary of all strings."""
    seen, out = {}, []
    for key, text in sorted(documents, key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            string = data[at : at + LENGTH]
            if string in seen:
                covered[at : at + LENGTH] = b"\1" * LENGTH
            seen.setdefault(string, key)
        runs, at = [], 0
        while (start := covered.find(1, at)) >= 0:
            at = covered.find(0, start) if covered.find(0, start) >= 0 else len(data)
            runs.append((start, at))
        out.append((key, runs, bytes(b for b, gone in zip(data, covered) if not gone)))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(rng.randint(10, 60)) for _ in range(6)]
    texts = [None, "", "short", "a" * 350, "ab" * 200, "x" * LENGTH, "x" * LENGTH, "\0" * 130, "\0" * 110 + "a"]
    for _ in range(60):
        parts = [prose(rng.randint(0, 40)), rng.choice(passages), prose(rng.randint(0, 40)), rng.choice(passages)]
        texts.append("".join(rng.sample(parts, 4)))
    texts += [texts[-1], texts[-2][7:], passages[0] * 3]
    near = list(texts[20])
    near[len(near) // 2] = "#"
    texts += ["".join(near), *(f"{prose(3)}{passages[1]}" for _ in range(40))]
    rng.shuffle(texts)
    return [(i * 3, text) for i, text in enumerate(texts)] + [(None, passages[2])]


@pytest.mark.parametrize("block, part, seed", [(1 << 22, 400_000, 1), (600, 50, 2), (150, 400_000, 3)])
def test_removed_bytes_are_those_of_looking_at_every_string(spark, monkeypatch, block, part, seed):
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeated_strings, "PART_SUFFIXES", part)
    documents = made_up_texts(seed)
    frame = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, hash string").repartition(4)
    rows = {r.doc_id: r for r in repeated_strings.remove_repeated_strings(frame).collect()}
    assert len(rows) == len(documents)
    for key, runs, kept in plain_removal(documents):
        assert ([tuple(run) for run in rows[key].removed], bytes(rows[key].kept)) == (runs, kept), key
        assert rows[key].n_bytes == len(kept) + sum(b - a for a, b in runs)


def test_repeated_rows_get_the_same_result(spark):
    text = "".join(map(str, range(100)))
    frame = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    rows = sorted((r.doc_id, bytes(r.kept)) for r in repeated_strings.remove_repeated_strings(frame).collect())
    assert rows == [(1, text.encode()), (1, text.encode()), (2, b"")]
    assert repeated_strings.remove_repeated_strings(frame.limit(0)).count() == 0


def test_intervals_are_as_long_as_they_can_be():
    assert sorted(repeated_strings.intervals([2, 5, 5, 1, 3], 2)) == [(0, 3, 2), (1, 3, 5), (4, 5, 3)]
