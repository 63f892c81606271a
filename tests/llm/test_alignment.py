"""Token alignment against a plain restatement that compares byte ranges token by token."""

import os
from collections import Counter

import pytest
import sentencepiece

from logscope.llm import alignment, byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "  ", "Belt 7 stopped, didn't it?\n\n  Yes. ", "naïve Größe 東京 🚀 привет", "a" * 3000,
    "x" + " " * 50 + "y\n z\t w\x1c v  u", "It's we'll  DON'T\t\tstop... 12345 <|endoftext|> <s> <0x0A> " * 9,
    "repeat repeat", "repeat repeat", "a text with ▁ in it", "\n leading", "end\n",
]


def plain_alignment(texts):
    """(n_a, n_b, groups, links) of each text, encoding it whole."""
    encode = byte_bpe.encoding(open(RANKS, "rb").read())
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    out = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, encode.decode_single_token_bytes(i)) for i in encode.encode_ordinary(" " + text)] if text else []
        b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())
             for i in model.encode(text)] if text else []
        if b"".join(t for _, t in b) != whole or b"".join(t for _, t in a) != whole:
            out.append((0, 0, "", []))
            continue
        spans, ends = [], []
        for side in (a, b):
            at, found = 0, []
            for i, token in side:
                found.append((at, at + len(token), i))
                at += len(token)
            spans.append(found)
            ends.append({end for _, end, _ in found})
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in spans))
            start = end
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        out.append((len(a), len(b), ";".join(groups), links))
    return out


@pytest.mark.parametrize("block_chars", [alignment.BLOCK_CHARS, 60])
def test_alignment_is_that_of_comparing_all_tokens(spark, monkeypatch, block_chars):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block_chars)
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, block int").repartition(3)
    aligned, index = alignment.align_tokens(frame, RANKS, PIECES)
    rows = alignment.add_link_scores(aligned, index).collect()
    want = plain_alignment(TEXTS)
    counts = Counter(link for w in want for link in w[3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(rows) == len(TEXTS)
    for row in rows:
        n_a, n_b, groups, links = want[row.doc_id]
        assert (row.n_a, row.n_b, row.groups, row.n_links) == (n_a, n_b, groups, len(links)), row.doc_id
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)
    found = {(r.a, r.b): (r.links, r.documents, r.best) for r in alignment.pair_counts(index).collect()}
    assert found == {
        pair: (n, sum(pair in w[3] for w in want), n == best[pair[1]]) for pair, n in counts.items()}


def test_tables_without_texts(spark):
    frame = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    rows = alignment.add_link_scores(*alignment.align_tokens(frame, RANKS, PIECES)).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.n_best, r.groups) for r in rows) == [(0, 0, 0, ""), (1, 0, 0, "")]
    assert alignment.add_link_scores(*alignment.align_tokens(frame.limit(0), RANKS, PIECES)).count() == 0
