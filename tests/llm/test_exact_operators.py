"""Operators whose results can be compared with a plain library call or brute force."""

import base64
import json
import os
import re
import time
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from logscope.llm import byte_bpe, id_store, neighbours, secrets, token_counts
from logscope.llm.perfect_hash import PerfectHash

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
WORDS = os.path.join(TOKENIZERS, "word_bpe_49k.json")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "Belt 7 stopped, didn't it?\n\n  Yes.", "naïve Größe 東京 🚀", "a" * 3000, "x" + " " * 500 + "y",
    "T\u0308est J\u030c H\u0331 t\u0308 \u00c4PFEL A\u0308pfel \u0130stanbul STOP",
    "It's we'll  DON'T\t\tstop... 12345 <|endoftext|> " * 40, "repeat", "repeat",
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("chunk, overlap", [(50_000, 2_000), (40, 15), (7, 5)])
def test_bpe_ids_are_those_of_the_library_for_any_chunk_size(texts, chunk, overlap):
    library = byte_bpe.encoding(open(RANKS, "rb").read())
    encoded = byte_bpe.encode_documents(texts, RANKS, chunk_chars=chunk, overlap_chars=overlap)
    rows = byte_bpe.decode_ids(encoded, RANKS).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_token_counts_are_those_of_the_unigram_tokenizer(texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    vocabulary = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    library = tokenizers.Tokenizer(tokenizers.models.Unigram(vocabulary, 0, True))
    for row in token_counts.count_tokens(texts, PIECES).collect():
        text = TEXTS[row.doc_id]
        assert row.n_tokens == (len(library.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_best_of_equal_segmentations_starts_its_last_piece_first():
    scores = {"a": -1.0, "b": -1.0, "c": -1.0, "ab": -1.0, "bc": -1.0, "abc": -2.0, "▁": 0.0}
    assert token_counts.UnigramCounter(scores, False).count("abc") == 2


def test_store_gives_back_the_librarys_ids_in_key_order(spark, texts, tmp_path):
    library = tokenizers.Tokenizer.from_file(WORDS)
    library.encode_special_tokens = True
    path = str(tmp_path / "store")
    extra = spark.createDataFrame([(None, "no key"), (3, "same key")], "doc_id long, text string")
    id_store.write_id_store(texts.select("doc_id", "text").union(extra), WORDS, path, end_id=1, shard_ids=50)
    want = sorted([(-1, "no key"), (3, "same key"), *((i, t or "") for i, t in enumerate(TEXTS))])
    rows, start = sorted(id_store.read_id_store(spark, path).collect(), key=lambda r: r.start), 0
    assert len(rows) == len(want)
    for row, (key, text) in zip(rows, want):
        ids = library.encode(text, add_special_tokens=False).ids + [1]
        assert (row.key, row.start, row.n_tokens) == (None if key < 0 else key, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    found = id_store.fetch_ids(spark, path, [3, 8, 99]).collect()
    assert sorted(r.key for r in found) == [3, 3, 8]


def test_store_without_rows(spark, texts, tmp_path):
    path = str(tmp_path / "store")
    id_store.write_id_store(texts.limit(0), WORDS, path, end_id=1)
    assert id_store.read_id_store(spark, path).collect() == [] == id_store.fetch_ids(spark, path, [1]).collect()


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_perfect_hash_finds_each_key_and_no_other(size):
    keys = np.random.default_rng(1).choice(1 << 40, size, replace=False).astype(np.int64) - (1 << 39)
    index = PerfectHash.build(keys, np.arange(size))
    assert index.find(keys).tolist() == list(range(size))
    assert (index.find(keys + (1 << 45)) == -1).all()


def test_neighbours_against_all_pairs(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((3000, 24)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (None, vectors[0].tolist()), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame, frame.filter(F.col("vec_id") % 50 == 0)).collect()
    unit, hits = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None], 0
    assert len(got) == 300 and {r.rank for r in got} == {1, 2, 3, 4, 5}
    for row in got:
        assert row.vec_id != row.query_id and abs(row.score - unit[row.vec_id] @ unit[row.query_id]) < 1e-9
        scores = unit @ unit[row.query_id]
        scores[row.query_id] = -2
        hits += row.vec_id in np.argsort(-scores)[:5]
    assert hits >= 0.9 * len(got)


def test_neighbours_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame, frame.filter("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 1, 0.0), (2, 2, 0.0)]
    assert neighbours.nearest_neighbours(frame.limit(0), frame).collect() == []


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


def test_private_keys_in_strings_and_encrypted_ones_are_found():
    # All keys are made up for the test: their structure is right, their content is filler.
    der = lambda tag, *parts: bytes([tag, 0x82]) + len(b"".join(parts)).to_bytes(2, "big") + b"".join(parts)
    plain = der(0x30, b"\x02\x01\x00", der(0x02, b"\x11" * 90), der(0x02, b"\x22" * 90))
    method = der(0x30, b"\x06\x09" + bytes.fromhex("2a864886f70d01050d"), der(0x30, b"\x05\x00"))
    digest = der(0x30, der(0x30, b"\x06\x05" + bytes.fromhex("2b0e03021a")), der(0x04, b"\x33" * 96))
    lines = lambda data: base64.encodebytes(data).decode().replace("\n", "").replace("=", "") + "=" * (-len(data) % 3)
    wrapped = lambda data: "\n".join(lines(data)[i : i + 64] for i in range(0, len(lines(data)), 64))
    pem = lambda kind, body: f"-----BEGIN {kind}PRIVATE KEY-----\n{body}\n-----END {kind}PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    keys = [
        json.dumps(pem("", wrapped(plain)))[1:-1],
        json.dumps(json.dumps(pem("", wrapped(plain)))[1:-1])[1:-1],
        pem("", wrapped(plain)).replace("\n", '\\n" +\n    "'),
        pem("RSA ", headers + wrapped(b"\x9c" * 160)),
        json.dumps(pem("RSA ", headers + wrapped(b"\x9c" * 160)))[1:-1],
        pem("ENCRYPTED ", wrapped(der(0x30, method, der(0x04, b"\x33" * 96)))),
    ]
    for key in keys:
        spans = secrets.spans_of(f'{{"key": "{key}"}}')
        assert (9, secrets.KINDS.index("key"), "key", 9 + len(key)) in spans
    assert not [s for text in (pem("", "not a key"), pem("", wrapped(digest))) for s in secrets.spans_of(text) if s[2] == "key"]


def test_secrets_by_pattern_and_by_structure(spark):
    # All credentials here are made up for the test.
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i + 1]) * 60) for i in range(4)))
    encoded = base64.b64encode(key).decode()
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'someone'})}.c2lnbmF0dXJl"
    cases = {
        "é password = 'hunter22' and Token:abc": [("assign", 2, 22)],
        "AKIA" + "Z" * 16 + " AKIASHORT": [("access", 0, 20)],
        "x " + "0123456789abcdef" * 2: [("hex", 2, 34)],
        f"see {encoded} end": [("key", 4, 4 + len(encoded))],
        f"see {base64.b64encode(key[:-1]).decode()} end": [],  # lengths don't add up
        f"to {signed}": [("signed", 3, 3 + len(signed))],
        "to eyJhbGci.eyJzdWIi.c2ln": [],
        "": [],
    }
    frame = spark.createDataFrame([(t,) for t in [*cases, None]], "text string")
    for row in secrets.find_secrets(frame).collect():
        assert [(s.kind, s.start, s.end) for s in row.secrets] == cases.get(row.text, [])
    masked = {r.text for r in secrets.redact_secrets(frame).collect()}
    assert {"é [redacted]' and Token:abc", "to [redacted]", "", None} <= masked


def test_merging_by_ranks_gives_the_tokenizers_ids():
    definition = open(WORDS, encoding="utf-8").read()
    library, encoder = tokenizers.Tokenizer.from_str(definition), id_store.WordEncoder(definition)
    library.encode_special_tokens = True
    tokens = [t.removesuffix("</w>") for t in library.get_vocab() if t.removesuffix("</w>").isascii()]
    ends = ["", ".", ",", "...", "!?", "'s", "é", "Ü", "7", "ſ", "́", "\x00", "-"]
    texts = [a + b + ends[i % len(ends)] for i, (a, b) in enumerate(zip(tokens, tokens[::-1]))]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == found.ids, text


def test_no_ranks_where_merge_rules_are_out_of_order():
    definition = json.loads(open(WORDS, encoding="utf-8").read())
    assert id_store.word_ranks(json.dumps(definition))
    definition["model"]["merges"].reverse()
    assert not id_store.word_ranks(json.dumps(definition))


def test_equal_vectors_tie_by_id(spark):
    vector = np.random.default_rng(5).standard_normal(37).tolist()
    vectors = spark.createDataFrame([(i, vector) for i in range(203)], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id in (0, 100)")).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in rows} == {
        (q, rank, i) for q, first in ((0, 1), (100, 0)) for rank, i in enumerate(range(first, first + 5), 1)
    }


def test_long_and_deep_texts_that_only_look_like_tokens():
    encoded = lambda text: base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")
    deep = encoded('{"alg":' + "[" * 20_000 + "]" * 20_000 + "}")
    assert secrets.spans_of(f"{deep}.{encoded('{}')}.x") == []
    started = time.perf_counter()
    assert secrets.spans_of("eyJ" * 350_000) == []
    assert time.perf_counter() - started < 5  # reading it again from each place would take minutes


def test_token_candidates_are_those_of_the_pattern():
    pattern = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
    rng = np.random.default_rng(3)
    for _ in range(3000):
        text = "".join(rng.choice(["eyJ", ".", "a", " ", "J"], rng.integers(1, 16), p=[0.25, 0.3, 0.25, 0.1, 0.1]))
        assert list(secrets.token_candidates(text)) == [m.span() for m in pattern.finditer(text)], text
