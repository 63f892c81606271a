"""Aligns the tokens of two tokenizers, and tells which pairs of tokens belong together.

1. Where tokens of both end at the same byte, a text is cut into groups. Both
   tokenizers treat words apart from each other, so each distinct word of a block
   of documents is encoded and aligned once.
2. Each block has an inverted index: for every pair of overlapping tokens, bitmaps
   of the documents that link it. There is one bitmap for each binary digit of the
   number of links, and only bytes with a set bit are kept. Their union, counted,
   is the number of documents; counted by digit they give the number of links.
3. Counts are added up over all blocks. The bitmaps then lead from each pair back
   to its documents, which get their scores from the whole corpus's counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.byte_bpe import encoding, parse_ranks
from logscope.llm.text import prepare, written

BLOCK_CHARS = 1 << 23      # text of a block, which one task indexes at a time
BLOCK_DOCUMENTS = 1 << 16
WORD_START = re.compile(r"(?<=\S) ")
SPACE = "▁"           # stands for a space in the second vocabulary

ROW = pa.schema([
    ("block", pa.int64()), ("number", pa.int32()), ("key", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
    ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int64()), ("documents", pa.int64())]))),
    ("bitmaps", pa.struct([(name, pa.binary()) for name in ("pair", "digit", "place", "bits")])),
])
ROW_DDL = (
    "block long, number int, key long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<struct<a:int,b:int,links:long,documents:long>>, "
    "bitmaps struct<pair:binary,digit:binary,place:binary,bits:binary>"
)
BITMAP_TYPES = (np.dtype("<u4"), np.dtype("u1"), np.dtype("<u2"), np.dtype("u1"))


class TokenizerPair:
    """A byte-level BPE given by ranks, and a model of pieces that puts a space before the text."""

    def __init__(self, ranks: bytes, model: bytes):
        self._encode_a = encoding(ranks).encode_ordinary
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = parse_ranks(ranks)
        self.sizes_a = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, rank in tokens.items():
            self.sizes_a[rank] = len(token)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.sizes_b = np.array(list(map(len, self._bytes_b)), np.int64)
        self._by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)

    def words(self, text: str) -> list[str]:
        """Parts of the text, each without the space before it, that both tokenizers treat alone."""
        return WORD_START.split(text) if self._by_word else [text]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids under both tokenizers of a space and each word; none if the bytes don't come back."""
        a = [self._encode_a(" " + word) for word in words]
        b = self._model.encode(words, num_threads=1)
        for i, word in enumerate(words):
            if not word:
                b[i] = [self._model.piece_to_id(SPACE)]
            if b"".join(map(self._bytes_b.__getitem__, b[i])) != b" " + word.encode():
                a[i] = b[i] = []
        return a, b


@cache
def tokenizer_pair(ranks: bytes, model: bytes) -> TokenizerPair:
    """The tokenizers of a worker process."""
    return TokenizerPair(ranks, model)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` with the given sizes."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the runs that begin at ``starts``."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


class WordAlignment:
    """Groups and links of each word of a list."""

    def __init__(self, tokenizers: TokenizerPair, words: list[str]):
        a, b = tokenizers.encode(words)
        self.n_a, self.n_b = (np.array(list(map(len, ids)), np.int64) for ids in (a, b))
        self.known = self.n_a > 0
        ids_a, ids_b = (np.array([i for ids in side for i in ids], np.int64) for side in (a, b))
        ends_a, ends_b = np.cumsum(tokenizers.sizes_a[ids_a]), np.cumsum(tokenizers.sizes_b[ids_b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        last_of_word = np.cumsum(self.n_a)[self.known] - 1
        word_ends = ends_a[last_of_word]
        self.n_groups = np.zeros(len(words), np.int64)
        self.n_groups[self.known] = np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0)
        self.texts = self._texts(ids_a, ids_b, group_a, group_b, len(ends))

        # Each token of the first tokenizer overlaps a run of tokens of the second.
        starts_a, starts_b = ends_a - tokenizers.sizes_a[ids_a], ends_b - tokenizers.sizes_b[ids_b]
        first = np.searchsorted(ends_b, starts_a, "right")
        overlaps = np.searchsorted(starts_b, ends_a, "left") - first
        self.n_links = _sums(overlaps, self.n_a)
        self.pairs = np.repeat(ids_a, overlaps) << 32 | ids_b[_spread(first, overlaps)]

    def _texts(self, ids_a, ids_b, group_a, group_b, groups) -> list[str]:
        """Each word's groups: ids of one side, a bar, ids of the other, and semicolons between groups."""
        place_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a, "left")
        place_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")
        parts = np.empty(len(ids_a) + len(ids_b), object)
        parts[place_a] = [f"{i}{'|' if last else ','}" for i, last in zip(
            ids_a.tolist(), np.diff(group_a, append=groups).astype(bool).tolist())]
        parts[place_b] = [f"{i}{';' if last else ','}" for i, last in zip(
            ids_b.tolist(), np.diff(group_b, append=groups).astype(bool).tolist())]
        ends, parts = np.cumsum(self.n_a + self.n_b).tolist(), parts.tolist()
        return ["".join(parts[end - size : end])[:-1] for end, size in zip(ends, (self.n_a + self.n_b).tolist())]


def make_bitmaps(pairs: np.ndarray, documents: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bytes of the bitmaps: pair, digit, place of the byte in the bitmap, and its bits.

    The input has one entry for each pair and document, sorted by both.
    """
    parts = []
    for digit in range(int(links.max(initial=0)).bit_length()):
        held = np.flatnonzero(links >> digit & 1)
        pair, place = pairs[held], documents[held] >> 3
        starts = np.flatnonzero(np.diff(pair << 32 | place, prepend=-1))
        bits = np.bitwise_or.reduceat((1 << (documents[held] & 7)).astype(np.uint8), starts)
        parts.append((pair[starts], np.full(len(starts), digit), place[starts], bits))
    columns = zip(*parts) if parts else [[np.empty(0)]] * 4
    return tuple(np.concatenate(column).astype(kind) for column, kind in zip(columns, BITMAP_TYPES))


def count_bitmaps(bitmaps: tuple[np.ndarray, ...], pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Each pair's number of links and of documents."""
    pair, digit, place, bits = bitmaps
    links, documents = np.zeros(pairs, np.int64), np.zeros(pairs, np.int64)
    np.add.at(links, pair, np.bitwise_count(bits).astype(np.int64) << digit)
    where = pair.astype(np.int64) << 16 | place
    order = np.argsort(where, kind="stable")
    starts = np.flatnonzero(np.diff(where[order], prepend=-1))
    if len(starts):
        union = np.bitwise_or.reduceat(bits[order], starts)
        np.add.at(documents, pair[order][starts], np.bitwise_count(union).astype(np.int64))
    return links, documents


def score_documents(bitmaps: tuple[np.ndarray, ...], scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the documents in the bitmaps, and for each the scores (one row a pair) summed over its links."""
    pair, digit, place, bits = bitmaps
    entry, bit = np.nonzero(np.unpackbits(bits[:, None], axis=1, bitorder="little"))
    document = place[entry].astype(np.int64) * 8 + bit
    total = np.zeros((int(document.max(initial=-1)) + 1, scores.shape[1]), np.int64)
    held = np.zeros(len(total), bool)
    held[document] = True
    for column in range(scores.shape[1]):
        np.add.at(total[:, column], document, scores[pair[entry], column] << digit[entry].astype(np.int64))
    return np.flatnonzero(held), total[held]


def _block_rows(block: int, keys: list, codes: list[np.ndarray], aligned: WordAlignment) -> Iterator[pa.RecordBatch]:
    """A row for each document of the block, then one with the block's index."""
    sizes = np.array(list(map(len, codes)), np.int64)
    words = np.concatenate([np.empty(0, np.int64), *codes])
    whole = (_sums((~aligned.known[words]).astype(np.int64), sizes) == 0) & (sizes > 0)
    columns = [_sums(n[words], sizes) * whole for n in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)]
    texts = [";".join(map(aligned.texts.__getitem__, c.tolist())) if good else "" for c, good in zip(codes, whole.tolist())]
    for at in range(0, len(keys), 1000):
        part = slice(at, at + 1000)
        size = len(keys[part])
        values = [np.full(size, block), np.arange(at, at + size), keys[part], *(c[part] for c in columns), texts[part]]
        values += [[None] * size] * 2
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, ROW)], schema=ROW)

    # Words of each document, and from them its pairs, with how often they occur.
    number = np.repeat(np.arange(len(codes)), sizes)
    kept = whole[number]
    occurring, times = np.unique(number[kept] << 32 | words[kept], return_counts=True)
    word = occurring & 0xFFFFFFFF
    runs = aligned.n_links[word]
    distinct, pair_of_link = np.unique(aligned.pairs, return_inverse=True)
    first_link = np.cumsum(aligned.n_links) - aligned.n_links
    pair = pair_of_link[_spread(first_link[word], runs)].astype(np.int64)
    where = pair << 32 | np.repeat(occurring >> 32, runs)
    order = np.argsort(where, kind="stable")
    starts = np.flatnonzero(np.diff(where[order], prepend=-1))
    if not len(starts):
        return
    links = np.add.reduceat(np.repeat(times, runs)[order], starts)
    where = where[order][starts]
    new = np.diff(where >> 32, prepend=-1) > 0
    distinct = distinct[where[new] >> 32]  # without the pairs of documents that have no tokens
    bitmaps = make_bitmaps(np.cumsum(new) - 1, where & 0xFFFFFFFF, links)
    links, documents = count_bitmaps(bitmaps, len(distinct))
    fields = pa.StructArray.from_arrays(
        [pa.array(v, f.type) for v, f in zip((distinct >> 32, distinct & 0xFFFFFFFF, links, documents), ROW.field("pairs").type.value_type)],
        fields=list(ROW.field("pairs").type.value_type))
    pairs = pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), fields)
    packed = pa.array([dict(zip(("pair", "digit", "place", "bits"), (column.tobytes() for column in bitmaps)))], ROW.field("bitmaps").type)
    nothing = [pa.nulls(1, f.type) for f in list(ROW)[1:8]]
    yield pa.RecordBatch.from_arrays([pa.array([block]), *nothing, pairs, packed], schema=ROW)


def align_tokens(
    documents: DataFrame, ranks_file: str, model_file: str, key_column: str = "doc_id", text_column: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The documents' alignments, and the index of linked pairs.

    The first table has the key, ``block`` and ``number`` (the document's place in
    the index), ``n_a`` and ``n_b`` (tokens of the byte-level BPE in ``ranks_file``
    and of the pieces in ``model_file``), ``n_groups``, ``n_links`` (overlapping
    tokens) and ``groups``: ids of both sides as ``a1,a2|b1;a3|b2,b3``. A space is
    put before each text. Null and empty texts, and those whose bytes the pieces
    don't give back, have no tokens: zeros and an empty ``groups``. Every row counts
    as a document of its own, also repeated ones and those without a key.
    """
    spark = documents.sparkSession
    prepare(spark)
    with open(ranks_file, "rb") as ranks, open(model_file, "rb") as model:
        files = spark.sparkContext.broadcast((ranks.read(), model.read()))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(*files.value)
        blocks = count(TaskContext.get().partitionId() << 32)
        keys, codes, size, numbers = [], [], 0, defaultdict(count().__next__)
        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = tokenizers.words(text) if text else []
                keys.append(key)
                codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                size += len(text or "")
                if size >= BLOCK_CHARS or len(keys) == BLOCK_DOCUMENTS:
                    yield from _block_rows(next(blocks), keys, codes, WordAlignment(tokenizers, list(numbers)))
                    keys, codes, size, numbers = [], [], 0, defaultdict(count().__next__)
        if keys:
            yield from _block_rows(next(blocks), keys, codes, WordAlignment(tokenizers, list(numbers)))

    rows = documents.select(F.col(key_column).cast("long").alias("key"), F.col(text_column).alias("text"))
    table = written(rows.mapInArrow(index, ROW_DDL), "alignments")
    aligned = table.filter("number is not null").drop("pairs", "bitmaps").withColumnRenamed("key", key_column)
    return aligned, table.filter("number is null").select("block", "pairs", "bitmaps")


def pair_counts(index: DataFrame) -> DataFrame:
    """Each linked pair (a, b) with its links and documents in the whole corpus, and whether b has no better pair."""
    counts = index.select(F.inline("pairs")).groupBy("a", "b").agg(
        F.sum("links").alias("links"), F.sum("documents").alias("documents"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def add_link_scores(aligned: DataFrame, index: DataFrame) -> DataFrame:
    """Replace ``block`` and ``number`` by scores over the document's links.

    ``n_best`` is the number of links whose pair is the most frequent one of its
    second token, ties included; ``count_sum`` adds up how often the links' pairs
    are linked in the whole corpus.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, bitmaps, scores = (batch.column(c)[i] for c in range(3))
                bitmaps = tuple(np.frombuffer(v.as_py(), kind) for v, kind in zip(bitmaps.values(), BITMAP_TYPES))
                place, links, best = (column.to_numpy(zero_copy_only=False) for column in scores.values.flatten())
                by_pair = np.empty((len(place), 2), np.int64)
                by_pair[place] = np.stack([best, links], axis=1)
                numbers, totals = score_documents(bitmaps, by_pair)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(numbers), block.as_py())), pa.array(numbers.astype(np.int32)),
                     pa.array(totals[:, 0].copy()), pa.array(totals[:, 1].copy())],
                    ["block", "number", "n_best", "count_sum"])

    # A block's pairs come back to it as one list, which is no longer than the block's own index.
    asked = index.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.a", "pair.b")
    answers = (
        asked.join(pair_counts(index).drop("documents"), ["a", "b"])
        .groupBy("block").agg(F.collect_list(F.struct("place", "links", F.col("best").cast("long").alias("best"))).alias("scores"))
    )
    scores = index.select("block", "bitmaps").join(answers, "block").mapInArrow(
        score, "block long, number int, n_best long, count_sum long")
    return (
        aligned.join(scores, ["block", "number"], "left").drop("block", "number")
        .fillna(0, ["n_best", "count_sum"])
    )
