"""Token counts under a unigram vocabulary, without building the tokens.

The best segmentation of a text maximises the sum of its pieces' scores. An
Aho-Corasick automaton lists all vocabulary pieces in a word at once, and the
dynamic program keeps only the best score and its number of pieces for each
position. Of equally good segmentations the tokenizer takes the one whose last
piece starts first; so does this one.
"""

from __future__ import annotations

import math
import re
from functools import cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.text import WordCache, prepare

SPACE = "▁"          # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10.0    # below the lowest score, for a character that no piece covers


def read_vocabulary(data: bytes) -> tuple[dict[str, float], bool]:
    """A model's text pieces with their scores, and whether unknown characters fall back to bytes."""
    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    ids = range(model.get_piece_size())
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    }
    return scores, any(map(model.is_byte, ids))


class UnigramCounter:
    """Counts the pieces of the best segmentation of a text."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._bytes = byte_fallback
        # Where no piece holds two characters next to each other, every segmentation cuts between them.
        self._joined = {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
        apart = not any(pair[1] == SPACE != pair[0] for pair in self._joined)
        self._split = re.compile(f"{SPACE}+[^{SPACE}]*" if apart else r"(?s).+").findall
        self._counts = WordCache(self._count_word)

    def _count_word(self, word: str) -> int:
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self._joined]
        if cuts and self._bytes:  # without bytes, unknown neighbours are one token
            return sum(self._counts[word[a:b]] for a, b in zip([0, *cuts], [*cuts, len(word)]))
        if not self._characters.issuperset(word):
            return self._count_with_unknown(word)
        best, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        for last, (length, score) in self._automaton.iter(word):  # by end, earliest start first
            start = last + 1 - length
            total = best[start] + score
            if total > best[last + 1]:
                best[last + 1], count[last + 1] = total, count[start] + 1
        return count[-1]

    def _count_with_unknown(self, word: str) -> int:
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, found in self._automaton.iter(word):
            ending[last + 1].append(found)
        best, count, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            top, character = -math.inf, word[end - 1]
            for length, score in ending[end]:
                total = best[end - length] + score
                if total > top:
                    top, count[end], unknown[end] = total, count[end - length] + 1, False
            if character not in self._characters and best[end - 1] + self._unknown > top:
                more = len(character.encode()) if self._bytes else int(not unknown[end - 1])
                top, count[end], unknown[end] = best[end - 1] + self._unknown, count[end - 1] + more, True
            best[end] = top
        return count[size]

    def count(self, text: str | None) -> int:
        """Pieces of the text with a space put before it; 0 for a null or empty text."""
        if not text:
            return 0
        return sum(map(self._counts.__getitem__, self._split(SPACE + text.replace(" ", SPACE))))


@cache
def counter(data: bytes) -> UnigramCounter:
    """The counter of a worker process, which keeps the words of earlier tasks."""
    return UnigramCounter(*read_vocabulary(data))


def count_tokens(
    documents: DataFrame, model_file: str, text_column: str = "text", output_column: str = "n_tokens"
) -> DataFrame:
    """Add each text's number of tokens under the pieces and scores of a model file.

    All rows and columns stay, repeated rows included. A null or empty text has
    0 tokens. A column already named like the output is replaced.
    """
    spark = documents.sparkSession
    prepare(spark)
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(map(counter(model.value).count, texts.to_pylist()), pa.int64())

    return documents.withColumn(output_column, count(F.col(text_column)))
