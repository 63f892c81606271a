"""Text quality from weak labels.

Simple heuristics each call a text good or bad, or abstain. They overlap and
err, so expectation-maximisation estimates from how often each pattern of votes
occurs in the whole corpus how reliable every one of them is, and with that the
probability that a text is good. These posterior labels train a linear scorer
on hashed word shapes, which grades every text, also where heuristics abstain.
"""

from __future__ import annotations

import operator
import re
import zlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.sparse import SparseRows, minimise, sigmoid
from logscope.llm.text import WordCache, prepare

BAD, GOOD, ABSTAIN = 0, 1, 2
FEATURES = 1 << 16
MAX_TRAINING_ROWS = 10_000
REPEATED = 0  # feature id of the share of words that equal the one before
SHRINK = 0.0005
# Frequent short words of English, German, French and Spanish prose.
FUNCTION_WORDS = frozenset(
    "the of and to in is that it for with der die und das den von zu mit ist nicht "
    "de la le les et des en est que du el los las y un una por con".split()
)
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: scripts without spaces between words.
UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]"
UNSPACED_CHARACTER, UNSPACED_WORD = re.compile(UNSPACED), re.compile(UNSPACED + "{1,2}[.,!?;:)\"]*")
WIDE_PUNCTUATION = str.maketrans("。．、，！？；：（）「」『』“”", "..,,!?;:()\"\"\"\"\"\"")
SYMBOLS = np.array([chr(i) in "#$%&*@^~<>{}[]\\|+=_/" for i in range(256)])
UPPER = np.array([chr(i).isascii() and chr(i).isupper() for i in range(256)])
LETTERS = np.array([chr(i).isascii() and chr(i).isalpha() for i in range(256)])


def words_of(text: str) -> list[str]:
    """The text's words; where a script has no spaces, two characters count as one word."""
    if not text.isascii() and UNSPACED_CHARACTER.search(text):
        text = UNSPACED_WORD.sub(r" \g<0> ", text.translate(WIDE_PUNCTUATION))
    return text.split()


def text_statistics(text: str) -> dict[str, float]:
    """Shares that the heuristics judge, each over the whole text."""
    words, characters = words_of(text), np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    count, letters = max(1, len(words)), max(1, characters[LETTERS].sum())
    return {
        "words": len(words),
        "symbols": characters[SYMBOLS].sum() / max(1, characters.sum()),
        "upper": characters[UPPER].sum() / letters,
        "repeated": sum(map(operator.eq, words, words[1:])) / count,
        "variety": len(set(words)) / count**0.5,
        "function": sum(map(FUNCTION_WORDS.__contains__, words)) / count,
        "length": len(text) / count,
    }


def _vote(good: bool, bad: bool) -> int:
    return BAD if bad else GOOD if good else ABSTAIN


HEURISTICS = {
    "few symbols": lambda s: _vote(s["symbols"] < 0.01, s["symbols"] > 0.05),
    "normal case": lambda s: _vote(s["upper"] < 0.15, s["upper"] > 0.4),
    "no repeated words": lambda s: _vote(s["repeated"] < 0.02 and s["words"] >= 20, s["repeated"] > 0.1),
    "varied words": lambda s: _vote(s["variety"] > 3, s["variety"] < 2 and s["words"] >= 20),
    "function words": lambda s: _vote(s["function"] > 0.08, s["function"] < 0.02 and s["words"] >= 20),
    "word length": lambda s: _vote(3 < s["length"] < 10, s["length"] > 16),
    "enough words": lambda s: _vote(s["words"] >= 40, s["words"] < 3),
}


def vote_pattern(text: str | None) -> int:
    """All votes as one number in base 3, the first heuristic first."""
    statistics, pattern = text_statistics(text or ""), 0
    for heuristic in HEURISTICS.values():
        pattern = 3 * pattern + heuristic(statistics)
    return pattern


def votes_of(patterns: np.ndarray) -> np.ndarray:
    """The votes of each pattern, one column per heuristic."""
    return patterns[:, None] // 3 ** np.arange(len(HEURISTICS) - 1, -1, -1) % 3


@dataclass
class VoteModel:
    """How each heuristic votes on bad and on good texts, and how many texts are good.

    To abstain says nothing about a text: most that do are just short.
    """

    rates: np.ndarray  # by class, heuristic and vote; 1 for abstaining
    good: float

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that a text with these votes is good."""
        votes = votes_of(patterns)
        likely = np.log(self.rates[:, np.arange(votes.shape[1]), votes]).sum(axis=2)
        return sigmoid(np.log(self.good / (1 - self.good)) + likely[GOOD] - likely[BAD])

    def accuracies(self) -> dict[str, float]:
        """Probability that a vote which a heuristic casts is right."""
        right = (1 - self.good) * self.rates[BAD, :, BAD] + self.good * self.rates[GOOD, :, GOOD]
        return dict(zip(HEURISTICS, right.tolist()))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> VoteModel:
    """Expectation-maximisation over the number of texts with each pattern of votes."""
    votes = votes_of(patterns)
    # To begin with, a bad vote outweighs good ones, as each heuristic knows one kind of bad text.
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(steps):
        weight = np.stack([counts * (1 - good), counts * good])
        cast = np.stack([[[(w * (v == vote)).sum() for vote in (BAD, GOOD)] for v in votes.T] for w in weight]) + 0.5
        rates = np.concatenate([cast / cast.sum(axis=2, keepdims=True), np.ones((2, votes.shape[1], 1))], axis=2)
        share = (weight[GOOD].sum() + 0.5) / (counts.sum() + 1)
        model = VoteModel(rates, share)
        good = model.posterior(patterns)
    return model


def word_shape(word: str) -> str:
    """The word itself if it is a function word, else what its ends, case and length are like.

    A character of a script without spaces says about as much as three letters.
    """
    if word in FUNCTION_WORDS:
        return word
    word = UNSPACED_CHARACTER.sub("abc", word)
    ends = "".join("a" if c.isalpha() else "9" if c.isdigit() else c for c in (word[0], word[-1]))
    return f"{ends}{word.isalpha():d}{word.isupper():d}{min(len(word), 20)}"


@cache
def shape_cache() -> WordCache:
    """Feature ids of words by their shape, kept for all tasks of a worker process."""
    return WordCache(lambda word: 1 + zlib.crc32(word_shape(word).encode()) % (FEATURES - 1))


def shape_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids and the square roots of their shares among the words of the whole text."""
    words = words_of(text or "")
    ids, counts = np.unique(np.fromiter(map(shape_cache().__getitem__, words), np.int64, len(words)), return_counts=True)
    repeated = sum(map(operator.eq, words, words[1:]))
    return np.append(ids, REPEATED), np.sqrt(np.append(counts, repeated) / max(1, len(words)))


@dataclass
class QualityModel:
    """Weights by feature id, and the weight that every text has."""

    weights: np.ndarray
    constant: float
    votes: VoteModel


def train_quality(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit both models. Votes are counted over all documents; the scorer learns from
    at most ``max_rows`` of them, chosen by a hash of their ids."""
    prepare(documents.sparkSession)

    @F.arrow_udf("int")
    def pattern(texts: pa.Array) -> pa.Array:
        return pa.array(map(vote_pattern, texts.to_pylist()), pa.int32())

    @F.arrow_udf("struct<ids:array<int>, values:array<double>>")
    def features(texts: pa.Array) -> pa.Array:
        found = (shape_features(t) for t in texts.to_pylist())
        return pa.array([{"ids": i, "values": v} for i, v in found],
                        pa.struct([("ids", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))]))

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = rows.select(pattern("text").alias("pattern")).groupBy("pattern").count().toArrow()  # 3^7 rows at most
    patterns = counts["pattern"].to_numpy().astype(np.int64)
    if not len(patterns):
        patterns, number = np.zeros(1, np.int64), np.zeros(1)
    else:
        number = counts["count"].to_numpy()
    votes = fit_votes(patterns, number)
    chosen = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(max_rows).dropDuplicates(["id"])
    sample = (
        rows.join(F.broadcast(chosen), "id")  # at most max_rows ids
        .select("id", pattern("text").alias("pattern"), features("text").alias("features"))
        .orderBy(F.xxhash64("id"), "id", "pattern").limit(max_rows)
        .select("pattern", "features.ids", "features.values").toArrow()
    )
    matrix = SparseRows(sample["ids"], sample["values"].combine_chunks().flatten().to_numpy())
    good, size = votes.posterior(sample["pattern"].to_numpy().astype(np.int64)), matrix.shape[1]

    def gradient(at: np.ndarray) -> np.ndarray:
        error = (sigmoid(matrix.dot(at[:size]) + at[size]) - good) / max(1, len(good))
        return np.append(matrix.transposed_dot(error), error.sum())

    at = minimise(gradient, np.zeros(size + 1), np.append(np.full(size, SHRINK), 0))
    weights = np.zeros(FEATURES)
    weights[matrix.ids] = at[:size]
    return QualityModel(weights, float(at[size]), votes)


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text", output_column: str = "quality"
) -> DataFrame:
    """Add the probability that each text is good, from 0 to 1.

    All rows and columns stay, repeated rows included. A null text counts as an
    empty one, which has the score of the constant alone. A column already named
    like the output is replaced.
    """
    spark = documents.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast((model.weights, model.constant))  # one weight per feature id

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, constant = shared.value
        found = (shape_features(t) for t in texts.to_pylist())
        return pa.array(sigmoid(np.array([weights[i] @ v + constant for i, v in found])))

    return documents.withColumn(output_column, score(F.col(text_column)))
