"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are the hashed distinct words it holds. One weight per
feature gives the text's score; ordered thresholds cut the score into grades,
so all grades share the weights: P(grade >= k) = sigmoid(score - threshold k).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.sparse import SparseRows, minimise, sigmoid
from logscope.llm.text import WordCache, hash_word, prepare

FEATURES = 1 << 20
MAX_TRAINING_ROWS = 10_000
MIN_EVIDENCE = 4.0      # standard deviations by which a word's share of toxic texts must stand out
SHRINK = 0.0005         # pull of every weight towards 0 in each step
TYPICAL_ODDS = 8.0      # how much likelier a typical word is in flagged texts
SEVERITY_LEVELS = 3     # grades above 0


@dataclass
class SeverityModel:
    """Weights of hashed words and ascending thresholds between the grades."""

    weights: dict[int, float]
    thresholds: list[float]

    def score(self, features: set[int]) -> float:
        """Sum of the weights of the features."""
        return sum(self.weights[f] for f in features & self.weights.keys())


def word_features(text: str | None) -> set[int]:
    """Hashed distinct words of the whole text."""
    return set(map(feature_cache().__getitem__, set((text or "").split())))


@cache
def feature_cache() -> WordCache:
    """Feature ids by word, kept for all tasks of a worker process."""
    return WordCache(lambda word: hash_word(word) % FEATURES)


def grades_from_flags(rows: SparseRows, flags: np.ndarray, levels: int = SEVERITY_LEVELS) -> np.ndarray:
    """Severity grades for texts that are only flagged as toxic or not.

    Unflagged texts have grade 0. Flagged ones rise with the number of distinct
    words that are typical of flagged texts, in ``levels`` groups of similar size.
    """
    in_flagged = (rows.transposed_dot(flags) + 0.5) / (flags.sum() + 1)
    in_others = (rows.transposed_dot(1 - flags) + 0.5) / ((1 - flags).sum() + 1)
    typical = rows.dot((in_flagged > TYPICAL_ODDS * in_others).astype(float))
    cuts = np.quantile(typical[flags == 1], np.arange(1, levels) / levels) if flags.any() else []
    return np.where(flags == 1, 1 + np.searchsorted(cuts, typical), 0)


def telling_features(rows: SparseRows, flags: np.ndarray, evidence: float = MIN_EVIDENCE) -> np.ndarray:
    """True for features whose number of toxic texts is far from what chance gives."""
    share, texts = flags.mean() if len(flags) else 0.0, rows.transposed_dot(np.ones(len(flags)))
    spread = np.sqrt(np.maximum(texts * share * (1 - share), 1e-9))
    return np.abs(rows.transposed_dot(flags) - texts * share) >= evidence * spread


def fit_ordinal(rows: SparseRows, grades: np.ndarray, shrink: float = SHRINK) -> SeverityModel:
    """Maximise the cumulative-link likelihood of the grades."""
    count, size, levels = rows.shape[0], rows.shape[1], int(grades.max(initial=0))
    if not levels:
        return SeverityModel({}, [np.inf])

    def gradient(at: np.ndarray) -> np.ndarray:
        score, cuts = rows.dot(at[:size]), np.concatenate([[-np.inf], np.sort(at[size:]), [np.inf]])
        above, beyond = sigmoid(score - cuts[grades]), sigmoid(score - cuts[grades + 1])
        share = np.maximum(above - beyond, 1e-9)
        lower = np.bincount(grades, above * (1 - above) / share, levels + 1)[1:]
        upper = np.bincount(grades, beyond * (1 - beyond) / share, levels + 1)[:-1]
        return np.concatenate([rows.transposed_dot(above + beyond - 1), lower - upper]) / count

    pull = np.concatenate([np.full(size, shrink), np.zeros(levels)])
    at = minimise(gradient, np.concatenate([np.zeros(size), 1.0 + np.arange(levels)]), pull, steps=1000)
    used = np.flatnonzero(at[:size])
    return SeverityModel(dict(zip(rows.ids[used].tolist(), at[used].tolist())), np.sort(at[size:]).tolist())


def train_severity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    flag_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> SeverityModel:
    """Fit the model on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Labels without an id or flag are left out. Without any toxic document the
    model finds nothing toxic.
    """
    prepare(documents.sparkSession)

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(word_features(t)) for t in texts.to_pylist()], pa.list_(pa.int32()))

    chosen = (
        labels.select(F.col(id_column).alias("__id"), F.col(flag_column).cast("int").alias("__flag"))
        .dropna().orderBy(F.xxhash64("__id"), "__id", "__flag").limit(max_rows)
    )
    sample = (
        documents.select(F.col(id_column).alias("__id"), F.col(text_column).alias("__text"))
        .join(F.broadcast(chosen), "__id")  # at most max_rows ids
        .select("__id", "__flag", features("__text").alias("features"))
        .orderBy(F.xxhash64("__id"), "__id", "__flag").limit(max_rows)
        .toArrow()
    )
    rows, flags = SparseRows(sample["features"]), sample["__flag"].to_numpy().astype(float)
    grades = grades_from_flags(rows, flags)
    return fit_ordinal(rows.only(telling_features(rows, flags)), grades)


def score_severity(
    documents: DataFrame, model: SeverityModel, text_column: str = "text", output_column: str = "toxicity"
) -> DataFrame:
    """Add a struct of the expected grade (``severity``), the likeliest side of the first
    threshold (``toxic``) and the number of thresholds passed (``grade``).

    All rows and columns stay, repeated rows included. A null or empty text has
    no features, and so the severity of the thresholds alone. A column already
    named like the output is replaced.
    """
    spark = documents.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)  # at most one weight per feature id
    kind = pa.struct([("severity", pa.float64()), ("grade", pa.int32()), ("toxic", pa.bool_())])

    @F.arrow_udf("struct<severity:double, grade:int, toxic:boolean>")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.array([shared.value.score(word_features(t)) for t in texts.to_pylist()])
        passed = sigmoid(scores[:, None] - np.array(shared.value.thresholds))
        grade = (passed >= 0.5).sum(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(passed.sum(axis=1)), pa.array(grade), pa.array(grade > 0)], fields=list(kind))

    return documents.withColumn(output_column, score(F.col(text_column)))
