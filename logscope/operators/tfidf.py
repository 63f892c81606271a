"""Sparse TF-IDF index of incident documents and retrieval against it.

Terms are lower-cased maximal runs of two or more letters, digits or
underscores. ``idf(t) = ln((1 + N) / (1 + df(t))) + 1`` over the N incidents
(smoothed, as in common text toolkits), raw weights are counts times idf,
and each document's weights are divided by their Euclidean norm. Query text
is weighted the same way over the known vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope import config
from logscope.functions.columns import TERM_PATTERN
from logscope.operators.incidents import COMPACT_DOCUMENT_SQL_EXPR, compact_document
from logscope.operators.nearest import blocked_top_k


def terms(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """The TF-IDF terms of a text, in order, repeats kept."""
    found = F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), F.lit(0))
    if stop_words:
        stop = F.array(*[F.lit(w) for w in stop_words])
        found = F.filter(found, lambda t: ~F.array_contains(stop, t))
    return found


def term_counts(incidents: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """Per incident and distinct term of its compact document: how often it occurs."""
    docs = incidents.select("incident_id", terms(compact_document(), stop_words).alias("_terms"))
    return (
        docs.select("incident_id", F.explode("_terms").alias("term"))
        .groupBy("incident_id", "term")
        .agg(F.count(F.lit(1)).alias("_tf"))
    )


def weighted_terms(tf: DataFrame, n_docs: Column | int) -> DataFrame:
    """Weight and idf of every row of :func:`term_counts` over ``n_docs`` incidents."""
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    idf = df.select(
        "term", (F.log((1 + n_docs) / (1 + F.col("_df"))) + 1).alias("idf")
    )
    raw = tf.join(idf, "term").withColumn("_raw", F.col("_tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy("incident_id")))
    return raw.select("incident_id", "term", (F.col("_raw") / norm).alias("weight"), "idf")


def tfidf_index(incidents: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """Per incident and distinct term of its compact document: weight and idf."""
    return weighted_terms(term_counts(incidents, stop_words), incidents.agg(F.count(F.lit(1))).scalar())


def vocabulary(index: DataFrame) -> DataFrame:
    """One row per indexed term with its idf."""
    return index.groupBy("term").agg(F.first("idf").alias("idf"))


def query_vectors(
    queries: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    vocab: DataFrame,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """Unit TF-IDF vectors (``terms``, ``weights``) of non-blank query texts.

    Terms outside the vocabulary are dropped before normalising; a query
    without known terms keeps empty arrays so it still gets hits.
    """
    key_cols = list(key_cols)
    live = queries.filter(F.col(text_col).rlike(r"(?U)\S")).select(
        *key_cols, terms(F.col(text_col), stop_words).alias("_terms")
    )
    counts = (
        live.select(*key_cols, F.explode("_terms").alias("term"))
        .groupBy(*key_cols, "term")
        .agg(F.count(F.lit(1)).alias("_tf"))
        .join(vocab, "term")
        .withColumn("_raw", F.col("_tf") * F.col("idf"))
    )
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(*key_cols)))
    weighted = counts.select(*key_cols, "term", (F.col("_raw") / norm).alias("weight"))
    vectors = weighted.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("_v")
    )
    return (
        live.select(*key_cols)
        .join(vectors, key_cols, "left")
        .select(
            *key_cols,
            F.coalesce(F.col("_v.term"), F.array().cast("array<string>")).alias("terms"),
            F.coalesce(F.col("_v.weight"), F.array().cast("array<double>")).alias("weights"),
        )
    )


def document_vectors(incident_ids: DataFrame, index: DataFrame) -> DataFrame:
    """Every incident with its (possibly empty) sparse vector."""
    vectors = index.groupBy("incident_id").agg(
        F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("_v")
    )
    return incident_ids.select("incident_id").join(vectors, "incident_id", "left").select(
        "incident_id",
        F.coalesce(F.col("_v.term"), F.array().cast("array<string>")).alias("terms"),
        F.coalesce(F.col("_v.weight"), F.array().cast("array<double>")).alias("weights"),
    )


def similar_incidents_tfidf(
    queries: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    incidents: DataFrame,
    index: DataFrame | None = None,
    k: int = config.TOP_K,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` incidents with the smallest TF-IDF cosine distance per query.

    Every incident is a candidate, so a query without known terms still gets
    ``k`` hits at distance 1; a blank query gets none.
    """
    if index is None:
        index = tfidf_index(incidents, stop_words)
    qv = query_vectors(queries, key_cols, text_col, vocabulary(index), stop_words)
    dv = document_vectors(incidents, index)
    return blocked_top_k(qv, dv, key_cols, k, kind="sparse", vector_cols=("terms", "weights"))


# Reference SQL (DuckDB) over the incidents table.
TFIDF_INDEX_SQL = f"""
WITH docs AS (
    SELECT incident_id, regexp_extract_all(lower({COMPACT_DOCUMENT_SQL_EXPR}), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS terms
    FROM incidents
), n AS (SELECT count(*) AS n FROM incidents)
, tf AS (SELECT incident_id, term, count(*) AS tf FROM (SELECT incident_id, unnest(terms) AS term FROM docs) GROUP BY ALL)
, df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
, raw AS (SELECT tf.incident_id, tf.term, tf.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS raw,
                 ln((1 + n.n) / (1 + df.df)) + 1 AS idf FROM tf JOIN df USING (term), n)
SELECT incident_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY incident_id)) AS weight, idf FROM raw"""
