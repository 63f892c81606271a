"""Approximate nearest neighbours by counting collisions on random projections.

Every vector is projected onto random lines, and each line keeps its values
sorted. Around a query's own value a window opens on every line; vectors inside
the window collide with the query there. Windows grow by a constant factor
(buckets of any width come from the same sorted arrays) until enough vectors
collide on at least the threshold share of lines. Those are verified exactly.

The index is dealt into blocks, and each block answers all queries for itself,
so no group grows with the input; the best of all blocks are merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.text import prepare

LINES = 64            # random projections
THRESHOLD = 0.55      # share of lines on which a candidate collides with the query
CANDIDATES = 0.06     # share of a block's vectors to be verified, at least
FIRST_WIDTH = 0.02    # half width of the first window, in units of the unit vectors' length
GROWTH = 1.5
BLOCK_ROWS = 20_000
QUERY_ROWS = 2_000


def collision_candidates(projected: np.ndarray, order: np.ndarray, query: np.ndarray, wanted: int) -> np.ndarray:
    """Rows that collide with the query on enough lines; at least ``wanted`` of them, or all rows.

    ``projected`` holds each line's sorted values (one row per line), ``order`` the rows they belong to.
    """
    lines, rows = projected.shape
    if wanted >= rows:
        return np.arange(rows)
    width = FIRST_WIDTH
    while True:
        low = [np.searchsorted(v, q - width, "left") for v, q in zip(projected, query)]
        high = [np.searchsorted(v, q + width, "right") for v, q in zip(projected, query)]
        inside = np.concatenate([o[a:b] for o, a, b in zip(order, low, high)])
        if len(inside) >= wanted * THRESHOLD * lines:
            found = np.flatnonzero(np.bincount(inside, minlength=rows) >= THRESHOLD * lines)
            if len(found) >= wanted:
                return found
        width *= GROWTH


def _search_block(k: int, seed: int):
    def search(block: pd.DataFrame) -> pd.DataFrame:
        queries, index = block[block["is_query"]], block[~block["is_query"]]
        out = []
        if len(queries) and len(index):
            vectors = np.stack(index["vector"].to_list()).astype(np.float64)
            ids, sizes = index["id"].to_numpy(), np.linalg.norm(vectors, axis=1)
            lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
            projected = ((vectors / sizes[:, None]) @ lines).T
            order = np.argsort(projected, axis=1)
            ordered = np.take_along_axis(projected, order, axis=1)
            wanted = k + 1 + math.ceil(CANDIDATES * len(ids))
            for query_id, vector in zip(queries["id"], queries["vector"]):
                vector = np.asarray(vector, np.float64)
                size = np.linalg.norm(vector)
                rows = collision_candidates(ordered, order, (vector / size) @ lines, wanted)
                rows = rows[ids[rows] != query_id]
                # Summed row by row, so that equal vectors get equal scores and their ids decide.
                scores = (vectors[rows] * vector).sum(axis=1) / (sizes[rows] * size)
                best = np.lexsort((ids[rows], -scores))[:k]
                out += zip([query_id] * len(best), ids[rows][best], scores[best])
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 7,
) -> DataFrame:
    """For each query its ``k`` nearest vectors found, by cosine: query_id, rank, vec_id, score.

    A query never finds rows with its own id. Ties go to the smaller id. Vectors
    that are null, zero or hold a null or non-finite component take no part, nor
    do rows without an id; vectors of different lengths don't meet. Of queries or
    vectors with a repeated id the smallest vector counts.
    """
    spark = vectors.sparkSession
    prepare(spark)

    def clean(frame: DataFrame) -> DataFrame:
        finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        vector = F.col(vector_column).cast("array<double>")
        return (
            frame.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector"))
        )

    index, asked = clean(vectors), clean(queries)
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))

    def dealt(frame: DataFrame, is_query: bool) -> DataFrame:
        own, other = (query_blocks, blocks) if is_query else (blocks, query_blocks)
        mine, every = F.pmod(F.xxhash64("id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        frame = frame.select("id", "vector", F.size("vector").alias("length"), mine.cast("int").alias("mine"), every.alias("other"))
        names = ("query_block", "block") if is_query else ("block", "query_block")
        return frame.withColumnsRenamed(dict(zip(("mine", "other"), names))).withColumn("is_query", F.lit(is_query))

    found = (
        dealt(index, False).unionByName(dealt(asked, True))
        .groupBy("length", "block", "query_block")
        .applyInPandas(_search_block(k, seed), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
