"""K-means over integer vectors, with distances that are updated instead of computed anew.

Every vector keeps its exact dot product with every centroid. When centroids
move, only the components that changed are multiplied and added to those
products; the nearest centroid follows from them. As everything is an integer,
the result doesn't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.text import discard, prepare
from logscope.session import new_output_dir

DIMENSIONS = 64
SCALE = 256          # components become whole numbers of 1/256
CLUSTERS = 40
ROUNDS = 5
LARGEST = 1 << 27    # largest component for which squared distances fit 64 bits
STATE = "key long, vector array<long>, dots array<long>, cluster int, distance long"
STATE_SCHEMA = pa.schema([
    ("key", pa.int64()), ("vector", pa.list_(pa.int64())), ("dots", pa.list_(pa.int64())),
    ("cluster", pa.int32()), ("distance", pa.int64()),
])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _rows(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def add_changes(dots: np.ndarray, vectors: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Dot products after the centroids changed by ``changes``: only components that changed are multiplied."""
    dots = dots.copy()
    for k, change in enumerate(changes):
        moved = np.flatnonzero(change)
        if len(moved):
            dots[:, k] += vectors[:, moved] @ change[moved]
    return dots


def _assign(state: DataFrame, centroids: np.ndarray, changes: np.ndarray) -> DataFrame:
    """Every vector's dot products after the changes, its nearest centroid and squared distance."""
    count, width = centroids.shape
    norms = (centroids * centroids).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), width)
            before = _matrix(batch.column(2), count) if batch.num_columns > 2 else np.zeros((len(vectors), count), np.int64)
            dots = add_changes(before, vectors, changes)
            distances = norms - 2 * dots
            nearest = distances.argmin(axis=1)  # the first of equal ones
            least = distances[np.arange(len(vectors)), nearest] + (vectors * vectors).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _rows(dots), pa.array(nearest.astype(np.int32)), pa.array(least)],
                schema=STATE_SCHEMA)

    return state.mapInArrow(update, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster's vectors; a cluster without vectors keeps its centroid.

    Tasks send one row of sums for each cluster, so what reaches the driver
    is one row for each cluster, whatever the number of vectors.
    """
    count, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            clusters, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            np.add.at(sums, clusters, vectors)
            sizes += np.bincount(clusters, minlength=count)
        held = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.astype(np.int32)), pa.array(sizes[held]), _rows(sums[held])], ["cluster", "size", "sums"])

    parts = state.select("cluster", "vector").mapInArrow(add, "cluster int, size long, sums array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum("size").alias("size"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)))
    moved = centroids.copy()
    for cluster, size, *sums in totals.collect():
        moved[cluster] = np.array(sums, np.int64) // size
    return moved


def whole_vectors(frame: DataFrame, key_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """(key, vector) of the usable vectors, with components rounded down to whole numbers of ``1 / scale``."""
    vector = F.col(vector_column)
    bound = LARGEST / scale
    usable = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: F.coalesce((x > -bound) & (x < bound), F.lit(False)))  # null, NaN and infinity fail
    return frame.filter(usable).select(
        F.col(key_column).cast("long").alias("key"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def cluster_vectors(
    frame: DataFrame,
    key_column: str = "vec_id",
    vector_column: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = 2,
) -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds of k-means.

    Columns: the key, ``cluster``, ``distance`` (squared, in whole units),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all vectors) and ``centroid`` (array of whole numbers).

    Vectors that are null, have another length, or hold a null or non-finite
    component (or one beyond 2^27 units, whose squares would not fit) are left
    out. The first centroids are the vectors whose ``seed:key`` has the smallest
    SHA-256; rows without a key are clustered but never start a centroid, and
    repeated rows count as often as they come. With fewer vectors than
    ``clusters`` there are as many clusters as vectors. An empty table gives no rows.
    """
    spark = frame.sparkSession
    prepare(spark)
    kept = whole_vectors(frame, key_column, vector_column, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = kept.filter("key is not null").orderBy(order, "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], f"{key_column} long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<long>")
    centroids = np.array([row.vector for row in first], np.int64)
    state, changes, path = kept, centroids, None
    for number in range(rounds + 1):
        previous, path = path, new_output_dir(spark, "clusters")
        _assign(state, centroids, changes).write.option("compression", "zstd").parquet(path)
        state = spark.read.schema(STATE).parquet(path)
        if previous:  # read for the last time just now
            discard(spark, previous)
        if number < rounds:
            moved = _means(state, centroids)
            centroids, changes = moved, moved - centroids

    sums = {row.cluster: row.total for row in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    table = spark.createDataFrame(
        [(k, total, sum(sums.values()), centroids[k].tolist()) for k, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.join(F.broadcast(table), "cluster").select(
        F.col("key").alias(key_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
