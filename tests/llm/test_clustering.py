"""K-means with updated distances against a plain restatement that computes every distance."""

import hashlib
import math

import numpy as np
import pytest

from logscope.llm import clustering


def plain_clusters(vectors, clusters, rounds, scale, dimensions):
    """(key, cluster, distance, centroid) of every usable vector, in Python's own integers."""
    kept = []
    for key, vector in vectors:
        if vector is None or len(vector) != dimensions or any(x is None or not math.isfinite(x) for x in vector):
            continue
        kept.append((key, [math.floor(float(x) * scale) for x in vector]))
    order = sorted((hashlib.sha256(f"2:{key}".encode()).hexdigest(), v) for key, v in kept if key is not None)
    centroids = [v for _, v in order[:clusters]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vs in members.items():
            centroids[k] = [sum(column) // len(vs) for column in zip(*vs)]
    return sorted((key, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for key, v in kept)


def made_up_vectors(count, dimensions):
    values = np.random.default_rng(5).normal(0, 1, (count, dimensions)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [rows[3], rows[3], (900, [0.0] * dimensions), (901, None), (902, [1.0]), (903, [None] * dimensions),
             (904, [math.nan] * dimensions), (905, [math.inf] * dimensions), (906, rows[7][1])]
    return rows


@pytest.mark.parametrize("clusters", [4, 500])
def test_clusters_are_those_of_computing_every_distance(spark, clusters):
    rows = made_up_vectors(120, 6)
    frame = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<float>, cluster string")
    found = clustering.cluster_vectors(frame.repartition(5), clusters=clusters, rounds=3, dimensions=6).collect()
    want = plain_clusters(rows, clusters, 3, clustering.SCALE, 6)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == want
    assert {r.inertia for r in found} == {sum(w[2] for w in want)}
    for r in found:
        assert r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster)


def test_only_components_that_changed_are_needed():
    rng = np.random.default_rng(1)
    vectors, old = rng.integers(-300, 300, (50, 8)), rng.integers(-300, 300, (5, 8))
    new = old.copy()
    new[2, 3], new[4, 0] = 7, -9
    assert np.array_equal(clustering.add_changes(vectors @ old.T, vectors, new - old), vectors @ new.T)


def test_tables_without_usable_vectors_give_no_rows(spark):
    frame = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    assert clustering.cluster_vectors(frame).count() == 0
    assert clustering.cluster_vectors(frame.limit(0)).count() == 0


def test_rows_without_a_key_are_clustered_but_start_no_centroid(spark):
    frame = spark.createDataFrame([(None, [5.0]), (1, [1.0])], "vec_id long, embedding array<float>")
    rows = clustering.cluster_vectors(frame, clusters=2, rounds=0, dimensions=1).collect()
    assert {(r.vec_id, r.cluster, r.distance) for r in rows} == {(None, 0, (4 * 256) ** 2), (1, 0, 0)}
