"""Clusters and inner products of vectors, against plain Python on rows made up for the test."""

import math
import random

import numpy as np
import pytest

from playseg.llm import centroid_clusters, inner_products
from playseg.llm.vectors import integer_vectors, matrix

SCHEMA = "vec_id long, embedding array<float>, vector string"


def _vectors(n, size, spread=1.0):
    """Vectors around a few directions and of very different lengths; every tenth is a copy of the first."""
    draw = random.Random(n)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in range(n):
        length = draw.choice((0.1, 1, 5))
        rows.append([length * (c + spread * draw.gauss(0, 0.2)) for c in draw.choice(centres)] if i % 10 else rows[0] if rows else centres[0])
    return rows


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, v, "x") for i, v in enumerate(_vectors(900, 8))]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [1.0] * 7, [0.0] * 8]
    rows += [(900 + i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _whole(table, scale, size=None):
    found = {}
    for r in table.collect():
        x = r.embedding
        if x is not None and all(c is not None and math.isfinite(c) for c in x) and size in (None, len(x)):
            found[r.vec_id] = [math.floor(scale * c) for c in x]
    return found


def test_unusable_vectors_are_left_out(table):
    for size in (None, 8):
        found = {r.vec_id: r.vector for r in integer_vectors(table, 64, size).collect()}
        assert found == _whole(table, 64, size)


def test_clusters_match_all_distances(table):
    vectors = _whole(table, 256, 8)
    centroids = [vectors[i] for i in range(0, 90, 9)]
    centroids[4] = centroids[2]  # never the first of two equal ones, so it gets no vectors and stays
    rows = integer_vectors(table, 256, 8)
    found, last = centroid_clusters.cluster_vectors(rows, np.array(centroids), 3)
    found = {r.vec_id: (r.cluster, r.distance) for r in found.collect()}

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(3):
        members = [[] for _ in centroids]
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    assert last.tolist() == centroids
    assert found == {i: nearest(v)[::-1] for i, v in vectors.items()}


def test_largest_products_match_all_products(table, monkeypatch):
    for name, rows in (("PART_ROWS", 200), ("BLOCK_ROWS", 20), ("BUCKET_ROWS", 64)):
        monkeypatch.setattr(inner_products, name, rows)
    vectors = _whole(table, 64)
    rows = integer_vectors(table, 64)
    found = inner_products.largest_products(rows.union(rows), "vec_id % 7 = 0", 5).orderBy("query_id", "rank").collect()
    wanted = []
    for q in sorted(vectors):
        if q % 7 == 0:
            products = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
            wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(products[:5], 1)]
    assert [tuple(r) for r in found] == wanted


def test_fewer_vectors_than_asked_for(spark, table):
    rows = spark.createDataFrame([(0, [1, 2]), (3, [0, 1]), (5, [-1, -1])], "vec_id long, vector array<bigint>")
    found = inner_products.largest_products(rows, "vec_id = 0", 5).collect()
    assert [tuple(r) for r in found] == [(0, 1, 3, 2), (0, 2, 5, -3)]
    assert inner_products.largest_products(rows.limit(0), "vec_id = 0", 5).count() == 0
    assert centroid_clusters.cluster_vectors(rows.limit(0), np.zeros((2, 2)))[0].count() == 0


def test_high_cosines_are_searched_by_coordinates():
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(2000, 16))
    rows[:200] = rows[0] + draw.normal(size=(200, 16)) / 10
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    near = inner_products._close(rows[0], 0.9, rows)
    assert near[rows @ rows[0] >= 0.9].all() and near.sum() < 600


def test_matrix_fills_short_vectors(spark):
    rows = spark.createDataFrame([([1, 2],), ([3],), ([],)], "v array<bigint>").coalesce(1).toArrow()
    assert matrix(rows.column("v")).tolist() == [[1, 2], [3, 0], [0, 0]]
