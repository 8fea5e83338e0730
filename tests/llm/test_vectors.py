"""Clustering and search of vectors against plain versions, on vectors with odd rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotline.llm import centroids, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, v int"


def _whole(rows, scale, components=None):
    numbers = lambda embedding: [math.floor(scale * x) for x in embedding]
    kept = [(i, e) for i, e, *_ in rows if e is not None and all(x is not None and math.isfinite(x) for x in e)]
    return [(i, numbers(e)) for i, e in kept if components in (None, len(e))]


@pytest.fixture(scope="module")
def rows():
    """Random vectors, many copies of one, and vectors that are null, short, empty or not all numbers."""
    draw = random.Random(5)
    vector = lambda: [draw.randrange(-512, 512) / 1024 for _ in range(64)]
    found = [(i, vector()) for i in range(300)]
    found += [(300 + i, found[7][1]) for i in range(100)]
    odd = [None, [], [0.5], [None] * 64, [math.nan] * 64, [math.inf] + [0.0] * 63, [0.0] * 64, [100.0] * 64]
    return [(i, e, 0, "old", 1) for i, e in found + list(enumerate(odd, 400))]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_hadamard_keeps_distances():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-1000, 1000, (50, 64)), draw.integers(-1000, 1000, (9, 64))
    b[3] = b[5] = a[0]  # the smaller number wins
    number, distance = centroids.nearest(centroids.to_coefficients(a), centroids.to_coefficients(b))
    plain = ((a[:, None] - b) ** 2).sum(2)
    assert (number == plain.argmin(1)).all() and (distance == plain.min(1)).all() and number[0] == 3
    assert (centroids.from_coefficients(centroids.to_coefficients(a)) == a).all()


def test_clusters_equal_plain_rounds(spark, rows, vectors):
    whole = dict(_whole(rows, 1024, 64))
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    first = [row.vec_id for row in vectors.where(F.col("vec_id").isin(list(whole))).orderBy(order).limit(8).collect()]
    ids, points = list(whole), np.array(list(whole.values()))
    centres = np.array([whole[i] for i in first])
    for step in range(11):
        distance = ((points[:, None] - centres) ** 2).sum(2)
        own = distance.argmin(1)
        for c in set(own.tolist()) if step < 10 else ():
            centres[c] = points[own == c].sum(0) // (own == c).sum()
    found = {row.vec_id: row for row in centroids.cluster_vectors(vectors).collect()}
    assert set(found) == set(ids)
    for i, c, d in zip(ids, own.tolist(), distance.min(1).tolist()):
        row = found[i]
        assert (row.cluster, row.distance, row.inertia, row.centroid) == (c, d, distance.min(1).sum(), centres[c].tolist())
        assert row.cluster_inertia == distance.min(1)[own == c].sum()


def test_top_scores_equal_all_products(rows, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 150)  # several blocks and batches
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 9)
    monkeypatch.setattr(vector_search, "VECTOR_BATCH", 40)
    whole = [(i, e) for i, e in _whole(rows, 64)]
    expected = []
    for i, query in whole:
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, other)), j) for j, other in whole if j != i)
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, vector_search.top_scores(vectors, F.col("vec_id") % 20 == 0).collect())) == sorted(expected)


def test_few_or_repeated_or_no_vectors(spark, rows):
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    search = lambda rows: vector_search.top_scores(table(rows), F.col("vec_id") % 20 == 0).collect()
    assert search([]) == search(rows[:1]) == [] == centroids.cluster_vectors(table([])).collect()
    assert [tuple(row) for row in search([rows[0], rows[0], rows[1], (None, *rows[2][1:])])][0][:3] == (0, 1, 1)
    few = centroids.cluster_vectors(table([rows[0], rows[0], rows[1], (None, *rows[2][1:])])).collect()
    assert len(few) == 4 and {row.distance for row in few} == {0}


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="component beyond"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e9] * 64, 0, "", 0)], SCHEMA)).collect()
