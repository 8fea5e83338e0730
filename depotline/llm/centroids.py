"""Clustering of vectors around centroids, with nearest centroids found by progressive search.

Vectors and centroids go through the Walsh-Hadamard transform, which keeps squared
distances up to a constant factor and orders coefficients from coarse to fine.  The search
adds up coefficient differences in that order and drops a centroid as soon as its partial
distance exceeds the whole distance to another one.  Everything is integer arithmetic, so
results are exact and don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.vectors import as_integers, matrix
from depotline.plans.storage import materialize

#: Integers up to this size keep all sums of squares within 64 bits, for up to 64 components.
LIMIT = 1 << 24
#: Components of a vector; a power of two.
COMPONENTS = 64
#: Numbers of coefficients after which centroids are dropped.
STEPS = (8, 16, 32, COMPONENTS)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row; applied twice it multiplies by the row length."""
    count, length = rows.shape
    half = 1
    while half < length:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, length)
        half *= 2
    return rows


#: Positions of the coefficients by the number of sign changes of their wave, fewest first.
COARSE_FIRST = np.argsort((np.diff(hadamard(np.eye(COMPONENTS, dtype=np.int64)), axis=0) != 0).sum(0), kind="stable")


def to_coefficients(rows: np.ndarray) -> np.ndarray:
    return hadamard(rows)[:, COARSE_FIRST]


def from_coefficients(rows: np.ndarray) -> np.ndarray:
    natural = np.empty_like(rows)
    natural[:, COARSE_FIRST] = rows
    return hadamard(natural) // COMPONENTS


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller one of equals) and the squared distance.

    Both are given as coefficients, coarse ones first.
    """
    squares = lambda differences: np.einsum("ij,ij->i", differences, differences)
    partial = np.stack([squares(vectors[:, : STEPS[0]] - c[: STEPS[0]]) for c in centroids], axis=1)
    whole = squares(vectors - centroids[partial.argmin(axis=1)])  # no centroid farther than this one can win
    open_ = partial <= whole[:, None]
    for start, end in zip(STEPS, STEPS[1:]):
        for number, centroid in enumerate(centroids):
            rows = np.flatnonzero(open_[:, number])
            partial[rows, number] += squares(vectors[rows, start:end] - centroid[start:end])
            open_[rows, number] = partial[rows, number] <= whole[rows]
    partial[~open_] = np.iinfo(np.int64).max
    return partial.argmin(axis=1), partial.min(axis=1) // COMPONENTS


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coefficients = to_coefficients(matrix(batch.column(1), COMPONENTS).astype(np.int64)).astype("<i4")
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in coefficients], pa.binary())], names=["vec_id", "v"])


def _sums(table: DataFrame, centroids: np.ndarray) -> tuple[dict[int, int], dict[int, int], dict[int, list[int]]]:
    """Vectors, squared distances and coefficients, each summed by nearest centroid.

    A task hands on one row per centroid and coefficient, whatever the number of its vectors.
    """
    found = np.zeros((len(centroids), COMPONENTS + 2), np.int64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = found.copy()
        for batch in batches:
            vectors = matrix(batch.column(0), COMPONENTS).astype(np.int64)
            number, distance = nearest(vectors, centroids)
            for c in range(len(centroids)):
                own = number == c
                total[c] += [own.sum(), distance[own].sum(), *vectors[own].sum(axis=0)]
        cluster, position = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(position), pa.array(total.ravel())], names=["cluster", "position", "value"])

    parts = table.select("v").mapInArrow(add, "cluster long, position long, value long")
    summed = parts.groupBy("cluster", "position").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    values = {(row.cluster, row.position): int(row.value) for row in summed.collect()}
    numbers = range(len(centroids))
    of = lambda c, position: values.get((c, position), 0)
    return {c: of(c, 0) for c in numbers}, {c: of(c, 1) for c in numbers}, {c: [of(c, i + 2) for i in range(COMPONENTS)] for c in numbers}


def _first_centroids(table: DataFrame, clusters: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = table.orderBy(order, "v").limit(clusters).collect()
    return np.array([np.frombuffer(row.v, "<i4") for row in rows], np.int64).reshape(-1, COMPONENTS)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids, refined in ``rounds`` rounds.

    ``vectors`` needs vec_id and embedding; other columns are ignored.  Vectors take part if they
    have exactly 64 components, none null or non-finite; each component x counts as floor(scale * x).
    The first centroids are the vectors whose ids have the smallest hashes.  Returns per vector
    vec_id, cluster, distance (squared, to the final centroid), cluster_inertia and inertia (its sum over
    the cluster and over all) and centroid (the centroid's components).  Repeated rows and rows
    without an id are clustered like any other; a table without a vector to keep gives no row.
    Of fewer vectors than ``clusters`` each starts a centroid.
    """
    table = materialize(as_integers(vectors, scale, LIMIT, COMPONENTS).mapInArrow(_transform, "vec_id long, v binary"), "vector_coefficients")
    centroids = _first_centroids(table, clusters, seed)
    if not len(centroids):
        return table.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in _COLUMNS])
    for _ in range(rounds):
        count, _, total = _sums(table, centroids)
        for c in filter(count.get, count):
            mean = from_coefficients(np.array([total[c]], object)) // count[c]
            centroids[c] = to_coefficients(mean.astype(np.int64))[0]
    _, inertia, _ = _sums(table, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(matrix(batch.column(1), COMPONENTS).astype(np.int64), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    final = from_coefficients(centroids).tolist()
    about = table.sparkSession.createDataFrame([(c, inertia[c], sum(inertia.values()), final[c]) for c in inertia], "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return table.mapInArrow(assign, "vec_id long, cluster int, distance long").join(F.broadcast(about), "cluster").select("vec_id", *[name for name, _ in _COLUMNS])


_COLUMNS = (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid", "array<long>"))


def centroid_digest(centroid: str):
    """Hash of a centroid's components in decimal."""
    return F.sha2(F.array_join(F.col(centroid).cast("array<string>"), ","), 256)
