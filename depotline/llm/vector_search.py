"""Exact search for the vectors with the highest inner product, by an impact-ordered index.

The index of a block of vectors holds one posting segment for every component and quantised
size of its value.  Segments are read from the largest impact down and add up approximate
scores of all vectors for a block of queries at once.  What a vector's unread and rounded-off
part can still change is bounded by its length, so the search knows at any time which vectors
may yet be among the best.  It stops reading once few of them are left and scores those exactly.

Queries and vectors meet in blocks of bounded size, which Spark spreads over the cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.vectors import as_integers, matrix
from depotline.plans.storage import materialize

#: Integers below this keep an inner product of up to 1,000 components within 64 bits.
LIMIT = 1 << 26
#: Queries and vectors that meet in one block.
QUERY_BLOCK = 1_024
VECTOR_BLOCK = 32_768
#: Of these, queries and vectors whose scores are added up together; they fit into a processor's cache.
QUERY_BATCH = 512
VECTOR_BATCH = 1_024
#: Steps into which the size of a component is quantised.
IMPACTS = 12
#: Share of all scores that may be left for exact scoring.
FEW = 1 / 15


class ImpactIndex:
    """Posting segments of some vectors, from the largest impact down.

    ``segments`` has one list per quantised impact; its entries are (component, impact with sign, rows).
    ``rest`` holds the length of each vector's part that isn't covered after each of these lists.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.int64)
        size = np.abs(self.vectors)
        width = math.ceil((int(size.max()) + 1) / IMPACTS)
        step = size // width
        impact = step * width + (width - 1) / 2
        levels = range(int(step.max()), -1, -1)
        self.segments = [[] for _ in levels]
        for component in range(vectors.shape[1]):
            place = 2 * (levels[0] - step[:, component]) + (vectors[:, component] < 0)
            rows = np.argsort(place, kind="stable")
            for part in np.split(rows, np.flatnonzero(np.diff(place[rows])) + 1):
                sign = -1 if vectors[part[0], component] < 0 else 1
                self.segments[place[part[0]] // 2].append((component, np.float32(sign * impact[part[0], component]), part))
        unread, read = size.astype(np.float64) ** 2, (size - impact) ** 2
        self.length = np.sqrt(unread.sum(axis=1))
        self.rest = [np.sqrt(np.where(step >= level, read, unread).sum(axis=1)) for level in levels]

    def search(self, queries: np.ndarray, reached: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs that may be among the ``best`` of a query, as numbers of queries, rows and exact scores.

        ``reached`` is a score that at least ``best`` vectors of each query have, or minus infinity.
        """
        scores = np.zeros((len(self.vectors), len(queries)), np.float32)
        weights = np.ascontiguousarray(queries.T, np.float32)
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        slack = 1e-5 * length * self.length.max() + 1e-3  # for sums in 32 bits
        for segments, rest in zip(self.segments, self.rest):
            for component, impact, rows in segments:
                scores[rows] += impact * weights[component]
            if 2 * rest.mean() > self.length.mean():
                continue
            if not np.isfinite(reached).all():
                reached = np.maximum(reached, self._reached(scores, queries, best))
            possible = scores + np.outer(rest, length).astype(np.float32) >= (reached - slack).astype(np.float32)
            if possible.mean() <= FEW:
                break
        rows, numbers = np.nonzero(possible)
        exact = np.concatenate([np.einsum("id,id->i", self.vectors[rows[i : i + 65_536]], queries[numbers[i : i + 65_536]]) for i in range(0, max(1, len(rows)), 65_536)])
        enough = exact >= reached[numbers]
        return numbers[enough], rows[enough], exact[enough]

    def _reached(self, scores: np.ndarray, queries: np.ndarray, best: int) -> np.ndarray:
        """Exact scores that ``best`` vectors have for certain, those of each query's leaders so far."""
        if len(scores) < best:
            return np.full(len(queries), -np.inf)
        leaders = np.argpartition(np.ascontiguousarray(scores.T), len(scores) - best, axis=1)[:, len(scores) - best :]
        return np.einsum("qbd,qd->qb", self.vectors[leaders], queries).min(axis=1).astype(np.float64)


def search_block(vector_ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``best`` vectors of each query but itself: ids of queries and vectors, and scores."""
    indexes = [(vector_ids[at : at + VECTOR_BATCH], ImpactIndex(vectors[at : at + VECTOR_BATCH])) for at in range(0, len(vectors), VECTOR_BATCH)]
    out = []
    for start in range(0, len(queries), QUERY_BATCH):
        some, names = queries[start : start + QUERY_BATCH].astype(np.int64), query_ids[start : start + QUERY_BATCH]
        number, found, score = top = (np.empty(0, np.int64),) * 3
        reached = np.full(len(some), -np.inf)
        for ids, index in indexes:
            numbers, rows, exact = index.search(some, reached, best + 1)  # a query may find itself
            if len(rows):
                number, found, score = (np.append(*both) for both in zip(top, (numbers, ids[rows], exact)))
                order = np.lexsort([found, -score, number])
                rank = np.arange(len(order)) - np.searchsorted(number[order], number[order])
                number, found, score = top = tuple(part[order[rank <= best]] for part in (number, found, score))
                last = rank[rank <= best] == best
                reached[number[last]] = score[last]
        other = found != names[number]
        number, found, score = number[other], found[other], score[other]
        first = np.arange(len(number)) - np.searchsorted(number, number) < best
        out.append((names[number[first]], found[first], score[first]))
    return tuple(map(np.concatenate, zip(*out)))


def _search_group(best: int):
    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        values = matrix(group.column("v"), max(map(len, group.column("v").to_pylist())) // 4)
        ids, asks = group.column("vec_id").to_numpy(), group.column("is_query").to_numpy()
        found = search_block(ids[~asks], values[~asks], ids[asks], values[asks], best) if asks.any() else ([], [], [])
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("query_id", "vec_id", "score"), found)})

    return search


def top_scores(vectors: DataFrame, queries: Column, best: int = 20, scale: int = 64) -> DataFrame:
    """The ``best`` vectors with the highest inner product for every vector that ``queries`` selects.

    ``vectors`` needs vec_id and embedding; other columns are ignored, and ``queries`` is a condition on vec_id.
    Each component x counts as floor(scale * x); a shorter vector has zeros at its end.  Returns query_id, rank (from 1),
    vec_id and score.  Of equal scores the smaller vec_id comes first; a vector doesn't find itself.
    Vectors that are null or hold a null or non-finite component, and rows without an id, take
    no part.  Rows with the same id count as one vector, the greatest of them.
    """
    whole = as_integers(vectors.where("vec_id IS NOT NULL"), scale, LIMIT)
    table = materialize(whole.groupBy("vec_id").agg(F.max("v").alias("v")), "search_vectors")
    asked = table.where(queries)
    blocks = lambda rows, size: max(1, math.ceil(rows.count() / size))
    vector_blocks, query_blocks = blocks(table, VECTOR_BLOCK), blocks(asked, QUERY_BLOCK)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    stored = table.select("vec_id", "v", F.lit(False).alias("is_query"), dealt(vector_blocks).alias("vectors"), every(query_blocks).alias("queries"))
    wanted = asked.select("vec_id", "v", F.lit(True).alias("is_query"), every(vector_blocks).alias("vectors"), dealt(query_blocks).alias("queries"))
    found = stored.union(wanted).groupBy("vectors", "queries").applyInArrow(_search_group(best), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")
