"""Mixing of sources to target weights by fitting a budget of words.

Each source gets a budget of words.  Whole passes over the source come first.
The rest is fitted from the number of documents of each exact length: an even
share of every length, then a bounded knapsack over the lengths for the words
that still miss.  Which documents of a length are taken follows from a seeded
hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.text import word_count
from depotline.plans.storage import materialize

#: Words left over by the even shares that the knapsack fits exactly.
KNAPSACK_WORDS = 20_000
#: Documents of one source and length are counted in two to this power slices of the hash range.
SLICE_BITS = 10
#: A plan of more rows than this is joined by shuffling instead of broadcasting; a row has some 50 bytes.
BROADCAST_ROWS = 500_000


def source_targets(sizes: dict[str | None, int], weights: Iterable[int], share: Fraction, most: int) -> dict[str | None, float]:
    """Words to take from each source.

    ``share`` of all words is split by weight; sources in code point order, null
    last, take the weights in turn.  No target exceeds ``most`` times its
    source; what is cut off is split among the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = list(weights)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_names, targets = Fraction(share) * sum(sizes.values()), list(names), {}
    while open_names:
        total = sum(weight[name] for name in open_names)
        full = [name for name in open_names if left * weight[name] > most * sizes[name] * total]
        if not full:
            return targets | {name: float(left * weight[name] / total) for name in open_names}
        targets |= {name: float(most * sizes[name]) for name in full}
        left -= sum(most * sizes[name] for name in full)
        open_names = [name for name in open_names if name not in targets]
    return targets


def knapsack(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take for the largest total up to ``budget``.

    Bit s of ``sums`` says that some choice among the lengths so far has s words.
    """
    items = []
    for at, (length, count) in enumerate(zip(lengths, counts)):
        part = 1
        count = min(count, budget // length)
        while count:
            part = min(part, count)
            items.append((at, part, part * length))
            count -= part
            part *= 2
    mask, sums, before = (1 << (budget + 1)) - 1, 1, []
    for _, _, words in items:
        before.append(sums)
        sums |= sums << words & mask
        if sums >> budget & 1:
            break
    at, taken = sums.bit_length() - 1, [0] * len(lengths)
    for (which, part, words), earlier in zip(reversed(items[: len(before)]), reversed(before)):
        if not earlier >> at & 1:
            taken[which] += part
            at -= words
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: float) -> tuple[int, np.ndarray]:
    """Whole passes over a source, and how many documents of each length come once more."""
    size = int(lengths @ counts)
    if not size:
        return 0, np.zeros(len(lengths), np.int64)
    passes, rest = divmod(round(budget), size)
    extra = counts * rest // size if size < 2**31 else np.array([int(n) * rest // size for n in counts], np.int64)
    left = rest - int(lengths @ extra)
    # One more of each length, longest first, until the knapsack can fit what is left.
    for at in np.argsort(-lengths, kind="stable").tolist():
        if left <= KNAPSACK_WORDS:
            break
        if 0 < lengths[at] <= left and extra[at] < counts[at]:
            extra[at] += 1
            left -= int(lengths[at])
    usable = np.flatnonzero((lengths > 0) & (lengths <= left) & (extra < counts))
    extra[usable] += np.array(knapsack(lengths[usable].tolist(), (counts - extra)[usable].tolist(), left), np.int64)
    return passes, extra


def _order(seed: int) -> Column:
    """The seeded place of a document among those of its source and length."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 1)


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _order(seed).alias("place"))


def plan_mix(sized: DataFrame, weights: Iterable[int], share: Fraction, most: int) -> DataFrame:
    """Per source and document length: how often to take the documents.

    ``passes`` holds for all of them; those whose place is up to ``last_place``
    come once more.  Has one row per source and length.
    """
    lengths = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "length_counts")
    sizes = {row.source: int(row.words) for row in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    targets = source_targets(sizes, weights, share, most)

    def fit(found: pd.DataFrame) -> pd.DataFrame:
        name = found["source"].iloc[0]
        name = None if pd.isna(name) else name
        found = found.sort_values("size")
        passes, extra = fit_budget(found["size"].to_numpy(), found["n"].to_numpy(), targets[name])
        return found.assign(passes=passes, extra=extra, source_size=sizes[name], target=targets[name])

    plan = lengths.groupBy("source").applyInPandas(fit, "source string, size long, n long, passes long, extra long, source_size long, target double")
    plan = materialize(plan, "mix_plan")
    # The place of the last document to take: first the slice that holds it, then its rank there.
    sliced = sized.withColumn("slice", F.shiftright("place", 63 - SLICE_BITS))
    counts = sliced.groupBy("source", "size", "slice").agg(F.count("*").alias("n"))
    counts = counts.withColumn("upto", F.sum("n").over(Window.partitionBy("source", "size").orderBy("slice")))
    part = plan.where("extra > 0").select("source", "size", "extra")
    edge = _join(counts, part, "source", "size").where("upto >= extra AND upto - n < extra")
    edge = edge.select("source", "size", "slice", (F.col("extra") - F.col("upto") + F.col("n")).alias("rank"))
    near = _join(sliced, edge, "source", "size", "slice")
    near = near.withColumn("at", F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("place")))
    last = near.where("at = rank").select("source", "size", F.col("place").alias("last_place"))
    return materialize(_join(plan, last, "source", "size", how="left").drop("n", "extra"), "mix_places")


def _join(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on keys that may be null; they appear once, under their names."""
    renamed = right.withColumnsRenamed({key: f"other_{key}" for key in keys})
    same = [left[key].eqNullSafe(renamed[f"other_{key}"]) for key in keys]
    return left.join(renamed, same, how).drop(*[f"other_{key}" for key in keys])


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows with the plan for their source and size, and how often each is taken."""
    small = plan.count() <= BROADCAST_ROWS
    planned = _join(rows, F.broadcast(plan) if small else plan, "source", "size")
    once_more = F.coalesce(F.col("place") <= F.col("last_place"), F.lit(False))
    return planned.withColumn("times", F.col("passes") + once_more.cast("long"))


def mix_report(docs: DataFrame, weights: Iterable[int] = (5, 2, 1), share: Fraction = Fraction(3, 2), most: int = 2, seed: int = 1) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` needs doc_id, text and source.  Returns doc_id, size (words),
    source_size, target (words to take from its source), times (how often the
    document comes) and taken (words, repeats counted), one row per input row.

    Null texts have size 0; a document without words comes as often as whole
    passes over its source.  Equal rows share their place, so a few more of
    them than planned may come.  Null is a source of its own.
    """
    sized = materialize(_sized(docs, seed), "sizes")
    planned = _with_plan(sized, plan_mix(sized, weights, share, most))
    return planned.select("doc_id", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken"))


def mix_documents(docs: DataFrame, weights: Iterable[int] = (5, 2, 1), share: Fraction = Fraction(3, 2), most: int = 2, seed: int = 1) -> DataFrame:
    """The mixed corpus with the columns of ``docs``; a document taken twice has two rows."""
    sized = materialize(_sized(docs, seed), "sizes")
    plan = plan_mix(sized, weights, share, most)
    rows = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"), _order(seed).alias("place"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))
    return _with_plan(rows, plan).select("row", copies.alias("copy")).select("row.*")

