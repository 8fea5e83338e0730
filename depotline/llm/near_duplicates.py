"""Near-duplicate detection with dart-throwing MinHash.

Texts are sets of five-word shingles.  Each shingle throws hashed darts; the
earliest dart on each coordinate of the signature stays, so two texts agree on a
coordinate as often as their sets overlap.  Texts that agree on a whole band of
coordinates are compared exactly, and chains of similar texts form a class.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from depotline.llm.text import WordHashes, mix, utf8_values
from depotline.plans.storage import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 miss each other in all bands once in 14,000 cases.
BANDS, BAND_ROWS = 24, 5
#: Texts compared with each other in one task; larger buckets are split into blocks, and all pairs of blocks compared.
BLOCK = 1_000
#: Cells of the table of texts and shingles that a task holds at a time.
CELLS = 4_000_000
#: A list of more texts or documents than this is joined by shuffling instead of broadcasting; an entry has 8 bytes.
BROADCAST_ROWS = 2_000_000

#: Texts whose signatures are computed together.
SETS_AT_ONCE = 50

_STEP, _SPLIT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)


def dart_minhash(sets: list[np.ndarray], size: int, weights: list[np.ndarray] | None = None) -> np.ndarray:
    """Signatures of weighted sets, one row each.

    Two signatures agree on a coordinate as often as the weighted Jaccard
    similarity says.  Each unit of weight of an element is a region on which
    darts land at random but fixed places, one after another; a last, partly
    covered region keeps only the darts that land on the covered part.  About
    ``size * (log(size) + 3)`` darts are thrown at a set, which rarely leaves a
    coordinate empty; otherwise twice as many are thrown.  Weights default to 1.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keys, cover = np.concatenate(sets), np.ones(len(owner))
    total = np.bincount(owner, minlength=len(sets)).astype(float)
    if weights is not None:
        heights = np.concatenate(weights)
        total = np.bincount(owner, heights, len(sets))
        regions = np.ceil(heights).astype(np.int64)
        layer = np.arange(regions.sum()) - np.repeat(np.cumsum(regions) - regions, regions)
        keys, owner = np.repeat(keys, regions) + layer.astype(np.uint64) * _SPLIT, np.repeat(owner, regions)
        cover = np.minimum(np.repeat(heights, regions) - layer, 1.0)
    keys = mix(keys)
    last_rank = size * (np.log(size) + 3) / total
    signatures = np.zeros((len(sets), size), np.uint64)
    while len(owner):
        empty = _throw(keys, cover, owner, last_rank, signatures)
        again = empty[owner]
        keys, cover, owner, last_rank = keys[again], cover[again], owner[again], last_rank * 2
    return signatures


def _throw(keys: np.ndarray, cover: np.ndarray, owner: np.ndarray, last_rank: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Write the earliest dart of each coordinate into the signatures; tells which sets have empty coordinates."""
    size = signatures.shape[1]
    earliest = np.full(signatures.size, np.inf)
    thrown, at_once, before, landed_darts = 0, 3, np.zeros(len(keys)), []
    sets = np.unique(owner)
    while len(keys):
        dart = mix(keys[:, None] + np.arange(thrown + 1, thrown + at_once + 1, dtype=np.uint64) * _STEP)
        # Gaps between the ranks of darts on one region follow the exponential distribution.
        rank = before[:, None] - np.log(((dart >> np.uint64(11)) + np.uint64(1)) * 2.0**-53).cumsum(axis=1)
        landed = rank <= last_rank[owner][:, None]
        row, _ = np.nonzero(landed)
        ranks, darts = rank[landed], mix(dart[landed] + _SPLIT)
        slots = owner[row] * size + ((darts >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        if cover.min() < 1:
            hit = (mix(darts) >> np.uint64(11)) * 2.0**-53 < cover[row]
            ranks, darts, slots = ranks[hit], darts[hit], slots[hit]
        np.minimum.at(earliest, slots, ranks)
        landed_darts.append((slots, ranks, darts))
        more = landed[:, -1]
        keys, cover, owner, before = keys[more], cover[more], owner[more], rank[more, -1]
        thrown, at_once = thrown + at_once, min(2 * at_once, 256)
    for slots, ranks, darts in landed_darts:
        first = ranks == earliest[slots]
        signatures.ravel()[slots[first]] = darts[first]
    empty = np.zeros(len(signatures), bool)
    empty[sets] = np.isinf(earliest).reshape(signatures.shape)[sets].any(axis=1)
    return empty


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct five-word shingles of a text, given the hashes of its words.

    A shorter text is one shingle, also if it has no words.
    """
    width = min(SHINGLE_WORDS, len(words))
    rolled = np.full(max(len(words) - width + 1, 1), width, np.uint64)
    for at in range(width):
        rolled = rolled * _STEP + words[at : at + len(rolled)]
    return np.unique(mix(rolled))


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One number for each band of each signature."""
    rows = signatures.reshape(-1, BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for at in range(BAND_ROWS):
        keys = mix(keys + rows[:, :, at])
    return keys


_SKETCH = StructType([StructField("node", LongType()), StructField("bands", ArrayType(LongType())), StructField("shingles", BinaryType())])
_HASHES = WordHashes()


@F.arrow_udf(_SKETCH)
def _sketch(texts: pa.Array) -> pa.Array:
    """Identity of the shingle set, band keys and shingles as sorted 32-bit numbers."""
    found = [shingles(_HASHES.of(text.split())) for text in utf8_values(texts)]
    nodes = np.array([xxhash.xxh3_64_intdigest(each.tobytes()) for each in found], np.uint64)
    bands = [np.zeros(0, np.uint64)]
    for at in range(0, len(found), SETS_AT_ONCE):
        bands.append(band_keys(dart_minhash(found[at : at + SETS_AT_ONCE], BANDS * BAND_ROWS)).ravel())
    sets = [np.unique((each >> np.uint64(32)).astype("<u4")).tobytes() for each in found]
    offsets = pa.array(np.arange(len(found) + 1) * BANDS, pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(nodes.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(bands).view(np.int64))), pa.array(sets, pa.binary())],
        names=["node", "bands", "shingles"],
    )


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each pair of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((len(sets), len(sets)), np.float32), max(1, CELLS // len(sets))
    for first in range(0, len(values), width):
        a, b = np.searchsorted(column, (first, first + width))
        table = np.zeros((len(sets), min(width, len(values) - first)), np.float32)
        table[owner[a:b], column[a:b] - first] = 1
        common += table @ table.T
    return common


def _link(block: pd.DataFrame) -> pd.DataFrame:
    """Join the similar texts of a block: each text with the smallest one it is linked to, directly or by others."""
    sets = [np.frombuffer(value, "<u4") for value in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets)
    similar = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3
    nodes = block["node"].to_numpy()
    least = nodes.copy()
    while True:
        after = np.array([least[row].min() for row in similar])
        if (after == least).all():
            break
        least = after
    return pd.DataFrame({"a": nodes, "b": least})[nodes != least]


def components(links: DataFrame) -> DataFrame:
    """The smallest node of its connected component for every node that has a link.

    ``links`` has the columns a and b.  Alternates between linking the larger
    and the smaller neighbours of each node to its smallest neighbour until
    only links to the smallest node of each component are left.
    """
    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, state = materialize(ordered(links), "links"), None
    while True:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = ordered(around.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = materialize(ordered(smaller), "links")
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def similar_sets(sketches: DataFrame) -> DataFrame:
    """Links (a, b) that join all shingle sets of at least the given similarity."""
    members = sketches.select("node", "bands").dropDuplicates(["node"]).select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who")).where("n > 1")
    # Several bands often bring the same texts together; they are compared once.
    buckets = materialize(buckets.groupBy("who", "n").agg(F.min("bucket").alias("bucket")), "buckets")
    gathered = materialize(members.join(_broadcast_if_small(buckets), "bucket").select("bucket", "n", "node"), "bucket_members")
    wanted = _broadcast_if_small(materialize(gathered.select("node").distinct(), "compared_texts"))
    sets = sketches.select("node", "shingles").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node", F.lit(1)), blocks)
    gathered = gathered.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))})
    pairs = gathered.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node")
    return pairs.join(sets, "node").groupBy("bucket", "i", "j").applyInPandas(_link, "a long, b long")


def _classes(rows: DataFrame, *keys: str) -> DataFrame:
    """The columns ``keys`` of each row, and as root the same number for all rows of a class."""
    sketched = rows.select(*keys, _sketch.asNondeterministic()("text").alias("s")).select(*keys, "s.*")
    sketches = materialize(sketched, "sketches")
    roots = components(similar_sets(sketches))
    found = sketches.select(*keys, "node").join(roots, "node", "left").select(*keys, F.coalesce("root", "node").alias("root"))
    return materialize(found, "classes")


def mark_near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns doc_id,
    class_id (smallest doc_id of the class), class_size and kept, one row per
    input row.  Texts are linked if they share at least 80 % of their five-word
    shingles; a class holds all texts connected by links.

    Words compare exactly.  A text of fewer than five words is one shingle; null
    and empty texts are equal.  One row of each class is kept, also if its
    doc_id stands in several rows or is null in all of them.
    """
    rows = _classes(docs, "doc_id")
    classes = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    first = F.row_number().over(Window.partitionBy("root", "doc_id").orderBy("doc_id")) == 1
    joined = rows.join(classes, "root").withColumn("first", first)
    return joined.select("doc_id", "class_id", "class_size", (F.col("doc_id").eqNullSafe(F.col("class_id")) & F.col("first")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class of near-duplicates, with the columns of ``docs``.

    The row with the smallest doc_id stays.  Rows are told apart by a number of
    their own, so a doc_id may stand in several rows or be null.
    """
    row = "row_number"
    while row in docs.columns:
        row += "_"
    # Written first: the numbers must be the same each time that they are read.
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    rows = _classes(numbered.select(F.col(row).alias("row"), "doc_id", "text"), "row", "doc_id")
    # Nulls come last.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = rows.groupBy("root").agg(F.min_by("row", order).alias("row"))
    dropped = materialize(rows.select("row").join(kept, "row", "left_anti").select(F.col("row").alias(row)), "near_duplicates")
    return numbered.join(_broadcast_if_small(dropped), row, "left_anti").drop(row).select(docs.columns)
