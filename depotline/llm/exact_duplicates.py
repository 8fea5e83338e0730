"""Exact deduplication by an exchange of compressed fingerprints.

1. Every partition sorts the fingerprints of its texts and sends them, as
   Golomb-coded gaps, to the owners of the fingerprint ranges.
2. An owner finds the fingerprints that arrive more than once and answers with
   a bitmap over its range.  All bitmaps together have a fixed size.
3. Only texts whose bit is set are shuffled; equal texts are found by comparing
   their bytes.  A bit set by chance costs a comparison, never a wrong result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Fingerprints have this many bits; the first ones name the owner.
PRINT_BITS = 48
OWNER_BITS = 8
#: The bitmaps of all owners have two to this power bits, 8 MB.
BITMAP_BITS = 26
#: Fingerprints that a sender sorts and codes at a time.
PRINTS_PER_MESSAGE = 1_000_000


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted non-negative integers by their gaps.

    The divisor is the power of two next to the mean gap.  Returns its exponent,
    the quotients in unary and the remainders in binary, one bit string each.
    """
    gaps = np.diff(values, prepend=0)
    shift = int(max(1, values[-1] // len(values))).bit_length() - 1
    ends = np.cumsum((gaps >> shift) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    rest = gaps[:, None] >> np.arange(shift, dtype=np.int64) & 1
    return shift, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def golomb_decode(count: int, shift: int, unary: bytes, binary: bytes) -> np.ndarray:
    """The integers coded by ``golomb_encode``."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1) << shift
    if shift:
        rest = np.unpackbits(np.frombuffer(binary, np.uint8), count=count * shift).reshape(count, shift)
        gaps += rest.astype(np.int64) @ (np.int64(1) << np.arange(shift, dtype=np.int64))
    return np.cumsum(gaps)


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages of one partition to the owners: sorted fingerprints in Golomb code."""

    def messages(prints: np.ndarray) -> pa.RecordBatch:
        prints = np.sort(prints)
        # Two copies show that a text repeats; further ones needn't travel.
        third = np.zeros(len(prints), bool)
        third[2:] = prints[2:] == prints[:-2]
        prints = prints[~third]
        within = PRINT_BITS - OWNER_BITS
        owners, starts = np.unique(prints >> within, return_index=True)
        rows = []
        for owner, part in zip(owners.tolist(), np.split(prints, starts[1:])):
            rows.append((owner, len(part), *golomb_encode(part & ((1 << within) - 1))))
        return pa.RecordBatch.from_pylist(
            [dict(zip(("owner", "n", "shift", "quotients", "remainders"), row)) for row in rows],
            schema=pa.schema([("owner", pa.int32()), ("n", pa.int32()), ("shift", pa.int32()), ("quotients", pa.binary()), ("remainders", pa.binary())]),
        )

    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch.column(0).to_numpy(zero_copy_only=False))
        count += batch.num_rows
        if count >= PRINTS_PER_MESSAGE:
            yield messages(np.concatenate(waiting))
            waiting, count = [], 0
    if count:
        yield messages(np.concatenate(waiting))


def _answer(key: tuple, received: pd.DataFrame) -> pd.DataFrame:
    """The owner's bitmap of fingerprints that it received more than once."""
    prints = np.sort(np.concatenate([golomb_decode(*row) for row in received[["n", "shift", "quotients", "remainders"]].itertuples(index=False)]))
    repeated = prints[1:][prints[1:] == prints[:-1]]
    bits = np.zeros(1 << (BITMAP_BITS - OWNER_BITS), np.uint8)
    bits[repeated >> (PRINT_BITS - BITMAP_BITS)] = 1
    return pd.DataFrame({"owner": [key[0]], "bitmap": [np.packbits(bits).tobytes() if len(repeated) else b""]})


def _fingerprint(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - PRINT_BITS)


def may_repeat(docs: DataFrame, text: Column) -> Column:
    """A condition that holds for every row of ``docs`` whose text occurs more than once.

    Running it takes one pass over the texts.  It holds for few other rows as
    long as far fewer than two to the power ``BITMAP_BITS`` texts repeat.
    """
    sent = docs.select(_fingerprint(text).alias("print")).mapInArrow(_send, "owner int, n int, shift int, quotients binary, remainders binary")
    answers = sent.groupBy("owner").applyInPandas(_answer, "owner int, bitmap binary")
    size = 1 << (BITMAP_BITS - OWNER_BITS - 3)
    whole = bytearray(size << OWNER_BITS)
    for owner, bitmap in answers.where(F.length("bitmap") > 0).toLocalIterator():
        whole[owner * size : (owner + 1) * size] = bitmap
    shared = docs.sparkSession.sparkContext.broadcast(bytes(whole))

    @F.arrow_udf("boolean")
    def bit_is_set(prints: pa.Array) -> pa.Array:
        slots = prints.to_numpy(zero_copy_only=False) >> (PRINT_BITS - BITMAP_BITS)
        bitmap = np.frombuffer(shared.value, np.uint8)
        return pa.array((bitmap[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool))

    return bit_is_set(_fingerprint(text))


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Say for every document which document of its group of equal texts stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, keep_id (the largest doc_id with this text), group_size, kept and
    text_sha256 (of the text in UTF-8), one row per input row.

    Texts are compared unchanged; a null text equals the empty text.  If the
    same doc_id and text stand in several rows, one of them is kept.  A null
    doc_id stays only if its whole group has null ids.
    """
    narrow = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    suspects = narrow.where(may_repeat(narrow, F.col("text")))
    groups = (
        suspects.groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = narrow.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    same = Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id")
    alone = F.col("group_size").isNull()
    return (
        rows.join(groups, "text_sha256", "left")
        .withColumn("first", F.row_number().over(same) == 1)
        .select(
            "doc_id",
            F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (alone | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.col("first"))).alias("kept"),
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without further copies: of equal texts the row with the largest doc_id stays.

    Returns the columns of ``docs``.  Texts that don't repeat aren't shuffled.
    Ties of doc_id are broken by the other columns.
    """
    text = F.coalesce("text", F.lit(""))
    flagged = docs.select(F.struct("*").alias("row"), may_repeat(docs, text).alias("suspect"), text.alias("content"))
    others = [F.col("row")[name].alias(name) for name in docs.columns if name not in ("doc_id", "text")]
    row = F.struct(F.col("row.doc_id"), F.col("row.text").isNull().alias("no_text"), F.struct(*others, F.lit(0).alias("_")).alias("others"))
    best = F.max_by(row, F.struct(row["doc_id"], row["no_text"], F.to_json(row["others"])))  # as text, since maps have no order
    stay = flagged.where("suspect").groupBy("content").agg(best.alias("best"))
    back = {
        "doc_id": F.col("best.doc_id"),
        "text": F.when(~F.col("best.no_text"), F.col("content")),
    }
    kept = stay.select(*[back.get(name, F.col("best.others")[name]).alias(name) for name in docs.columns])
    return flagged.where("NOT suspect").select("row.*").unionByName(kept)
