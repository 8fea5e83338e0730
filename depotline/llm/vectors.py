"""Embedding vectors as exact integers, as the vector operators share them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_finite(embedding: str, components: int | None = None):
    """True where a vector holds only finite numbers (and has so many components)."""
    numbers = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.col(embedding).isNotNull() & numbers
    return F.coalesce(whole if components is None else whole & (F.size(embedding) == components), F.lit(False))


def as_integers(vectors: DataFrame, scale: int, limit: int, components: int | None = None) -> DataFrame:
    """``vec_id`` and ``v``: every component x as the integer floor(scale * x).

    ``v`` holds little-endian signed 32-bit integers.  Vectors that are null, hold a null or
    non-finite component, or haven't ``components`` of them are left out.  An integer of ``limit``
    or more can't be handled exactly later on and is an error.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * scale)
            if len(values) and np.abs(values).max() >= limit:
                raise ValueError(f"a vector has a component beyond {limit / scale:g}")
            data = pa.py_buffer(values.astype("<i4").tobytes())
            offsets = 4 * np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype("<i4")
            packed = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets.tobytes()), data])
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], names=["vec_id", "v"])

    narrow = vectors.where(is_finite("embedding", components))
    narrow = narrow.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return narrow.mapInArrow(convert, "vec_id long, v binary")


def matrix(column: pa.Array, components: int) -> np.ndarray:
    """The integers of a column ``v`` as one row per vector; shorter vectors end in zeros."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(part.ljust(4 * components, b"\0") for part in parts), "<i4").reshape(-1, components)
