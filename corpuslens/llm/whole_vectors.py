"""Embeddings as vectors of whole numbers, packed for NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest component kept, so that inner products of up to 2,000 dimensions fit 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, *columns: str, scale: int = 256) -> DataFrame:
    """``columns`` and ``vector``: each component times ``scale``, rounded down, as packed 64-bit integers.

    ``vectors`` has ``embedding``, an array of numbers. Rows whose embedding is
    null or holds null or non-finite components are left out. Where lengths differ,
    missing components at the end count as zero. Components are held within
    ``LARGEST`` either way.
    """
    values = F.col("embedding").cast("array<double>")
    infinite = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    usable = vectors.select(*columns, values.alias("embedding")).where(~F.exists("embedding", infinite))
    length = usable.agg(F.max(F.size("embedding"))).first()[0] or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows["embedding"]
            sizes = np.asarray(lists.value_lengths())
            padded = np.zeros((len(sizes), length))
            padded[np.arange(length) < sizes[:, None]] = np.asarray(lists.flatten())
            whole = np.clip(np.floor(padded * scale), -LARGEST, LARGEST).astype("<i8")
            packed = pa.array([v.tobytes() for v in whole], pa.binary())
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in columns), packed], [*columns, "vector"])

    kept = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in columns)
    return usable.mapInArrow(pack, f"{kept}, vector binary")


def unpacked(vectors: list[bytes]) -> np.ndarray:
    """One row for each packed vector."""
    return np.frombuffer(b"".join(vectors), "<i8").reshape(len(vectors), -1)
