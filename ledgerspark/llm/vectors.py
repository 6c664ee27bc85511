"""Embedding vectors as whole numbers, so that sums and products are exact and the same on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import map_batches

#: A component ``x`` becomes ``floor(SCALE * x)``.
SCALE = 256
#: Squared distances of vectors with scaled components below this fit a 64-bit integer.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` with scaled whole numbers in the array column ``vector``, other columns unchanged.

    Rows whose vector is null, has not exactly ``size`` components, or holds a null, NaN or infinite one are
    left out. A component too large for exact results (half a million) stops the job.
    """
    others = [c for c in vectors.columns if c != "vector"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = np.flatnonzero(batch["vector"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == size)
            parts = batch["vector"].take(pa.array(full)).flatten().to_numpy(zero_copy_only=False)
            parts = parts.astype(np.float64).reshape(-1, size)
            finite = np.isfinite(parts).all(axis=1)
            scaled = np.floor(parts[finite] * SCALE)
            if (np.abs(scaled) > LARGEST).any():
                raise ValueError(f"a vector component is beyond {LARGEST // SCALE}")
            rows = batch.select(others).take(pa.array(full[finite]))
            cuts = np.arange(len(scaled) + 1, dtype=np.int32) * size
            yield rows.append_column("vector", pa.ListArray.from_arrays(pa.array(cuts), pa.array(scaled.astype(np.int32).ravel())))

    schema = vectors.select(*others, F.col("vector").cast("array<int>")).schema
    return map_batches(vectors.select(*others, "vector"), convert, schema)


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of ``whole_vectors`` as a table of 64-bit integers, one row for each vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, size)
