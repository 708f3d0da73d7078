"""Embedding vectors as whole numbers, so that scores and distances are exact everywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 1 << 24       # squared distances of 64 such components still fit a bigint


def is_usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector is there, with finite components only (and ``size`` of them)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    right = F.size(vector) == size if size else F.size(vector) > 0
    return F.coalesce(vector.isNotNull() & right & finite, F.lit(False))


def whole_components(vector: Column) -> Column:
    """Every component ``x`` as ``floor(256 * x)``; above 2**24 the job stops, as distances would overflow."""
    def whole(x: Column) -> Column:
        value = F.floor(SCALE * x.cast("double"))
        return F.when(F.abs(value) <= LARGEST, value.cast("int")) \
            .otherwise(F.raise_error(F.lit("vector component too large: scale the vectors first")).cast("int"))
    return F.transform(vector, whole)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with one row per list."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    values = [p.flatten().to_numpy(zero_copy_only=False) for p in parts]
    flat = np.concatenate(values) if values else np.empty(0, np.int64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0), np.int64)
