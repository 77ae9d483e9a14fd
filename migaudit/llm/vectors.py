"""Reading columns of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def lengths(vectors: DataFrame, column: str = "embedding") -> dict[int, int]:
    """How many vectors there are of every length; a table of embeddings has one length or a few."""
    return {r[0]: r[1] for r in vectors.groupBy(F.size(column)).count().collect() if r[0] > 0}


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Every row divided by its length, also where squares leave the range of numbers."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
