"""Vectors of an Arrow column as a numpy matrix, and which of them can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector, in double precision; all vectors must have the same length."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 1)


def finite(column: str) -> Column:
    """Whether a vector has components and all of them are numbers; never null."""
    return F.coalesce((F.size(column) > 0) & F.forall(column, lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def common_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have, the smaller one on a tie; 0 for an empty table."""
    found = vectors.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found["n"] if found else 0
