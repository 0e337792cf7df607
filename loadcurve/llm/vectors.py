"""Vectors held as arrays in DataFrames, and as matrices inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` is complete: no null, no entry that is null or not finite.

    Vectors of different lengths can't be compared, so only those of the
    commonest length are kept (of the longest one in a tie).
    """
    def finite(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) != F.lit(float("inf")))

    complete = rows.where(F.col(vector).isNotNull()).where(F.forall(F.col(vector), lambda x: finite(x.cast("double"))))
    usual = complete.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return complete.where(F.size(vector) == (usual["length"] if usual else -1))


def scaled(vector: str, factor: int, offset: int = 0) -> Column:
    """Whole numbers ``floor(factor * entry) + offset`` of every entry."""
    return F.transform(vector, lambda x: (F.floor(x.cast("double") * factor) + offset).cast("long"))


def matrix(arrays: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row for each array; all have the same length."""
    whole = arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1) if len(whole) else np.empty((0, 0))
