"""What the vector operators share: which vectors count, and their unit vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or zero, and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """vec_id, the given columns, embedding as doubles and its length dim, for rows that count."""
    return (vectors.where(F.col("vec_id").isNotNull() & usable("embedding"))
            .select(F.col("vec_id").cast("long").alias("vec_id"), *columns,
                    F.col("embedding").cast("array<double>").alias("embedding"),
                    F.size("embedding").alias("dim")))


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Matrix of the vectors of a non-empty column, each of length 1."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    # Scaling first keeps the squares of very large and very small numbers in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
