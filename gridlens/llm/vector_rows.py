"""Embeddings as rows of whole numbers, on which sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

LIMIT = 1 << 26  # scaled components beyond it count as it, so that no sum of products overflows
EXACT = 1 << 53  # whole numbers up to here are exact as doubles


def finite_vector(embedding: str = "embedding") -> Column:
    """True for vectors that are there and hold neither nulls nor non-finite numbers."""
    values = F.col(embedding).cast("array<double>")
    return values.isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vectors: DataFrame, scale: int, multiple: int = 1, embedding: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` that have a finite vector, with it in ``values`` (array<int>) as
    floor(scale * component).

    Shorter vectors are filled up with zeros to the length of the longest one, and that to a
    multiple of ``multiple``.
    """
    kept = vectors.where(finite_vector(embedding))
    longest = kept.agg(F.max(F.size(embedding))).first()[0] or 1
    length = -(-longest // multiple) * multiple
    number = lambda x: F.greatest(F.least(F.floor(x * F.lit(float(scale))), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")
    return kept.withColumn("values", F.concat(
        F.transform(F.col(embedding).cast("array<double>"), number),
        F.array_repeat(F.lit(0), F.lit(length) - F.size(embedding)),
    ))


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """A column of lists of equal length as a matrix of ``rows`` rows."""
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, len(flat) // max(rows, 1))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers, exactly; by way of doubles where they suffice."""
    if not left.size or not right.size:
        return np.zeros((left.shape[0], right.shape[1]), np.int64)
    if int(np.abs(left).max()) * int(np.abs(right).max()) * left.shape[1] < EXACT:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left @ right
