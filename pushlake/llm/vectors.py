"""Choosing the usable rows of an embedding table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector has no component that is null, infinite or not a number."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & whole


def scaled_vectors(
    vectors: DataFrame,
    vector_column: str,
    scale: float,
    offset: int = 0,
    keep: Sequence[str] = (),
    limit: int = 2**52,
) -> tuple[DataFrame, int]:
    """The `keep` columns and `x`, floor(`scale` * component) + `offset`, of usable rows, and the width.

    All `x` have the width of the longest vector; shorter ones end in the value
    of zero. Without usable rows the width is 0.
    """
    chosen = vectors.select(*keep, F.col(vector_column).cast("array<double>").alias("__v")).where(is_finite(F.col("__v")))
    size, largest = chosen.agg(
        F.max(F.size("__v")), F.max(F.greatest(F.abs(F.array_max("__v")), F.abs(F.array_min("__v"))))
    ).first()
    if (largest or 0) * scale + abs(offset) >= limit:
        raise ValueError(f"a component of {largest} is too large to be scaled by {scale}")
    width = size or 0
    padded = F.concat("__v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("__v")))
    return chosen.select(*keep, F.transform(padded, lambda x: F.floor(x * scale) + offset).alias("x")), width


def to_matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows are equally long, as a matrix with a row each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def to_lists(matrix: np.ndarray) -> pa.Array:
    """The opposite of `to_matrix`."""
    rows, width = matrix.shape
    offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * width, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(matrix).ravel()))
