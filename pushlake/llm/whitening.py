"""Whitening embeddings with an exact covariance matrix.

Components are turned into integers, whose bits are stored by place: one bit
plane per dimension and place, 64 rows to a word. The cross-product of two
dimensions is then a weighted sum of the bits that pairs of their planes share,
so it is exact for any number of rows, in any order. Only the finished
covariance becomes floating-point, for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlake.llm.vectors import scaled_vectors, to_lists, to_matrix

BLOCK_ROWS = 8192
WHITENED = (
    "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def shared_bits(values: np.ndarray) -> np.ndarray:
    """The cross-products of the columns of a matrix of integers from 0 on, as exact integers."""
    rows, dims = values.shape
    places = max(1, int(values.max()).bit_length())
    packed = np.stack([np.packbits((values >> place) & 1, axis=0) for place in range(places)])
    packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8), (0, 0)))
    planes = np.ascontiguousarray(packed.transpose(2, 0, 1)).view(np.uint64).reshape(dims * places, -1)
    # Small enough sums stay machine integers; others become Python's.
    kind = np.int64 if 2 * places + rows.bit_length() < 62 else object
    weights = np.array([1 << place for place in range(places)], dtype=kind)
    products = np.zeros((dims, dims), dtype=object)
    for i in range(dims):
        later = planes[i * places :]
        shared = [np.bitwise_count(later & plane).sum(axis=1, dtype=np.int64) for plane in later[:places]]
        sums = (np.stack(shared).astype(kind).T @ weights).reshape(dims - i, places) @ weights
        products[i, i:] = products[i:, i] = sums.astype(object)
    return products


def scatter(values: np.ndarray) -> np.ndarray:
    """The exact cross-products of the columns of an integer matrix, whatever their signs."""
    shifted = values - values.min(axis=0)
    low, sums = values.min(axis=0).astype(object), shifted.sum(axis=0).astype(object)
    return shared_bits(shifted) + np.outer(low, sums) + np.outer(sums, low) + len(values) * np.outer(low, low)


def _with_ones(values: np.ndarray) -> np.ndarray:
    """With a first column of ones, cross-products hold the number of rows and all sums too."""
    return np.hstack([np.ones((len(values), 1), dtype=values.dtype), values])


def _add_up(rows: DataFrame, multiply: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all rows of a symmetric matrix, `size` wide, that `multiply` makes of a block of `x`.

    Every task adds up its own rows first, so that the driver only gets one matrix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = to_matrix(batch.column("x"))
            for start in range(0, len(values), BLOCK_ROWS):
                total = total + multiply(values[start : start + BLOCK_ROWS])
        if not isinstance(total, int):
            i, j = np.triu_indices(size)
            sums = total[i, j].tolist()
            column = pa.array([Decimal(s) for s in sums], pa.decimal128(38, 0)) if kind != "double" else pa.array(sums)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), column], ["i", "j", "s"])

    parts = rows.select("x").mapInArrow(run, f"i int, j int, s {kind}")
    out = np.zeros((size, size), dtype=float if kind == "double" else object)
    for i, j, s in parts.groupBy("i", "j").agg(F.sum("s")).collect():
        out[i, j] = out[j, i] = s if kind == "double" else int(s)
    return out


@dataclass
class Whitening:
    """`directions` has a column per component, scaled to a variance of one."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def whiten(self, values: np.ndarray) -> np.ndarray:
        """The components of every row; not a number where a component has no variance."""
        middle = self.sums // self.n
        rest = np.array([float(s) for s in self.sums - middle * self.n]) / self.n
        return ((values - middle.astype(np.int64)).astype(float) - rest) @ self.directions

    def deviations(self, values: np.ndarray) -> list[int]:
        """The exact sum of (n * x - sum)^2 over the dimensions of every row."""
        middle = self.sums // self.n
        offset, rest = values - middle.astype(np.int64), self.sums - middle * self.n
        limit = int(np.abs(offset).max(initial=0)) * max(int(np.abs(offset).max(initial=0)), self.n) * max(1, len(rest))
        kind = np.int64 if limit < 2**62 else object
        offset, rest = offset.astype(kind), rest.astype(kind)
        squares, mixed = (offset * offset).sum(axis=1).astype(object), (offset @ rest).astype(object)
        return (self.n**2 * squares - 2 * self.n * mixed + sum(int(r) ** 2 for r in rest)).tolist()


def solve(products: np.ndarray, components: int) -> Whitening:
    """The leading components of exact cross-products whose first row and column belong to a column of ones."""
    n, sums = int(products[0, 0]), products[0, 1:]
    covariance = ((n * products[1:, 1:] - np.outer(sums, sums)) / n**2).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    # What is left of a direction without variance is rounding.
    varies = values > len(sums) * np.finfo(float).eps * values.max(initial=0)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), np.nan)
    return Whitening(n, sums, vectors * scale, np.where(varies, values, 0) / (trace or 1))


def _identity_error(rows: DataFrame, model: Whitening) -> float | None:
    """The largest entry by which the whitened rows' covariance differs from the identity."""
    varies = ~np.isnan(model.directions).any(axis=0)
    if not varies.any():
        return None

    def multiply(values: np.ndarray) -> np.ndarray:
        whitened = _with_ones(model.whiten(values)[:, varies])
        return whitened.T @ whitened

    size = int(varies.sum())
    sums = _add_up(rows, multiply, size + 1, "double")
    mean = sums[0, 1:] / model.n
    return float(np.abs(sums[1:, 1:] / model.n - np.outer(mean, mean) - np.eye(size)).max())


def whiten(
    vectors: DataFrame, id_column: str, vector_column: str, components: int = 8, scale: float = 1024.0, offset: int = 0
) -> DataFrame:
    """Every usable vector's leading `components`, scaled to variance one and uncorrelated.

    A component x of a vector counts as floor(`scale` * x) + `offset`. Returns a
    row per vector and component: the id, `component` (from 1, by falling
    variance), `n` (usable vectors), `deviation` (exact, null beyond 38 digits),
    `whitened`, `explained` (the component's share of all variance) and
    `identity_error` (measured on the whitened rows).

    Rows with a null vector or a component that is null, infinite or not a
    number are left out; null and repeated ids are kept. Shorter vectors end in
    zeros. A component without variance has a null `whitened` and does not
    count in `identity_error`, which is null if there is no other. There are
    never more components than dimensions; an empty table gives an empty one.
    """
    rows, width = scaled_vectors(vectors.withColumn("__id", F.col(id_column)), vector_column, scale, offset, ["__id"])
    kind = rows.schema["__id"].dataType.simpleString()
    if not width:
        return vectors.sparkSession.createDataFrame([], f"`{id_column}` {kind}, {WHITENED}")
    products = _add_up(rows, lambda values: scatter(_with_ones(values)), width + 1, "decimal(38,0)")
    model = solve(products, components)
    error = _identity_error(rows, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch.column("x"))
            exact = [Decimal(d) if d < 10**38 else None for d in model.deviations(values)]
            columns = [batch.column("__id"), pa.array(exact, pa.decimal128(38, 0)), to_lists(model.whiten(values))]
            yield pa.RecordBatch.from_arrays(columns, ["__id", "deviation", "w"])

    found = rows.mapInArrow(run, f"__id {kind}, deviation decimal(38,0), w array<double>")
    shares = F.array(*[F.lit(float(share)) for share in model.explained])
    return found.select("__id", "deviation", F.posexplode("w").alias("at", "value")).select(
        F.col("__id").alias(id_column),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.nanvl("value", F.lit(None).cast("double")).alias("whitened"),
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
