"""Compressing vectors to codes: every part of a vector becomes its nearest codebook entry.

The codebooks are learned by repeated assignment and averaging. Most parts stay
with their entry from one round to the next, which bounds on distances prove
without measuring: each part keeps its closest entries in order, a lower bound
for each, and one more for all others. Entries move little, so the bounds stay
useful after they are loosened by how far. Where they leave a doubt, integer
distances decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlake.llm.vectors import scaled_vectors, to_lists, to_matrix
from pushlake.session import work_dir

# Bounds are rounded; a lead smaller than this share of a distance counts as a doubt.
ROUNDING = 1e-9
# Squared distances of larger numbers may not fit 64 bits.
LARGEST = 2**28
STATE = "code array<bigint>, upper array<double>, near array<bigint>, lower array<double>"


@dataclass
class Bounds:
    """What is known of one part of every row.

    `code` is the assigned entry and `upper` an upper bound of its distance.
    `near` lists the next closest entries; `lower` has a lower bound for each,
    rising, and a last one for all entries not listed.
    """

    code: np.ndarray
    upper: np.ndarray
    near: np.ndarray
    lower: np.ndarray


def squared_distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row to its own row of `entries`, or to all of one list."""
    difference = values[:, None, :] - entries
    return np.einsum("nkd,nkd->nk", difference, difference)


def measure(values: np.ndarray, entries: np.ndarray, listed: int) -> Bounds:
    """Bounds from the distances to all entries; ties go to the lower index."""
    squared = squared_distances(values, entries)
    order = np.argsort(squared, axis=1, kind="stable")
    distance = np.sqrt(np.take_along_axis(squared, order, axis=1).astype(float))
    lower = np.full((len(values), listed + 1), np.inf)
    known = distance[:, 1 : listed + 2]
    lower[:, : known.shape[1]] = known
    near = np.zeros((len(values), listed), dtype=np.int64)
    near[:, : known.shape[1]] = order[:, 1 : listed + 1]
    return Bounds(order[:, 0], distance[:, 0], near, lower)


def reassign(values: np.ndarray, entries: np.ndarray, moved: np.ndarray, old: Bounds, listed: int) -> tuple[Bounds, int]:
    """The bounds after every entry moved by `moved`, keeping `listed` entries, and how many of these were needed."""
    near = old.near[:, :listed].copy()
    lower = old.lower - np.hstack([moved[old.near], np.full((len(values), 1), moved.max())])
    # Each bound also holds for what comes after it, so the list is in order again.
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1][:, : listed + 1].copy()
    code, upper = old.code.copy(), old.upper + moved[old.code]
    doubt = np.flatnonzero(upper * (1 + ROUNDING) >= lower[:, 0])
    if not len(doubt):
        return Bounds(code, upper, near, lower), 0
    upper[doubt] = np.sqrt(squared_distances(values[doubt], entries[code[doubt], None])[:, 0].astype(float))
    needed = (upper[doubt, None] * (1 + ROUNDING) >= lower[doubt]).sum(axis=1)
    for count in range(1, listed + 1):
        rows = doubt[needed == count]
        if len(rows):
            # The assigned entry and the first ones of the list, in order of distance, then index.
            tried = np.hstack([code[rows, None], near[rows, :count]])
            squared = squared_distances(values[rows], entries[tried])
            order = np.lexsort((tried, squared), axis=1)
            tried, squared = np.take_along_axis(tried, order, axis=1), np.take_along_axis(squared, order, axis=1)
            distance = np.sqrt(squared.astype(float))
            code[rows], upper[rows] = tried[:, 0], distance[:, 0]
            near[rows, :count], lower[rows, :count] = tried[:, 1:], distance[:, 1:]
    rows = doubt[needed > listed]
    if len(rows):
        new = measure(values[rows], entries, listed)
        code[rows], upper[rows], near[rows], lower[rows] = new.code, new.upper, new.near, new.lower
    return Bounds(code, upper, near, lower), int(min(needed.max(), listed))


def _round(codebooks: np.ndarray, moved: np.ndarray | None, listed: int, kept: Sequence[str]):
    """Assigns all parts anew. The last row of every task holds its sums and counts per entry instead of a vector."""
    parts, size, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, most, schema = np.zeros((parts, size, width + 1), dtype=np.int64), 0, None
        for batch in batches:
            rows = len(batch)
            if not rows:
                continue
            x = to_matrix(batch.column("x")).reshape(rows, parts, width)
            if moved is not None:
                state = [to_matrix(batch.column(c)) for c in ("code", "upper", "near", "lower")]
                code, upper, near, lower = (s.reshape(rows, parts, -1) for s in state)
            found, error = [], np.zeros(rows, dtype=np.int64)
            for part in range(parts):
                values, entries = x[:, part], codebooks[part]
                if moved is None:
                    new = measure(values, entries, listed)
                else:
                    old = Bounds(code[:, part, 0], upper[:, part, 0], near[:, part], lower[:, part])
                    new, needed = reassign(values, entries, moved[part], old, listed)
                    most = max(most, needed)
                found.append(new)
                error += squared_distances(values, entries[new.code, None])[:, 0]
                np.add.at(totals[part], new.code, np.hstack([values, np.ones((rows, 1), dtype=np.int64)]))
            columns = [
                to_lists(np.stack([getattr(f, name) for f in found], axis=1).reshape(rows, -1))
                for name in ("code", "upper", "near", "lower")
            ]
            nothing = [pa.nulls(rows, pa.list_(pa.int64())), pa.nulls(rows, pa.int64())]
            out = pa.RecordBatch.from_arrays(
                [batch.column(c) for c in (*kept, "x")] + columns + [pa.array(error)] + nothing,
                [*kept, "x", "code", "upper", "near", "lower", "error", "totals", "most"],
            )
            schema = out.schema
            yield out
        if schema is not None:
            last = [pa.nulls(1, field.type) for field in schema][:-2]
            yield pa.RecordBatch.from_arrays([*last, to_lists(totals.reshape(1, -1)), pa.array([most])], schema=schema)

    return run


def _first_entries(rows: DataFrame, size: int) -> np.ndarray:
    """The vectors of the smallest ids, in order; of several rows with one id the smallest vector."""
    ids = [r[0] for r in rows.where("__id IS NOT NULL").select("__id").distinct().orderBy("__id").limit(size).collect()]
    found = rows.where(F.col("__id").isin(ids)).groupBy("__id").agg(F.min("x").alias("x")).orderBy("__id").collect()
    return np.array([r["x"] for r in found], dtype=np.int64)


def compress(
    vectors: DataFrame,
    id_column: str,
    vector_column: str,
    keep: Sequence[str] = (),
    parts: int = 8,
    size: int = 16,
    rounds: int = 6,
    scale: float = 4096.0,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks: an entry's integers by part and index.

    Returns the id, the `keep` columns, `code` (an index per part) and `error`,
    the squared distance between the vector and what its code stands for. A
    component x counts as floor(`scale` * x). The codebooks start as the vectors
    with the `size` smallest ids; each of the `rounds` assigns every part to the
    nearest entry, ties to the lower index, and replaces each entry by the mean
    of its parts, rounded down. An entry without parts stays.

    Rows with a null vector or a component that is null, infinite or not a
    number are left out. Shorter vectors end in zeros, as do all if the parts
    would not be equally long. Rows with a null id get a code but start no
    entry; without any other row there are no codebooks and no codes. Each
    round's state is written to the shared folder, over that of two rounds before.
    """
    names = {f"__k{i}": name for i, name in enumerate(keep)}
    kept = ["__id", *names]
    renamed = [F.col(c).alias(k) for k, c in names.items()]
    named = vectors.select(F.col(id_column).alias("__id"), F.col(vector_column).alias("__v"), *renamed)
    rows, width = scaled_vectors(named, "__v", scale, keep=kept, limit=LARGEST)
    spark, part_width = vectors.sparkSession, -(-width // parts)
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), parts * part_width - width)))
    first = _first_entries(rows, size) if width else np.zeros((0, 0))
    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    result = [F.col("__id").alias(id_column), *[F.col(k).alias(c) for k, c in names.items()], "code", "error"]
    if not len(first):
        empty = spark.createDataFrame([], f"{types}, code array<bigint>, error bigint")
        return empty.select(*result), np.zeros((parts, 0, part_width), dtype=np.int64)
    codebooks = first.reshape(len(first), parts, part_width).transpose(1, 0, 2)
    schema = f"{types}, x array<bigint>, {STATE}, error bigint, totals array<bigint>, most bigint"
    folder, moved, listed = work_dir(spark, "codebooks"), None, max(1, size // 4)
    for number in range(rounds + 1):
        path = f"{folder}/{number % 2}"
        rows.mapInArrow(_round(codebooks, moved, listed, kept), schema).write.mode("overwrite").parquet(path)
        stored = spark.read.schema(schema).parquet(path)
        rows = stored.where("totals IS NULL")
        if number < rounds:
            tasks = stored.where("totals IS NOT NULL")
            added = tasks.select(F.posexplode("totals").alias("at", "s")).groupBy("at").agg(F.sum("s")).orderBy("at")
            sums = np.array([r[1] for r in added.collect()], dtype=np.int64).reshape(*codebooks.shape[:2], -1)
            means = sums[..., :-1] // np.maximum(sums[..., -1:], 1)
            new = np.where(sums[..., -1:] > 0, means, codebooks)
            # Rounded up a little, as it loosens bounds.
            step = np.sqrt(((new - codebooks) ** 2).sum(axis=2).astype(float)) * (1 + ROUNDING)
            if moved is not None:
                # A list longer than any part needed is a waste; half of the first length always stays.
                listed = min(listed, max(tasks.agg(F.max("most")).first()[0], size // 8, 1))
            codebooks, moved = new, step
    return rows.select(*result), codebooks


def digest(codebooks: np.ndarray) -> str:
    """A hash of all entries, by part, index and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
