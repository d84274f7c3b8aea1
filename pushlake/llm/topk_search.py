"""Exact search for the vectors with the largest inner products.

Vectors are packed into blocks with one row per dimension. A block of queries
meets a block of candidates dimension group by dimension group; whatever the
remaining dimensions could add at most (Cauchy-Schwarz) decides which
candidates stay, so most are dropped before their scores are complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 512
GROUP = 16
BLOCK = "ids binary, dims int, columns binary"


def quantise(vectors: pd.Series, scale: float) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector; shorter vectors end in zeros."""
    width = max((len(v) for v in vectors), default=0)
    out = np.zeros((len(vectors), width), dtype=np.float64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return np.floor(out * scale).astype(np.int64)


def _pack(scale: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = quantise(batch["vector"], scale)
                yield pd.DataFrame(
                    {
                        "ids": [batch["id"].to_numpy(dtype="<i8").tobytes()],
                        "dims": [values.shape[1]],
                        "columns": [np.ascontiguousarray(values.T, dtype="<i8").tobytes()],
                    }
                )

    return run


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, columns: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """`(query id, id, score)` of every query's `k` best candidates, ties to the smaller id.

    `queries` has a row per query, `columns` a row per dimension.
    """
    dims = len(columns)
    groups = [slice(a, min(a + GROUP, dims)) for a in range(0, dims, GROUP)] or [slice(0, 0)]
    floats = columns.astype(np.float64)
    # The length of each vector's part that is still to come after each group.
    rest = np.sqrt(np.array([(floats[g.stop :] ** 2).sum(axis=0) for g in groups]))
    query_rest = np.sqrt(np.array([(queries[:, g.stop :].astype(np.float64) ** 2).sum(axis=1) for g in groups]))
    first = queries[:, groups[0]].astype(np.float64) @ floats[groups[0]]
    out = []
    for q, query_id in enumerate(query_ids.tolist()):
        kept = np.flatnonzero(ids != query_id)
        if not len(kept):
            continue
        partial = first[q][kept]
        if len(kept) > k:
            # Complete scores of the k candidates that lead so far are a score to beat.
            leaders = kept[np.argpartition(-partial, k - 1)[:k]]
            beat = float((queries[q] @ columns[:, leaders]).min())
            slack = 1 + 1e-9 * (abs(beat) + query_rest[0, q] * float(rest[0].max()))
            for step, group in enumerate(groups):
                if step:
                    partial = partial + queries[q, group].astype(np.float64) @ floats[group][:, kept]
                stay = partial + query_rest[step, q] * rest[step][kept] >= beat - slack
                kept, partial = kept[stay], partial[stay]
        scores = queries[q] @ columns[:, kept]
        for i in np.lexsort((ids[kept], -scores))[:k].tolist():
            out.append((query_id, int(ids[kept[i]]), int(scores[i])))
    return out


def _meet(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                dims = max(pair.dims, pair.q_dims)
                query_ids, ids = np.frombuffer(pair.q_ids, "<i8"), np.frombuffer(pair.ids, "<i8")
                queries = np.zeros((len(query_ids), dims), dtype=np.int64)
                queries[:, : pair.q_dims] = np.frombuffer(pair.q_columns, "<i8").reshape(pair.q_dims, -1).T
                columns = np.zeros((dims, len(ids)), dtype=np.int64)
                columns[: pair.dims] = np.frombuffer(pair.columns, "<i8").reshape(pair.dims, -1)
                found = best_of_block(query_ids, queries, ids, columns, k)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return run


def top_k(
    vectors: DataFrame, is_query: Column, id_column: str, vector_column: str, k: int = 5, scale: float = 256.0
) -> DataFrame:
    """`query_id, rank, vec_id, score`: the `k` best partners of every query row, all if there are fewer.

    Components count as floor(`scale` * x) and scores are their inner products,
    in 64-bit integers; ties go to the smaller id. Rows with a null id, a null
    vector or a component that is null, infinite or not a number take no part.
    Of several query rows with one id the one whose vector sorts first asks, and
    no row with the query's id answers. Vectors of unequal length are compared
    as if the shorter one ended in zeros. Repeated candidate rows answer again.
    """
    value = F.col("vector")
    usable = F.col("id").isNotNull() & value.isNotNull() & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    chosen = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks")
    ).where(usable)
    queries = chosen.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    asked = queries.repartition(blocks, "id").mapInPandas(_pack(scale), BLOCK).toDF("q_ids", "q_dims", "q_columns")
    stored = chosen.select("id", "vector").mapInPandas(_pack(scale), BLOCK)
    # Blocks of the query set against blocks of all rows: each pair of blocks is one row.
    found = stored.crossJoin(asked).mapInPandas(_meet(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
