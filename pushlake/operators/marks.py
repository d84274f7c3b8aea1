"""Telling rows whose key certainly occurs nowhere in another table from the few that may match.

The other table's keys set bits in a map of fixed size, which is broadcast. Rows
without their bit need no comparison, so they are never shuffled for one; the rest
is compared by whole keys. The more keys there are, the more rows are compared
in vain, but the map does not grow and no match is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits in the map, 64 to a row: at most 2**20 rows of two numbers are broadcast.
BITS = 1 << 26


def with_mark(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """`rows` with `_marked`: false only if no row of `others` has the same `key`, null keys being equal."""
    place = F.pmod(F.xxhash64(*key), F.lit(BITS))
    marks = (
        others.select(place.alias("_place"))
        .groupBy(F.expr("_place div 64").alias("_mark_row"))
        .agg(F.expr("bit_or(shiftleft(1L, int(_place % 64)))").alias("_marks"))
    )
    return (
        rows.withColumn("_place", place)
        .withColumn("_mark_row", F.expr("_place div 64"))
        .join(F.broadcast(marks), "_mark_row", "left")
        .withColumn("_marked", F.expr("coalesce(getbit(_marks, int(_place % 64)) = 1, false)"))
        .select(*rows.columns, "_marked")
    )


def may_match(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """`rows` without most of those whose `key` is not in `others`."""
    return with_mark(rows, others, key).where("_marked").drop("_marked")
