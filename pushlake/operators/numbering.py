"""Numbering all rows of a table in order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushlake.session import materialize

# Spark's row ids hold the partition above this many bits, the place in it below.
PLACE_BITS = 33


def number_rows(df: DataFrame, order: list[Column], column: str) -> DataFrame:
    """`df` with each row's place from 1 on in `order`.

    The rows are sorted into partitions by a distributed sort. A row's place is
    its place in its partition after the rows of all partitions before.
    """
    rows = materialize(df.orderBy(*order)).withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftright("_id", PLACE_BITS)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per partition.
    placed = rows.join(F.broadcast(before), part == F.col("_part"))
    place = F.col("_before") + F.col("_id") - F.shiftleft("_part", PLACE_BITS) + 1
    return placed.withColumn(column, place).drop("_id", "_part", "_before")
