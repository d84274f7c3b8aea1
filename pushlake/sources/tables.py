"""Stored tables: reading the input tables of a lake folder, and writing the
partitioned commit and report tables.

A lake folder holds one Parquet table per name (``<root>/<name>.parquet``).
Stored tables are Parquet folders partitioned Hive-style (``year=Y/month=M/...``)
and written through the DataFrame writer in one of three modes:

- replace: the whole table is rewritten (static overwrite);
- append: new files are added, nothing is checked;
- replace partitions: only the partitions present in the new rows are rewritten
  (dynamic overwrite); every other partition stays as it was.

Writes are rebalanced on the partition columns, so adaptive execution splits a
hot day into several files and merges quiet days, instead of one task per day.
Reads always pass the schema, so partition columns keep their types and order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushlake.schemas import SILVER_COLUMNS, SILVER_SCHEMA, field_names


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of a lake folder."""
    return spark.read.parquet(table_path(root, name))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored partitioned table, columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*field_names(schema))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The stored commit table at ``path``, columns in cleaned-table order."""
    return read_stored(spark, path, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding at least one data entry.

    Asks the file system directly instead of opening the table, which would
    list every file of every partition just to answer yes or no.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return False
    return any(
        not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p)
    )


def _writer(df: DataFrame, partition_cols: Sequence[str], rebalance: bool = True):
    if not partition_cols:
        return df.write
    if rebalance:
        df = df.hint("rebalance", *partition_cols)
    return df.write.partitionBy(*partition_cols)


def replace_table(
    df: DataFrame, path: str, partition_cols: Sequence[str], rebalance: bool = True
) -> None:
    """Create or replace the whole table at ``path``.

    ``rebalance=False`` skips the rebalancing shuffle for rows that already
    arrive clustered by their partition columns.
    """
    (
        _writer(df, partition_cols, rebalance)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )


def append_table(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Add the rows of ``df`` to the table; creates it when absent."""
    _writer(df, partition_cols).mode("append").parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or an empty one if nothing has been written to ``path`` yet."""
    return read_stored(spark, path, schema) if table_exists(spark, path) else spark.createDataFrame([], schema)


def replace_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str], rebalance: bool = True
) -> None:
    """Rewrite only the partitions present in ``df``; creates the table when absent."""
    (
        _writer(df, partition_cols, rebalance)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def partition_path(path: str, partition_cols: Sequence[str], values: Sequence) -> str:
    parts = []
    for c, v in zip(partition_cols, values):
        parts.append(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}")
    return path.rstrip("/") + "/" + "/".join(parts)


def empty_partitions(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_cols: Sequence[str],
    periods: Sequence[Sequence],
) -> None:
    """Make each listed partition hold no rows, by overwriting it with an empty frame.

    Dynamic overwrite leaves a partition alone when the new rows have none for
    it; this is how a recomputed period that came out empty is cleared.
    """
    data_cols = [f for f in schema.fields if f.name not in partition_cols]
    empty = spark.createDataFrame([], T.StructType(data_cols))
    for values in periods:
        empty.coalesce(1).write.mode("overwrite").parquet(
            partition_path(path, partition_cols, values)
        )


def with_date_parts(report: DataFrame, date_col: str = "date") -> DataFrame:
    """Add integer year, month and day of ``date_col`` (the daily report partitions)."""
    return report.withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "day": F.dayofmonth(date_col),
        }
    )


def scan_silver_days(commits: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Rows whose (year, month, day) lies in [first_day, last_day].

    Written on the partition columns only, so on a day-partitioned table the
    filter prunes partitions before any file is opened.
    """
    key = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    lo = int(first_day.replace("-", ""))
    hi = int(last_day.replace("-", ""))
    return commits.where(
        F.col("year").between(lo // 10000, hi // 10000)
        & F.col("month").isNotNull()
        & F.col("day").isNotNull()
        & key.between(lo, hi)
    )


def day_filter(days: list[tuple]) -> Column:
    """A filter on (year, month, day) matching exactly the listed days.

    Written as plain comparisons on the partition columns, grouped by month,
    so Spark prunes partitions when it plans the scan: only the listed days'
    folders are opened. A null part matches only a null (the partition of
    rows without a push time).
    """
    by_month: dict[tuple, list] = {}
    for y, m, d in days:
        by_month.setdefault((y, m), []).append(d)
    out = F.lit(False)
    for (y, m), ds in sorted(by_month.items(), key=repr):
        cond = F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m))
        known = sorted(d for d in ds if d is not None)
        day_cond = F.col("day").isin(known) if known else F.lit(False)
        if any(d is None for d in ds):
            day_cond = day_cond | F.col("day").isNull()
        out = out | (cond & day_cond)
    return out


BROADCAST_ROWS = 100_000


def broadcast_if_small(stored: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A table of a few plain columns, to be broadcast if it has at most ``rows`` rows.

    Beyond that, the join that uses it shuffles. The table is counted, so it
    should be checkpointed.
    """
    return F.broadcast(stored) if stored.limit(rows + 1).count() <= rows else stored
