"""Removing commits that were stored twice, and bringing the reports in line.

The table is repaired in place, one day partition at a time. As a stop in the
middle of overwriting partitions may lose some, their new content is written
to a journal first, then copied into the table. A repair that finds an unfinished
journal carries it out again before it looks for repeated commits itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlake.functions.columns import null_safe_key_match
from pushlake.operators import cleaning
from pushlake.operators.periods import unseen_commits
from pushlake.plans.rebuild import rebuild_touched_reports
from pushlake.schemas import DAY_PARTITIONS, SILVER_COLUMNS, SILVER_KEY, SILVER_SCHEMA
from pushlake.session import materialize, use_utc
from pushlake.sources.tables import (
    append_table,
    day_filter,
    empty_partitions,
    read_silver,
    read_stored,
    replace_partitions,
    replace_table,
    table_exists,
)

STEP_SCHEMA = "number int, finished boolean"


def repeated_commits(stored: DataFrame) -> DataFrame:
    """Every row of a commit (event id and SHA, nulls equal) that is stored more than once."""
    keys = [F.col(k).alias("_" + k) for k in SILVER_KEY]
    repeated = stored.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    match = null_safe_key_match([F.col(k) for k in SILVER_KEY], [F.col("_" + k) for k in SILVER_KEY])
    return stored.join(repeated, match, "left_semi")


def _plan_repair(spark: SparkSession, silver_path: str, folder: str) -> bool:
    """Write the days that hold repeated commits, as they should be, to the journal; False if there are none."""
    stored = read_silver(spark, silver_path)
    repeated = materialize(repeated_commits(stored))
    days = [tuple(r) for r in repeated.select(*DAY_PARTITIONS).distinct().collect()]
    if not days:
        return False
    kept = cleaning.dedupe_commits(repeated)
    gone = repeated.select(*[F.col(k).alias("_" + k) for k in SILVER_KEY]).distinct()
    match = null_safe_key_match([F.col(k) for k in SILVER_KEY], [F.col("_" + k) for k in SILVER_KEY])
    single = stored.where(day_filter(days)).join(gone, match, "left_anti")
    replace_table(single.unionByName(kept).select(*SILVER_COLUMNS), f"{folder}/rows", DAY_PARTITIONS)
    replace_table(repeated.select(*DAY_PARTITIONS).distinct(), f"{folder}/days", [])
    return True


def _add_later_commits(spark: SparkSession, silver_path: str, folder: str) -> None:
    """Add to a journal what other jobs have stored on its days since it was written."""
    days = [tuple(r) for r in spark.read.parquet(f"{folder}/days").collect()]
    present = read_silver(spark, silver_path).where(day_filter(days))
    later = unseen_commits(present, read_stored(spark, f"{folder}/rows", SILVER_SCHEMA))
    append_table(materialize(cleaning.dedupe_commits(later)), f"{folder}/rows", DAY_PARTITIONS)


def _carry_out(spark: SparkSession, silver_path: str, gold_root: str, folder: str) -> None:
    """Copy a journal into the table and rebuild the reports of its days; doing so again changes nothing."""
    listed = spark.read.parquet(f"{folder}/days")
    rows = read_stored(spark, f"{folder}/rows", SILVER_SCHEMA)
    replace_partitions(rows, silver_path, DAY_PARTITIONS)
    filled = {tuple(r) for r in rows.select(*DAY_PARTITIONS).distinct().collect()}
    # A day whose commits are all kept under another day ends empty.
    emptied = [day for day in map(tuple, listed.collect()) if day not in filled]
    if emptied:
        empty_partitions(spark, silver_path, SILVER_SCHEMA, DAY_PARTITIONS, emptied)
    rebuild_touched_reports(spark, silver_path, gold_root, listed)


def repair_commit_table(spark: SparkSession, silver_path: str, gold_root: str, state_dir: str) -> DataFrame:
    """Keep one row per commit in the stored table and rebuild the reports of the days it changes.

    Where rows of a commit differ, the one that cleaning would keep stays. Days
    without repeated commits are neither read in full nor rewritten. Progress is
    kept in ``state_dir``: after a stop, the next call finishes what was begun.
    """
    use_utc(spark)
    progress = f"{state_dir.rstrip('/')}/progress"
    steps = []
    if table_exists(spark, progress):
        steps = [tuple(r) for r in spark.read.schema(STEP_SCHEMA).parquet(progress).collect()]
    planned, finished = ({number for number, done in steps if done == state} for state in (False, True))

    def record(number: int, done: bool) -> None:
        append_table(spark.createDataFrame([(number, done)], STEP_SCHEMA), progress, [])

    for number in sorted(planned - finished):
        folder = f"{state_dir.rstrip('/')}/{number}"
        _add_later_commits(spark, silver_path, folder)
        _carry_out(spark, silver_path, gold_root, folder)
        record(number, True)
    number = max(planned, default=0) + 1
    folder = f"{state_dir.rstrip('/')}/{number}"
    if _plan_repair(spark, silver_path, folder):
        record(number, False)
        _carry_out(spark, silver_path, gold_root, folder)
        record(number, True)
    return read_silver(spark, silver_path)
