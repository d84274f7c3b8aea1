"""Recomputing whole report periods after commits are added to the table.

Reports are not additive, so an incremental load rebuilds every period its
rows fall in from the stored table: a UTC day for the daily reports, read
through that day's partition only, and a month number in every stored year
for the monthly report. A rebuilt period that comes out empty is cleared.
The lists of touched periods are bounded by the calendar (one entry per day
or month), which is why they may be collected to the driver.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushlake.operators import reports
from pushlake.plans import jobs
from pushlake.schemas import DAY_PARTITIONS, MONTH_PARTITIONS, SILVER_SCHEMA, field_names
from pushlake.session import materialize
from pushlake.sources.tables import (
    day_filter,
    empty_partitions,
    read_silver,
    read_stored,
    replace_partitions,
    table_exists,
)

# Commits per repository, contributor and day: what the monthly report is rolled
# up from. `files` names the state of the day's commits that were counted.
CONTRIBUTOR_DAYS = "contributor_days"
CONTRIBUTOR_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("author_email", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("files", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)
DAY_FOLDER = re.compile(r"/year=(\d+)/month=(\d+)/day=(\d+)/([^/]+)$")


def day_list(rows: DataFrame) -> list[tuple]:
    """Distinct (year, month, day) of some rows, without nulls; one row per calendar day."""
    days = rows.select(*DAY_PARTITIONS).na.drop().distinct()
    return [tuple(r) for r in days.collect()]


def on_days(stored: DataFrame, days: list[tuple]) -> DataFrame:
    """The rows of the listed day partitions, read through those folders only."""
    return stored.where(day_filter(days))


def replace_periods(
    report: DataFrame,
    path: str,
    schema: T.StructType,
    partition_cols: list[str],
    periods: list[tuple],
) -> None:
    """Replace the listed partitions with ``report``'s rows; clear those it has none for."""
    report = materialize(report)
    replace_partitions(report, path, partition_cols)
    present = {tuple(r) for r in report.select(*partition_cols).distinct().collect()}
    missing = [p for p in periods if tuple(p) not in present]
    if missing:
        empty_partitions(report.sparkSession, path, schema, partition_cols, missing)


def day_states(spark: SparkSession, silver_path: str, months: list[int]) -> dict[tuple, str]:
    """A digest of the file names of every stored day in the given month numbers of all years.

    Files are never changed, only added or replaced under new names, so the
    digest changes with every job that touches the day. Only names are read.
    """
    folders = [f"{silver_path.rstrip('/')}/year=*/month={m}" for m in months]
    reader = spark.read.schema(SILVER_SCHEMA).option("basePath", silver_path)
    names = defaultdict(list)
    for file in reader.parquet(*folders).inputFiles():
        found = DAY_FOLDER.search(file)
        if found:
            names[tuple(int(part) for part in found.groups()[:3])].append(found[4])
    return {day: hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest() for day, files in names.items()}


def outdated_days(spark: SparkSession, days_path: str, months: list[int], states: dict[tuple, str]) -> list[tuple]:
    """Days whose stored contributor counts are missing or don't match the commits' present state."""
    if not table_exists(spark, days_path):
        return sorted(states)
    counted = read_stored(spark, days_path, CONTRIBUTOR_DAYS_SCHEMA).where(F.col("month").isin(months))
    known = {tuple(r[:3]): r[3] for r in counted.select(*DAY_PARTITIONS, "files").distinct().collect()}
    return sorted(day for day in states.keys() | known.keys() if states.get(day) != known.get(day))


def _contributor_days(counts: DataFrame, states: dict[tuple, str]) -> DataFrame:
    """The rows of the contributor-day table for some days, from ``reports.report_counts``."""
    dated = reports.author_days_from_counts(counts).withColumn("day", F.dayofmonth("date"))
    marks = dated.sparkSession.createDataFrame(
        [(*day, mark) for day, mark in states.items()], "year int, month int, day int, files string"
    )
    return dated.join(F.broadcast(marks), DAY_PARTITIONS).select(*field_names(CONTRIBUTOR_DAYS_SCHEMA))


def rebuild_touched_reports(
    spark: SparkSession, silver_path: str, gold_root: str, touched: DataFrame
) -> None:
    """Recompute the report periods that rows of ``touched`` fall in.

    Daily reports: each touched UTC day, from that day's partition only.
    Contributor consistency: each touched month number in every stored year,
    because its top repositories pool a month number across years. It is rolled
    up from a stored table of commits per contributor and day, so that the
    commits of other days are not read again. Whichever job changed a day's
    commits, that day is counted anew.
    """
    days = day_list(touched)
    if not days:
        return
    months = sorted({m for (_, m, _) in days})
    days_path = jobs.report_path(gold_root, CONTRIBUTOR_DAYS)
    states = day_states(spark, silver_path, months)
    outdated = outdated_days(spark, days_path, months, states)
    read = sorted({*days, *outdated})
    counts = materialize(reports.report_counts(on_days(read_silver(spark, silver_path), read)))
    counts = counts.withColumn("day", F.dayofmonth("date"))
    for name in ("repo_health", "branch_activity"):
        table = jobs.REPORT_TABLES[name]
        report = jobs.report_from_counts(name, on_days(counts, days))
        replace_periods(
            report, jobs.report_path(gold_root, name), table.schema, DAY_PARTITIONS, days
        )
    if outdated:
        found = _contributor_days(on_days(counts, outdated), {day: states[day] for day in outdated if day in states})
        replace_periods(found, days_path, CONTRIBUTOR_DAYS_SCHEMA, DAY_PARTITIONS, outdated)
    author_days = read_stored(spark, days_path, CONTRIBUTOR_DAYS_SCHEMA)
    in_months = author_days.where(F.col("month").isin(months))
    name = "contributor_consistency"
    table = jobs.REPORT_TABLES[name]
    report = reports.contributor_consistency_from_counts(in_months.drop("day", "files")).select(*field_names(table.schema))
    expected = [(y, m) for y in sorted({y for y, _, _ in states.keys() | set(days)}) for m in months]
    replace_periods(
        report, jobs.report_path(gold_root, name), table.schema, MONTH_PARTITIONS, expected
    )
