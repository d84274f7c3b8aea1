"""Batch jobs over stored tables: the commit job, the report job and rebuilds.

A job takes DataFrames or table paths and writes partitioned Parquet tables:

- the commit table, partitioned by year, month, day of the push time;
- ``repo_health`` and ``branch_activity``, partitioned by year, month, day of
  the report date;
- ``contributor_consistency``, partitioned by year and month.

Each job is safe to rerun: a rerun over the same input leaves the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlake.operators import audit, classifier, cleaning, periods, reports
from pushlake.schemas import (
    BRANCH_ACTIVITY_TABLE_SCHEMA,
    CONTRIBUTOR_CONSISTENCY_SCHEMA,
    DAY_PARTITIONS,
    MONTH_PARTITIONS,
    REPO_HEALTH_TABLE_SCHEMA,
)
from pushlake.session import materialize, use_utc
from pushlake.sources import archive
from pushlake.sources.tables import (
    append_table,
    read_silver,
    read_stored,
    replace_partitions,
    replace_table,
    table_exists,
    with_date_parts,
)

REPORTS = ("repo_health", "branch_activity", "contributor_consistency")


@dataclass(frozen=True)
class ReportTable:
    name: str
    schema: object
    partitions: list[str]


REPORT_TABLES = {
    "repo_health": ReportTable("repo_health", REPO_HEALTH_TABLE_SCHEMA, DAY_PARTITIONS),
    "branch_activity": ReportTable("branch_activity", BRANCH_ACTIVITY_TABLE_SCHEMA, DAY_PARTITIONS),
    "contributor_consistency": ReportTable(
        "contributor_consistency", CONTRIBUTOR_CONSISTENCY_SCHEMA, MONTH_PARTITIONS
    ),
}


def report_path(gold_root: str, name: str) -> str:
    return f"{gold_root.rstrip('/')}/{name}"


# The commit table.


def create_silver(events: DataFrame, path: str) -> DataFrame:
    """Replace the commit table with the cleaned commits of ``events``."""
    replace_table(cleaning.silver_commits(events), path, DAY_PARTITIONS)
    return read_silver(events.sparkSession, path)


def append_silver(events: DataFrame, path: str) -> DataFrame:
    """Append the cleaned commits of ``events`` without checking stored keys."""
    append_table(cleaning.silver_commits(events), path, DAY_PARTITIONS)
    return read_silver(events.sparkSession, path)


def merge_silver(commits: DataFrame, path: str) -> DataFrame:
    """Insert-only merge: add each cleaned commit whose key is not yet stored.

    Creates the table when absent. The new rows are found with a null-safe
    anti-join on (event_id, commit_sha) and appended; stored rows are never
    rewritten, so a rerun adds nothing.
    """
    spark = commits.sparkSession
    if not table_exists(spark, path):
        replace_table(commits, path, DAY_PARTITIONS)
    else:
        added = periods.unseen_commits(commits, read_silver(spark, path))
        append_table(added, path, DAY_PARTITIONS)
    return read_silver(spark, path)


def refresh_silver(events: DataFrame, path: str) -> DataFrame:
    """The hourly commit job: clean every archive record and merge new keys."""
    return merge_silver(cleaning.silver_commits(events), path)


def rebuild_silver_from_lines(lines: DataFrame, path: str) -> DataFrame:
    """Decode raw JSON lines, clean them and replace the commit table."""
    return create_silver(archive.decode_lines(lines), path)


# The report tables.


def compute_report(name: str, commits: DataFrame) -> DataFrame:
    """One report with its table's partition columns, in stored column order."""
    return report_from_counts(name, reports.report_counts(commits))


def report_from_counts(name: str, counts: DataFrame) -> DataFrame:
    """One report from the shared ``reports.report_counts`` aggregate."""
    if name == "repo_health":
        out = with_date_parts(
            reports.repo_health_from_activity(reports.activity_from_counts(counts))
        )
    elif name == "branch_activity":
        out = with_date_parts(
            reports.branch_activity_from_counts(reports.branch_counts_from_counts(counts))
        )
    elif name == "contributor_consistency":
        out = reports.contributor_consistency_from_counts(reports.author_days_from_counts(counts))
    else:
        raise ValueError(f"unknown report {name!r}")
    return out.select(*[f.name for f in REPORT_TABLES[name].schema.fields])


def by_report_partition(report: DataFrame, name: str) -> DataFrame:
    """Hash-partition a report on its table partitions, across the cluster.

    Reports are small (top-N rows per day), so adaptive execution would merge
    them into one task, which would then write every day's file in turn. Each
    day's (or month's) rows go to one task instead, and the files of different
    days are written in parallel, one file per partition.
    """
    parts = REPORT_TABLES[name].partitions
    n = report.sparkSession.sparkContext.defaultParallelism
    return report.repartition(n, *parts)


def write_report(report: DataFrame, path: str, name: str, create: bool) -> None:
    """Create or replace a report table, or replace only its partitions in ``report``."""
    table = REPORT_TABLES[name]
    clustered = by_report_partition(report, name)
    if create:
        replace_table(clustered, path, table.partitions, rebalance=False)
    else:
        replace_partitions(clustered, path, table.partitions, rebalance=False)


def read_report(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    table = REPORT_TABLES[name]
    return read_stored(spark, report_path(gold_root, name), table.schema)


def partition_counts(report: DataFrame, name: str) -> DataFrame:
    """One row per partition of a report: (report, year, month, day, row_count)."""
    day = F.col("day") if "day" in REPORT_TABLES[name].partitions else F.lit(None).cast("int")
    return (
        report.select("year", "month", day.alias("day"))
        .groupBy("year", "month", "day")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), "year", "month", "day", "row_count")
    )


def refresh_gold(
    commits: DataFrame,
    gold_root: str,
    create: bool | None = None,
) -> DataFrame:
    """The report job: compute the three reports and write each to its table.

    ``create=None`` decides per target table: a missing table is created, an
    existing one has only the partitions present in the new result replaced.
    The commits are read and shuffled once, into the shared per author-branch-
    day counts, which are checkpointed to the shared checkpoint folder; the
    three reports are roll-ups of them. Returns one row per written partition.
    """
    spark = use_utc(commits.sparkSession)
    counts = materialize(reports.report_counts(commits))
    summaries = []
    for name in REPORTS:
        path = report_path(gold_root, name)
        make = (not table_exists(spark, path)) if create is None else create
        report = materialize(by_report_partition(report_from_counts(name, counts), name))
        write_report(report, path, name, make)
        summaries.append(_collect_counts(report, name))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


POSITION_COLUMNS = {
    "repo_name": "string",
    "date": "date",
    "branch": "string",
    "contributor": "string",
    "contributor_email": "string",
    "year": "int",
    "month": "int",
}


def export_reports(commits: DataFrame, folder: str) -> DataFrame:
    """Write each report to ``folder/<report>``, its rows from first to last, for readers.

    Returns ``report, position`` and the columns that name a row, null where a
    report lacks them.
    """
    use_utc(commits.sparkSession)
    makers = {
        "repo_health": reports.repo_health,
        "branch_activity": reports.branch_activity,
        "contributor_consistency": reports.contributor_consistency,
    }
    places = []
    for name, make in makers.items():
        report = materialize(make(commits))
        replace_table(reports.in_display_order(name, report), f"{folder}/{name}", [])
        columns = [
            (F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c)
            for c, kind in POSITION_COLUMNS.items()
        ]
        placed = reports.with_positions(name, report)
        places.append(placed.select(F.lit(name).alias("report"), F.col("position").cast("long"), *columns))
    return places[0].unionByName(places[1]).unionByName(places[2])


def _collect_counts(report: DataFrame, name: str) -> DataFrame:
    """Partition counts of a materialised report.

    One row per report partition, so at most one per calendar day.
    """
    spark = report.sparkSession
    rows = partition_counts(report, name).collect()
    return spark.createDataFrame(
        rows, "report string, year int, month int, day int, row_count long"
    )


def full_rebuild(
    events: DataFrame,
    silver_path: str,
    gold_root: str,
    run_date: str | None = None,
) -> DataFrame:
    """Replace the commit table from all archive records, then all three reports.

    ``run_date`` is accepted for schedulers that pass one; it changes nothing.
    """
    del run_date
    silver = create_silver(events, silver_path)
    refresh_gold(silver, gold_root, create=True)
    return read_silver(events.sparkSession, silver_path)


# Quarantine of rejected records and commits.

QUARANTINE_SCHEMA_COLUMNS = ["source_file", "event_id_text", "created_at_text", "commit_sha", "reason"]


def write_quarantine(events: DataFrame, path: str) -> DataFrame:
    """Replace the quarantine table with this load's rejects, partitioned by reason."""
    rejects = audit.quarantine_rejects(events)
    replace_table(rejects, path, ["reason"])
    # With its schema given, a load without rejects reads back as an empty table.
    stored = events.sparkSession.read.schema(rejects.schema).parquet(path)
    return stored.select(*QUARANTINE_SCHEMA_COLUMNS)


# Automation author scores.


def write_author_scores(commits: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Learn from labelled authors, score all, and write the scores and their quality.

    ``<path>/scores`` holds one row per author email; ``<path>/evaluation``
    holds the weighted area under the ROC curve over held-out emails, and how
    many emails were learned from and measured.
    """
    spark = commits.sparkSession
    scores, model = classifier.automation_author_scores(commits, labels)
    replace_table(scores, f"{path}/scores", [])
    evaluation = spark.createDataFrame(
        [(model.holdout_auc, model.train_rows, model.holdout_rows)],
        "holdout_auc double, train_rows long, holdout_rows long",
    )
    replace_table(evaluation, f"{path}/evaluation", [])
    return spark.read.parquet(f"{path}/scores").select("author_email", "p_automation", "is_automation")
