"""What stored report partitions reflect: which commits had arrived when they were last written.

A commit arrives with the first archive file that delivers it. A report
partition holds what its last successful write read, so commits of its period
that arrived later are missing from it until the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlake.functions.columns import archive_hour, null_safe_key_match
from pushlake.operators import cleaning, reports
from pushlake.schemas import DAY_PARTITIONS, SILVER_COLUMNS, SILVER_KEY

PERIOD = ["year", "month", "day"]
HEALTH_VALUES = ["rank", "commit_count", "contributor_count", "health_score", "health_flag"]


def commit_arrivals(events: DataFrame) -> DataFrame:
    """The cleaned commits that have a push time, each with ``arrived``, the first file delivering it."""
    rest = [c for c in SILVER_COLUMNS if c not in SILVER_KEY]
    merged = (
        cleaning.clean_commits(events, keep=["source_file"])
        .groupBy(*SILVER_KEY)
        .agg(F.min(F.struct(*rest)).alias("_row"), F.min("source_file").alias("arrived"))
    )
    columns = [F.col(c) if c in SILVER_KEY else F.col("_row." + c).alias(c) for c in SILVER_COLUMNS]
    return merged.select(*columns, "arrived").where(F.col("created_at").isNotNull())


def last_reads(writes: DataFrame) -> DataFrame:
    """Every report partition with the newest file its last successful write had read, null without one."""
    done = F.col("state") == "success"
    last = F.max(F.when(done, F.struct("write_id", "read_through")))
    return writes.groupBy("report", *PERIOD).agg(last["read_through"].alias("read_through"))


def report_freshness(events: DataFrame, writes: DataFrame) -> DataFrame:
    """Per report partition: the newest push and archive hour it reflects, and how many commits it lacks.

    Commits are counted by day and file first. Only these counts meet the
    partitions, those of whole months added up for the monthly report.
    """
    counts = F.count("*").alias("n"), F.max("created_at").alias("newest")
    daily = commit_arrivals(events).groupBy(*DAY_PARTITIONS, "arrived").agg(*counts)
    monthly = daily.groupBy("year", "month", "arrived").agg(F.sum("n").alias("n"), F.max("newest").alias("newest"))
    arrived = daily.unionByName(monthly.withColumn("day", F.lit(None).cast("int")))
    arrived = arrived.withColumnsRenamed({c: "_" + c for c in PERIOD})
    partitions = last_reads(writes)
    on = null_safe_key_match([F.col(c) for c in PERIOD], [F.col("_" + c) for c in PERIOD])
    reflected = F.coalesce(F.col("arrived") <= F.col("read_through"), F.lit(False))
    return (
        partitions.join(arrived, on, "left")
        .groupBy("report", *PERIOD)
        .agg(
            F.max(F.when(reflected, F.col("newest"))).alias("newest_push"),
            archive_hour(F.max(F.when(reflected, F.col("arrived")))).alias("archive_hour"),
            F.coalesce(F.sum(F.when(~reflected, F.col("n"))), F.lit(0)).alias("missing_commits"),
        )
    )


def restated_health(events: DataFrame, writes: DataFrame) -> DataFrame:
    """Published repository health rows that differ once all commits of their day are counted.

    Rows that only one side has are listed too, with nulls for the other.
    """
    days = last_reads(writes.where("report = 'repo_health' AND day IS NOT NULL"))
    days = days.select(F.make_date(*PERIOD).alias("_date"), "read_through")
    commits = reports.with_date(commit_arrivals(events)).join(days, F.col("date") == F.col("_date"))

    def health(rows: DataFrame, side: str) -> DataFrame:
        found = reports.repo_health(rows).select("repo_name", "date", *HEALTH_VALUES)
        return found.withColumnsRenamed({c: f"{side}_{c}" for c in found.columns})

    published = health(commits.where(F.col("arrived") <= F.col("read_through")), "published")
    current = health(commits, "current")
    keys = [[F.col(f"{side}_{c}") for c in ("repo_name", "date")] for side in ("published", "current")]
    values = [F.struct(*[f"{side}_{c}" for c in HEALTH_VALUES]) for side in ("published", "current")]
    return (
        published.join(current, null_safe_key_match(*keys), "full")
        .where(~values[0].eqNullSafe(values[1]))
        .select(
            *[F.coalesce(a, b).alias(c) for a, b, c in zip(*keys, ("repo_name", "date"))],
            *[f"{side}_{c}" for side in ("published", "current") for c in HEALTH_VALUES],
        )
    )
