"""Approximate versions of report steps, with bounded memory per group.

For very large inputs the exact distinct counts, heavy hitters and quantiles
need state proportional to the data. These use Spark's mergeable sketches
(HyperLogLog++, frequent items, Greenwald-Khanna), which aggregate partially
on the map side and merge after the shuffle, so no group's rows are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlake.operators.reports import exclude_bots, with_date

# Relative standard error of the distinct-contributor estimate (at most 5%).
CONTRIBUTOR_RSD = 0.04

# Items tracked by the frequent-items sketch per month; its count error is
# about 3.5 / MAX_ITEMS_TRACKED of the month's rows.
MAX_ITEMS_TRACKED = 10000

# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_repo_daily_activity(commits: DataFrame, rsd: float = CONTRIBUTOR_RSD) -> DataFrame:
    """Exact commit counts and HyperLogLog distinct author names per repository-day."""
    return (
        commits.transform(exclude_bots)
        .transform(with_date)
        .groupBy("repo_name", "date")
        .agg(
            F.count(F.lit(1)).alias("commit_count"),
            F.greatest(F.lit(1), F.approx_count_distinct("author_name", rsd)).alias(
                "approx_contributors"
            ),
        )
    )


def approx_top_repos_monthly(
    commits: DataFrame, top_n: int = 20, max_items: int = MAX_ITEMS_TRACKED
) -> DataFrame:
    """Heavy-hitter repositories per pooled month number from a frequent-items sketch."""
    tops = (
        commits.transform(exclude_bots)
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.expr(f"approx_top_k(repo_name, {int(top_n)}, {int(max_items)})").alias("_top"))
    )
    items = tops.select("month", F.posexplode("_top").alias("_pos", "_item"))
    listed = items.select(
        F.col("_item.item").alias("repo_name"),
        "month",
        F.col("_item.count").cast("long").alias("est_commits"),
    )
    # At most top_n rows per month: sorting them is cheap and makes the
    # listing order explicit.
    return listed.orderBy("month", F.col("est_commits").desc(), F.col("repo_name").asc_nulls_last())


def approx_daily_count_quantiles(
    activity: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per day: exact repository count and sketch quartiles of their commit counts."""
    q = F.percentile_approx("commit_count", [0.25, 0.5, 0.75], accuracy)
    per_day = activity.groupBy("date").agg(
        F.count(F.lit(1)).alias("repos"),
        q.alias("_q"),
    )
    return per_day.select(
        "date",
        "repos",
        F.col("_q")[0].cast("long").alias("p25"),
        F.col("_q")[1].cast("long").alias("p50"),
        F.col("_q")[2].cast("long").alias("p75"),
    )
