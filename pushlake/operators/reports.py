"""The three commit reports: repository health, branch activity and
contributor consistency, plus the steps they are built from.

Every report excludes automation first, then aggregates, so the windows that
follow (ranks, buckets, maxima) only ever see aggregated rows: one row per
repository-day or branch-day, never raw commits. Top-k ranks are written as a
filter on ``row_number``, which Spark turns into a partial per-partition limit
before the shuffle by day. Tables that are joined back are bounded by their
parameters (top-N slots per day or month, one row per day) and are broadcast.

Ties are broken deterministically: repository name ascending, then branch
ascending, nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushlake.functions.columns import (
    BOT_EMAIL_PATTERNS,
    BOT_NAME_PATTERNS,
    is_human,
    utc_date,
)

# Health score weights and thresholds.
COMMIT_WEIGHT = 0.6
CONTRIBUTOR_WEIGHT = 0.4
HEALTHY_SCORE = 75
HEALTHY_MIN_CONTRIBUTORS = 5
RISKY_MAX_CONTRIBUTORS = 2

# Branch activity thresholds.
MIN_BRANCH_COMMITS = 5
BUCKETS = 100
ACTIVE_ABOVE = 75
MODERATE_FROM = 25

# Contributor consistency thresholds (active days in a month).
HIGH_DAYS = 15
MODERATE_DAYS = 7


def exclude_bots(
    commits: DataFrame,
    name_patterns: Sequence[str] = BOT_NAME_PATTERNS,
    email_patterns: Sequence[str] = BOT_EMAIL_PATTERNS,
) -> DataFrame:
    """Drop automation commits by substring rules; a null name or email drops too."""
    return commits.where(
        is_human("author_name", "author_email", name_patterns, email_patterns)
    )


def with_date(commits: DataFrame) -> DataFrame:
    """Add the UTC push date and drop rows without one."""
    return commits.withColumn("date", utc_date("created_at")).where(F.col("date").isNotNull())


def repo_daily_activity(commits: DataFrame) -> DataFrame:
    """Non-automation commits and distinct author names per repository and day."""
    return (
        commits.transform(exclude_bots)
        .transform(with_date)
        .groupBy("repo_name", "date")
        .agg(
            F.count(F.lit(1)).alias("commit_count"),
            F.count_distinct("author_name").alias("contributor_count"),
        )
    )


def normalized_activity(activity: DataFrame) -> DataFrame:
    """Scale each repository-day to its day's maxima and score it (unrounded).

    The maxima table has one row per day, so it is broadcast back instead of
    shuffling the repository-days by day.
    """
    maxima = activity.groupBy("date").agg(
        F.max("commit_count").alias("max_commits"),
        F.max("contributor_count").alias("max_contributors"),
    )
    scaled = activity.join(F.broadcast(maxima), "date").withColumns(
        {
            "normalized_commit_count": F.col("commit_count") / F.col("max_commits") * 100,
            "normalized_contributor_count": F.col("contributor_count")
            / F.col("max_contributors")
            * 100,
        }
    )
    scored = scaled.withColumn(
        "health_score",
        F.col("normalized_commit_count") * COMMIT_WEIGHT
        + F.col("normalized_contributor_count") * CONTRIBUTOR_WEIGHT,
    )
    return scored.select(
        "repo_name",
        "date",
        "commit_count",
        "contributor_count",
        "max_commits",
        "max_contributors",
        "normalized_commit_count",
        "normalized_contributor_count",
        "health_score",
    )


def health_flag(contributors: Column, score: Column) -> Column:
    return (
        F.when(contributors <= RISKY_MAX_CONTRIBUTORS, "risky")
        .when((score > HEALTHY_SCORE) & (contributors > HEALTHY_MIN_CONTRIBUTORS), "healthy")
        .otherwise("moderate")
    )


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    top_n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows within each group in ``order`` and keep the first ``top_n``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= top_n)


def repo_health(commits: DataFrame, top_n: int = 50) -> DataFrame:
    """Daily top repositories by commits with scaled activity, score and flag.

    Daily maxima include single-contributor repositories, which are removed
    only afterwards; the rank counts the remaining ones.
    """
    return repo_health_from_activity(repo_daily_activity(commits), top_n)


def repo_health_from_activity(activity: DataFrame, top_n: int = 50) -> DataFrame:
    """Repository health from per repository-day commit and contributor counts."""
    scored = (
        activity.transform(normalized_activity)
        .where(F.col("contributor_count") > 1)
        .withColumn("health_flag", health_flag(F.col("contributor_count"), F.col("health_score")))
    )
    ranked = top_per_group(
        scored,
        ["date"],
        [F.col("commit_count").desc(), F.col("repo_name").asc_nulls_last()],
        top_n,
    )
    return ranked.select(
        "repo_name",
        "date",
        "rank",
        "max_commits",
        "commit_count",
        "contributor_count",
        F.round("normalized_commit_count", 2).alias("normalized_commit_count"),
        F.round("normalized_contributor_count", 2).alias("normalized_contributor_count"),
        F.round("health_score", 2).alias("health_score"),
        "health_flag",
    )


def branch_daily_counts(commits: DataFrame) -> DataFrame:
    """Non-automation commits per repository, branch and day."""
    return (
        commits.transform(exclude_bots)
        .transform(with_date)
        .groupBy("repo_name", "ref", "date")
        .agg(F.count(F.lit(1)).alias("commit_count"))
    )


def top_branches_daily(counts: DataFrame, top_n: int = 100) -> DataFrame:
    """Each day's ``top_n`` busiest repository-branch pairs."""
    return top_per_group(
        counts,
        ["date"],
        [
            F.col("commit_count").desc(),
            F.col("repo_name").asc_nulls_last(),
            F.col("ref").asc_nulls_last(),
        ],
        top_n,
    ).select("repo_name", "ref", "date", "commit_count", "rank")


def activity_flag(percentile: Column) -> Column:
    return (
        F.when(percentile > ACTIVE_ABOVE, "active")
        .when(percentile.between(MODERATE_FROM, ACTIVE_ABOVE), "moderate")
        .otherwise("inactive")
    )


def branch_activity(commits: DataFrame, top_n: int = 100, true_counts: bool = False) -> DataFrame:
    """Branch-days of repositories holding top branch slots, bucketed by count.

    By default each branch count is multiplied by the number of top slots k
    its repository holds that day, as a many-to-many join of commits with the
    slot list would count them. ``true_counts=True`` keeps the real counts.
    """
    return branch_activity_from_counts(branch_daily_counts(commits), top_n, true_counts)


def branch_activity_from_counts(
    counts: DataFrame, top_n: int = 100, true_counts: bool = False
) -> DataFrame:
    """Branch activity from per (repository, branch, day) commit counts."""
    slots = (
        top_branches_daily(counts, top_n)
        .where(F.col("repo_name").isNotNull())
        .groupBy("repo_name", "date")
        .agg(F.count(F.lit(1)).alias("slots"))
        .select(F.col("repo_name").alias("_s_repo"), F.col("date").alias("_s_date"), "slots")
    )
    on = counts["repo_name"].eqNullSafe(slots["_s_repo"]) & counts["date"].eqNullSafe(
        slots["_s_date"]
    )
    joined = counts.join(slots, on)
    factor = F.lit(1) if true_counts else F.col("slots")
    kept = joined.select(
        "repo_name",
        F.col("ref").alias("branch"),
        "date",
        (F.col("commit_count") * factor).cast("long").alias("commit_count"),
    ).where(F.col("commit_count") >= MIN_BRANCH_COMMITS)
    bucketed = with_percentile(kept)
    return bucketed.withColumn("activity_flag", activity_flag(F.col("percentile")))


def with_percentile(branches: DataFrame) -> DataFrame:
    """Each branch-day's bucket among its day's, by commits, repository and branch, as ``ntile`` deals them.

    The branches are counted per day and number of commits first; from these
    few rows follows how many come before each number. Branches are then only
    sorted among those with as many commits, not with the whole day's.
    """
    day = Window.partitionBy("_date")
    sizes = branches.groupBy(F.col("date").alias("_date"), F.col("commit_count").alias("_count")).agg(
        F.count("*").alias("_n")
    )
    upto = F.sum("_n").over(day.orderBy("_count"))
    sizes = sizes.withColumns({"_before": upto - F.col("_n"), "_all": F.sum("_n").over(day)})
    alike = Window.partitionBy("date", "commit_count").orderBy(
        F.col("repo_name").asc_nulls_last(), F.col("branch").asc_nulls_last()
    )
    numbered = branches.withColumn("_place", F.row_number().over(alike)).join(
        sizes, (F.col("date") == F.col("_date")) & (F.col("commit_count") == F.col("_count"))
    )
    # The first buckets hold one row more than the others where the rows don't divide evenly.
    place = F.col("_before") + F.col("_place") - 1
    size, larger = F.floor(F.col("_all") / BUCKETS), F.col("_all") % BUCKETS
    in_larger = larger * (size + 1)
    bucket = F.when(place < in_larger, F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - in_larger) / F.greatest(size, F.lit(1)))
    )
    return numbered.withColumn("percentile", (bucket + 1).cast("int")).select(*branches.columns, "percentile")


def _author_day_counts(commits: DataFrame) -> DataFrame:
    """Non-automation rows per (repository, author, email, year, month, date)."""
    return (
        commits.transform(exclude_bots)
        .withColumn("date", utc_date("created_at"))
        .groupBy("repo_name", "author_name", "author_email", "year", "month", "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _rank_repos(fine: DataFrame, period: list[str], top_n: int) -> DataFrame:
    counted = fine.groupBy("repo_name", *period).agg(
        F.sum("n").cast("long").alias("repo_commit_count")
    )
    ranked = top_per_group(
        counted,
        period,
        [F.col("repo_commit_count").desc(), F.col("repo_name").asc_nulls_last()],
        top_n,
        rank_col="repo_rank",
    )
    return ranked.select("repo_name", *period, "repo_commit_count", "repo_rank")


def _period_cols(by_year: bool) -> list[str]:
    return ["year", "month"] if by_year else ["month"]


def _with_period(fine: DataFrame, by_year: bool) -> DataFrame:
    """Rows that belong to a ranking period: month known (and year, by year)."""
    cond = F.col("month").isNotNull()
    if by_year:
        cond = cond & F.col("year").isNotNull()
    return fine.where(cond)


def top_repos_monthly(commits: DataFrame, top_n: int = 20, by_year: bool = False) -> DataFrame:
    """The ``top_n`` repositories by non-automation commits per month.

    By default month numbers pool all years (July 2024 and July 2025 form one
    group); ``by_year=True`` ranks per calendar year and month instead.
    """
    period = _period_cols(by_year)
    return _rank_repos(_with_period(_author_day_counts(commits), by_year), period, top_n)


def consistency_level(active_days: Column) -> Column:
    return (
        F.when(active_days >= HIGH_DAYS, "high")
        .when(active_days >= MODERATE_DAYS, "moderate")
        .otherwise("low")
    )


def contributor_consistency(
    commits: DataFrame,
    top_n: int = 20,
    min_active_days: int = 1,
    by_year: bool = False,
) -> DataFrame:
    """Monthly active days of each (name, email) contributor in top repositories.

    One aggregate per (repository, author, email, year, month, date) feeds both
    the repository ranking and the active-day count, so the commits are read
    and shuffled once. Each of its rows is one day with commits, so active
    days are a count of its rows with a date. The top list holds at most ``top_n`` rows per month, one per
    repository, and is broadcast into an inner join (which keeps each row once
    and, unlike a semi-join, is not pushed below the aggregate, so both uses
    share one shuffle); a null repository never matches.
    """
    return contributor_consistency_from_counts(
        _author_day_counts(commits), top_n, min_active_days, by_year
    )


def contributor_consistency_from_counts(
    author_days: DataFrame,
    top_n: int = 20,
    min_active_days: int = 1,
    by_year: bool = False,
) -> DataFrame:
    """Contributor consistency from per (repository, author, email, year,
    month, date) commit counts ``n``."""
    period = _period_cols(by_year)
    fine = _with_period(author_days, by_year)
    top = (
        _rank_repos(fine, period, top_n)
        .where(F.col("repo_name").isNotNull())
        .select(*[F.col(c).alias("_t_" + c) for c in ["repo_name", *period]])
    )
    on = None
    for c in ["repo_name", *period]:
        t = fine[c].eqNullSafe(top["_t_" + c])
        on = t if on is None else on & t
    kept = fine.join(top, on).select(*fine.columns)
    per_month = (
        kept.groupBy(
            "repo_name",
            F.col("author_name").alias("contributor"),
            F.col("author_email").alias("contributor_email"),
            "year",
            "month",
        )
        .agg(F.count(F.when(F.col("n") > 0, F.col("date"))).alias("active_days"))
        .where(F.col("active_days") >= min_active_days)
    )
    return per_month.withColumn("consistency_level", consistency_level(F.col("active_days")))


def display_order(name: str) -> list[Column]:
    """Presentation order of each report; ties are broken so the order is total."""
    orders = {
        "repo_health": [F.col("date").asc(), F.col("rank").asc()],
        "branch_activity": [
            F.col("date").asc(),
            F.col("repo_name").asc_nulls_last(),
            F.col("commit_count").desc(),
            F.col("branch").asc_nulls_last(),
        ],
        "contributor_consistency": [
            F.col("month").asc_nulls_last(),
            F.col("year").asc_nulls_last(),
            F.col("repo_name").asc_nulls_last(),
            F.col("contributor").asc_nulls_last(),
            F.col("contributor_email").asc_nulls_last(),
        ],
    }
    return orders[name]


def in_display_order(name: str, report: DataFrame) -> DataFrame:
    """A report sorted for reading: by date and rank, by date, repository and
    count, or by month. A global sort; stored tables carry no order, so use it
    for display and exports only.
    """
    return report.orderBy(*display_order(name))


def with_positions(name: str, report: DataFrame) -> DataFrame:
    """A report with ``position``, its rows' place from 1 on in reading order.

    Rows are numbered within a day (or month), after the number of rows before
    it, so no task sorts the whole report.
    """
    period = "date" if name != "contributor_consistency" else "month"
    counted = report.groupBy(period).agg(F.count("*").alias("_n")).withColumnRenamed(period, "_period")
    earlier = Window.orderBy(F.asc_nulls_last("_period")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("_period", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(period).orderBy(*display_order(name))
    return (
        report.withColumn("_place", F.row_number().over(within))
        .join(offsets, F.col(period).eqNullSafe(F.col("_period")))
        .withColumn("position", F.col("_before") + F.col("_place"))
        .drop("_period", "_before", "_place")
    )


# One aggregate that all three reports can be derived from.
REPORT_COUNT_KEYS = ["repo_name", "ref", "author_name", "author_email", "year", "month", "date"]


def report_counts(commits: DataFrame) -> DataFrame:
    """Non-automation commits per (repository, branch, author, email, year, month, date).

    Every report is a roll-up of these counts, so a job computing all three
    reads and shuffles the commits once; the result is far smaller than the
    commits (one row per author-branch-day).
    """
    return (
        commits.transform(exclude_bots)
        .withColumn("date", utc_date("created_at"))
        .groupBy(*REPORT_COUNT_KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def activity_from_counts(counts: DataFrame) -> DataFrame:
    """repo_daily_activity as a roll-up of ``report_counts``."""
    return (
        counts.where(F.col("date").isNotNull())
        .groupBy("repo_name", "date")
        .agg(
            F.sum("n").cast("long").alias("commit_count"),
            F.count_distinct("author_name").alias("contributor_count"),
        )
    )


def branch_counts_from_counts(counts: DataFrame) -> DataFrame:
    """branch_daily_counts as a roll-up of ``report_counts``."""
    return (
        counts.where(F.col("date").isNotNull())
        .groupBy("repo_name", "ref", "date")
        .agg(F.sum("n").cast("long").alias("commit_count"))
    )


def author_days_from_counts(counts: DataFrame) -> DataFrame:
    """Per (repository, author, email, year, month, date) counts from ``report_counts``."""
    return counts.groupBy("repo_name", "author_name", "author_email", "year", "month", "date").agg(
        F.sum("n").cast("long").alias("n")
    )


def repo_health_excluding(
    commits: DataFrame, automation_emails: DataFrame, top_n: int = 50
) -> DataFrame:
    """Repository health with automation decided per email by a given list.

    ``automation_emails`` holds an ``author_email`` column, for example the
    emails the learned author scores flag; their commits are removed instead
    of applying the substring rules. Rows with a null name or email are
    dropped as in the rule-based report. The list is joined as an anti-join,
    so its size is never assumed.
    """
    flagged = automation_emails.select(F.col("author_email").alias("_flagged")).distinct()
    kept = commits.where(F.col("author_name").isNotNull() & F.col("author_email").isNotNull())
    kept = kept.join(flagged, kept["author_email"] == flagged["_flagged"], "left_anti")
    activity = (
        kept.transform(with_date)
        .groupBy("repo_name", "date")
        .agg(
            F.count(F.lit(1)).alias("commit_count"),
            F.count_distinct("author_name").alias("contributor_count"),
        )
    )
    return repo_health_from_activity(activity, top_n)
