"""Work sessions: a contributor's pushes without a long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushlake.functions.columns import utc_date
from pushlake.operators.reports import exclude_bots

PAUSE_SECONDS = 2 * 60 * 60


def _starts(at: Column, last: Column, pause: int) -> Column:
    """Whether `at` comes after a pause of at least `pause` seconds since `last`, or first of all."""
    return last.isNull() | (F.unix_micros(at) - F.unix_micros(last) >= pause * 1_000_000)


def work_sessions(commits: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per contributor and session, with its distinct pushes, commits and repositories.

    The contributor is whoever pushed. A pause of at least `pause` seconds ends
    a session, whatever the date. Automation and rows without a pusher, push id
    or push time don't count.

    Push times are split into bursts within each day first, so that one very
    busy account is dealt with day by day; then only the bursts, a few per day,
    are joined across midnight.
    """
    rows = exclude_bots(commits).where("actor_id IS NOT NULL AND event_id IS NOT NULL AND created_at IS NOT NULL")
    rows = rows.withColumn("_day", utc_date("created_at"))
    day = Window.partitionBy("actor_id", "_day").orderBy("created_at")
    times = rows.select("actor_id", "_day", "created_at").distinct()
    begins = _starts(F.col("created_at"), F.lag("created_at").over(day), pause)
    times = times.withColumn("_first", F.when(begins, F.col("created_at"))).withColumn(
        "burst", F.last("_first", ignorenulls=True).over(day)
    )
    bursts = times.groupBy("actor_id", "burst").agg(F.max("created_at").alias("until"))
    own = Window.partitionBy("actor_id").orderBy("burst")
    begins = _starts(F.col("burst"), F.lag("until").over(own), pause)
    sessions = bursts.withColumn("_first", F.when(begins, F.col("burst"))).select(
        "actor_id", "burst", F.last("_first", ignorenulls=True).over(own).alias("session_start")
    )
    placed = times.select("actor_id", "created_at", "burst").join(sessions, ["actor_id", "burst"])
    return (
        rows.select("actor_id", "created_at", "event_id", "commit_sha", "repo_name")
        .join(placed, ["actor_id", "created_at"])
        .groupBy("actor_id", "session_start")
        .agg(
            F.max("created_at").alias("session_end"),
            F.count_distinct("event_id").alias("pushes"),
            F.count_distinct(F.struct("event_id", "commit_sha")).alias("commits"),
            F.count_distinct("repo_name").alias("repositories"),
        )
    )
