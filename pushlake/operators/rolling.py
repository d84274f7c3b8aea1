"""Contributors of the last weeks, for every day, from one stored summary per repository and day.

A summary holds the day's number of commits and a sketch of its authors. The
sketches of several days merge into one that counts somebody active on all of
them once, so no window reads commits again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushlake.functions.columns import utc_date
from pushlake.operators.reports import exclude_bots

WINDOW_DAYS = 28
# 2^13 counters: a standard error of about 1.2%.
SKETCH_BITS = 13

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("commits", T.LongType()),
        T.StructField("authors", T.BinaryType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)


def daily_summaries(commits: DataFrame) -> DataFrame:
    """Commits and a sketch of the author names per repository and day, automation excluded."""
    return (
        exclude_bots(commits)
        .where("created_at IS NOT NULL AND repo_name IS NOT NULL")
        .groupBy("repo_name", utc_date("created_at").alias("date"))
        .agg(F.count("*").alias("commits"), F.hll_sketch_agg("author_name", F.lit(SKETCH_BITS)).alias("authors"))
    )


def rolling_contributors(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Commits (exact) and distinct authors (approximate) of the `days` days up to every date.

    A repository has a row for every date on or up to `days` - 1 after one with
    commits, until the latest date of all summaries. Its window holds at most
    one row per day.
    """
    own = Window.partitionBy("repo_name").orderBy("date")
    last = F.broadcast(summaries.agg(F.max("date").alias("_last")))
    until = F.least(F.date_sub(F.lead("date").over(own), 1), F.date_add("date", days - 1), "_last")
    spans = summaries.crossJoin(last).withColumn("_until", until)
    filled = spans.withColumn("_at", F.explode(F.sequence("date", "_until")))
    own_day = F.col("_at") == F.col("date")
    filled = filled.select(
        "repo_name",
        F.col("_at").alias("date"),
        F.when(own_day, F.col("commits")).alias("commits"),
        F.when(own_day, F.col("authors")).alias("authors"),
    )
    window = Window.partitionBy("repo_name").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    return filled.select(
        "repo_name",
        "date",
        F.sum("commits").over(window).alias("commits"),
        F.hll_sketch_estimate(F.hll_union_agg("authors").over(window)).alias("contributors"),
    )
