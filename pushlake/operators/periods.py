"""Keys already stored, and the report periods new commits touch.

Incremental loads insert only (event_id, commit_sha) keys the stored table
lacks, compared null-safely; Spark plans ``<=>`` keys as an ordinary hash or
sort-merge join. Reports are not additive (maxima, ranks, buckets, distinct
counts), so each touched period is recomputed whole: a UTC day for the daily
reports, and a month number in every stored year for the monthly report,
because that report pools month numbers across years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlake.functions.columns import null_safe_key_match
from pushlake.schemas import SILVER_KEY
from pushlake.session import materialize
from pushlake.sources.tables import broadcast_if_small


def unseen_commits(new: DataFrame, stored: DataFrame, key: list[str] = SILVER_KEY) -> DataFrame:
    """Rows of ``new`` whose key matches no stored row, null keys equal.

    Removing duplicates has dealt rows to tasks by the first column of the key.
    Only that one is compared with ``=``, which leaves them there; the others are
    compared as ranges of one value, or rows would be shuffled again. The few
    stored keys with a null are compared after that.
    """
    stored_keys = stored.select(*[F.col(k).alias("_s_" + k) for k in key])
    equal = [new[key[0]] == stored_keys["_s_" + key[0]]]
    equal += [new[k].between(stored_keys["_s_" + k], stored_keys["_s_" + k]) for k in key[1:]]
    unseen = new.join(stored_keys, equal, "left_anti")
    has_null = F.greatest(*[F.col("_s_" + k).isNull() for k in key])
    with_null = broadcast_if_small(materialize(stored_keys.where(has_null).distinct()))
    cond = null_safe_key_match([unseen[k] for k in key], [with_null["_s_" + k] for k in key])
    return unseen.join(with_null, cond, "left_anti")


def merge_new_commits(new: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows an insert-only merge adds: new keys, once each."""
    return unseen_commits(new, stored)


def touched_periods(added: DataFrame, stored: DataFrame) -> DataFrame:
    """Report periods to rebuild after ``added`` rows join ``stored``.

    kind 'day': each UTC date of an added row. kind 'month': each (year, month)
    whose month number some added row has, for every year present in either
    table. Years expand to their twelve months and are semi-joined to the
    touched month numbers, which is at most twelve rows per year.
    """
    dated = added.where(F.col("created_at").isNotNull())
    days = dated.select(
        F.lit("day").alias("kind"), "year", "month", "day"
    ).distinct()
    months = dated.select("month").distinct()
    years = (
        stored.select("year")
        .unionByName(dated.select("year"))
        .where(F.col("year").isNotNull())
        .distinct()
    )
    year_months = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    month_rows = year_months.join(months, "month", "left_semi").select(
        F.lit("month").alias("kind"),
        "year",
        "month",
        F.lit(None).cast("int").alias("day"),
    )
    return days.unionByName(month_rows)


def narrow_to_key_range(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows whose event id lies in the id range of a push day of ``new`` (or is null).

    Only such rows can share a key with ``new``, so comparing against them is
    exact; ids grow with time, so on a large table Parquet statistics skip
    almost every row group. Each push day has a range of its own: a late event
    adds its own few ids instead of widening the range back to its day. The
    ranges are one small aggregate with a row per calendar day.
    """
    ranges = (
        new.groupBy("year", "month", "day")
        .agg(
            F.min("event_id").alias("lo"),
            F.max("event_id").alias("hi"),
            F.max(F.col("event_id").isNull().cast("int")).alias("nulls"),
        )
        .collect()
    )
    joined: list[list[int]] = []
    for lo, hi in sorted((r["lo"], r["hi"]) for r in ranges if r["lo"] is not None):
        if joined and lo <= joined[-1][1] + 1:
            joined[-1][1] = max(hi, joined[-1][1])
        else:
            joined.append([lo, hi])
    keep = F.lit(False)
    for lo, hi in joined:
        keep = keep | F.col("event_id").between(lo, hi)
    if any(r["nulls"] for r in ranges):
        keep = keep | F.col("event_id").isNull()
    return stored.where(keep)
