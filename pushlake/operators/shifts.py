"""Lasting changes of a repository's daily commit rate.

A repository's days form a series. The day that best divides a stretch into two
with different means is found from its running total: the further this strays
from a straight line, the stronger the cut. Both sides are searched again until
no cut is strong enough.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlake.functions.columns import utc_date
from pushlake.operators.reports import exclude_bots

# A cut of a steady series reaches this strength rarely.
STRENGTH = 2.65


def strongest_cut(series: np.ndarray) -> tuple[int, float]:
    """After how many days a series of counts is best cut in two, and how strongly; the first day if equal."""
    n, total, squares = len(series), int(series.sum()), int((series * series).sum())
    spread = n * (n * squares - total * total)
    if n < 2 or not spread:
        return 0, 0.0
    stray = np.abs(n * np.cumsum(series)[:-1] - np.arange(1, n) * total)
    at = int(np.argmax(stray))
    return at + 1, int(stray[at]) ** 2 / spread


def find_cuts(series: np.ndarray, strength: float = STRENGTH) -> list[int]:
    """All days before which a series changes, in order."""
    cuts, stretches = [], [(0, len(series))]
    while stretches:
        start, end = stretches.pop()
        after, found = strongest_cut(series[start:end])
        if found > strength:
            cuts.append(start + after)
            stretches += [(start, start + after), (start + after, end)]
    return sorted(cuts)


def activity_shifts(commits: DataFrame, strength: float = STRENGTH) -> DataFrame:
    """The days on which a repository's commits per day changed for good, and the means before and after.

    Every series runs from the repository's first day to the latest day of the
    whole table, with 0 where nothing happened. A commit counts once however
    often it is stored; automation and rows without a push time or repository
    don't count. A series has a number per day, so each repository's fits a row.
    """
    days = (
        exclude_bots(commits)
        .where("created_at IS NOT NULL AND repo_name IS NOT NULL")
        .select("repo_name", utc_date("created_at").alias("date"), "event_id", "commit_sha")
        .distinct()
        .groupBy("repo_name", "date")
        .agg(F.count("*").alias("n"))
    )
    last = days.agg(F.max("date").alias("last"))
    series = days.groupBy("repo_name").agg(F.collect_list(F.struct("date", "n")).alias("days")).crossJoin(F.broadcast(last))

    @F.pandas_udf("array<struct<shift_date: date, mean_before: double, mean_after: double>>")
    def shifts(days: pd.Series, last: pd.Series) -> pd.Series:
        out = []
        for counts, end in zip(days, last):
            first = min(day["date"] for day in counts)
            values = np.zeros((end - first).days + 1, dtype=np.int64)
            for day in counts:
                values[(day["date"] - first).days] = day["n"]
            cuts = find_cuts(values, strength)
            means = [float(part.mean()) for part in np.split(values, cuts)]
            out.append(
                [
                    {"shift_date": first + dt.timedelta(days=cut), "mean_before": before, "mean_after": after}
                    for cut, before, after in zip(cuts, means, means[1:])
                ]
            )
        return pd.Series(out)

    return series.select("repo_name", F.inline(shifts("days", "last")))
