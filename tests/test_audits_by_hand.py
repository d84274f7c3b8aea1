"""Audits, owner activity, touched periods, gaps and empty streams: expected rows worked out by hand."""

import datetime as dt

from rows import commits_df, stored_commit

from pushlake.operators import hours, periods
from pushlake.schemas import SILVER_SCHEMA
from pushlake.streaming import jobs as streaming

EARLY, LATE = "bronze/2025/07/10/12/data.json.gz", "bronze/2025/07/10/15/data.json.gz"


def _found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_touched_periods_pool_month_numbers(spark):
    stored = commits_df(spark, [stored_commit(day=dt.date(2023, 2, 1)), stored_commit(day=dt.date(2024, 7, 9))])
    undated = list(stored_commit(key="u"))
    undated[1] = undated[15] = undated[16] = undated[17] = None
    added = commits_df(spark, [stored_commit(day=dt.date(2025, 7, 10)), stored_commit(day=dt.date(2025, 7, 10), key="x"), tuple(undated)])
    assert _found(periods.touched_periods(added, stored)) == [
        ("day", 2025, 7, 10), ("month", 2023, 7, None), ("month", 2024, 7, None), ("month", 2025, 7, None)
    ]


def test_gaps_name_what_the_local_store_has_instead(spark):
    def path(store, hour, end=""):
        root = "file:///lake" if store == "local" else "s3a://archive"
        return f"{root}/bronze/2025/07/10/{hour:02d}/data.json.gz{end}", store

    landed = dt.datetime(2025, 7, 11)
    listed = [
        (*path("local", 0), 10), (*path("local", 1), 0), (*path("object", 1), 7), (*path("local", 2, ".tmp"), 5),
        (*path("object", 2), 0), (*path("object", 3), 9), (*path("local", 1, ".tmp"), 5),
    ]
    files = spark.createDataFrame([(*f, landed) for f in listed], "path string, store string, size_bytes long, modified_at timestamp")
    hour = dt.datetime(2025, 7, 10)
    assert _found(hours.gap_backfill(files, "2025-07-10 00:00:00", "2025-07-10 04:00:00")) == [
        (hour.replace(hour=1), "empty", path("object", 1)[0]),
        (hour.replace(hour=2), "partial", None),
        (hour.replace(hour=3), "absent", path("object", 3)[0]),
        (hour.replace(hour=4), "absent", None),
    ]


def test_hourly_volume_counts_pushes_and_repositories(spark):
    rows = [stored_commit(event_id=e, repo=r, hour=h, key=k) for e, r, h, k in
            [(1, "org/a", 9, "1"), (1, "org/a", 9, "2"), (2, "org/b", 9, "3"), (3, "org/b", 10, "4")]]
    hour = dt.datetime(2025, 7, 10)
    assert _found(streaming.hourly_volume(commits_df(spark, rows))) == [(hour.replace(hour=10), 1, 1, 1), (hour.replace(hour=9), 3, 2, 2)]
