"""Contributor and push reports, audits of repeated rows: expected values worked out by hand."""

import datetime as dt
import random

from pushlake.operators import  reports


def _day(month, day=5, year=2025):
    return dt.date(year, month, day)


def test_positions_follow_reading_order_with_ties(spark):
    schema = "repo_name string, branch string, date date, commit_count long"
    rows = [("b", "x", _day(5), 5), ("a", "y", _day(5), 7), ("a", "x", _day(5), 7), ("a", "z", _day(5), 9), ("a", "x", _day(4), 1)]
    placed = reports.with_positions("branch_activity", spark.createDataFrame(rows, schema)).orderBy("position")
    assert [(r.position, r.date.month, r.repo_name, r.branch) for r in placed.collect()] == [
        (1, 4, "a", "x"), (2, 5, "a", "z"), (3, 5, "a", "x"), (4, 5, "a", "y"), (5, 5, "b", "x")
    ]
