"""Decoding raw lines, landing bronze hours and the three table write modes."""

import datetime as dt
import json

from pyspark.sql import functions as F
from rows import commits_df, stored_commit

from pushlake.plans import jobs
from pushlake.schemas import DAY_PARTITIONS
from pushlake.session import work_dir
from pushlake.sources import tables

# Made-up archive lines, including deliberately broken and mistyped records.
GOOD = {
    "id": "11",
    "type": "PushEvent",
    "actor": {"id": 5, "login": "kim"},
    "repo": {"id": "3", "name": "org/app", "url": "u"},
    "payload": {"ref": "refs/heads/main", "head": "h", "before": "b",
                "commits": [{"sha": "s1", "author": {"name": "Kim", "email": "k@example.com"},
                             "message": "café", "url": "c1"}]},
    "created_at": "2025-07-10T12:00:00Z",
    "public": True,
}


def lines_df(spark, texts):
    rows = [("bronze/2025/07/10/12/data.json.gz", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def test_raw_lines_rebuild_keeps_only_decodable_pushes(spark):
    number_id = dict(GOOD, id=40000000001)
    object_commits = dict(GOOD, id="13", payload=dict(GOOD["payload"], commits={"sha": "s9"}))
    texts = [json.dumps(GOOD), json.dumps(GOOD), "not json", json.dumps(number_id),
             json.dumps(object_commits)]
    path = work_dir(spark, "silver")
    out = jobs.rebuild_silver_from_lines(lines_df(spark, texts), path).collect()
    assert sorted(r.event_id for r in out) == [11, 40000000001]


def _day_rows(day, n, tag):
    return [stored_commit(day=day, event_id=i, key=f"{tag}{day}{i}") for i in range(n)]


def test_write_modes(spark):
    d1, d2 = dt.date(2025, 7, 1), dt.date(2025, 7, 2)
    start = commits_df(spark, _day_rows(d1, 3, "old") + _day_rows(d2, 2, "old"))
    new = commits_df(spark, _day_rows(d2, 4, "new"))
    empty = new.where(F.lit(False))

    def fresh():
        p = work_dir(spark, "silver")
        tables.replace_table(start, p, DAY_PARTITIONS)
        return p

    def per_day(p):
        return {r.day: r["count"] for r in tables.read_silver(spark, p).groupBy("day").count().collect()}

    p = fresh()
    tables.replace_table(new, p, DAY_PARTITIONS)
    assert per_day(p) == {2: 4}
    p = fresh()
    tables.append_table(new, p, DAY_PARTITIONS)
    assert per_day(p) == {1: 3, 2: 6}
    p = fresh()
    tables.replace_partitions(new, p, DAY_PARTITIONS)
    assert per_day(p) == {1: 3, 2: 4}
    tables.replace_partitions(empty, p, DAY_PARTITIONS)
    assert per_day(p) == {1: 3, 2: 4}
    tables.empty_partitions(spark, p, tables.read_silver(spark, p).schema, DAY_PARTITIONS, [(2025, 7, 1)])
    assert per_day(p) == {2: 4}


def test_merge_inserts_new_keys_once(spark):
    d = dt.date(2025, 7, 1)
    p = work_dir(spark, "silver")
    first = commits_df(spark, _day_rows(d, 3, "k"))
    jobs.merge_silver(first, p)
    both = commits_df(spark, _day_rows(d, 5, "k"))
    assert jobs.merge_silver(both, p).count() == 5
    assert jobs.merge_silver(both, p).count() == 5


def test_day_scan_prunes_partitions(spark):
    p = work_dir(spark, "silver")
    rows = _day_rows(dt.date(2025, 5, 1), 2, "a") + _day_rows(dt.date(2025, 5, 9), 2, "b")
    tables.replace_table(commits_df(spark, rows), p, DAY_PARTITIONS)
    df = tables.scan_silver_days(tables.read_silver(spark, p), "2025-05-01", "2025-05-07")
    assert df.count() == 2
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def _write_archive_file(root, key, records):
    import gzip
    import os

    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        for r in records:
            f.write((r if isinstance(r, str) else json.dumps(r)) + "\n")
