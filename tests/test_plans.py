"""Plan shape: what Spark actually runs for the heavy queries.

Executed (adaptive, final) plans are inspected after the query has run.
"""

import datetime as dt
import re

import pytest
from rows import commit_entry, commits_df, event, events_df, stored_commit

from pushlake.operators import cleaning, periods
from pushlake.plans import lake
from pushlake.plans.rebuild import day_list, on_days
from pushlake.schemas import DAY_PARTITIONS
from pushlake.session import work_dir
from pushlake.sources import tables


def final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("+- == Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["repo_health", "top_branches_daily", "top_repos_monthly"])
def test_top_k_is_limited_before_the_shuffle(spark, data_dir, name):
    plan = final_plan(getattr(lake, name)(spark, str(data_dir / "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "name",
    ["repo_health", "branch_activity", "contributor_consistency", "contributor_consistency_by_year"],
)
def test_reports_read_the_commits_once(spark, data_dir, name):
    plan = final_plan(getattr(lake, name)(spark, str(data_dir / "sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_branches_of_one_day_are_sorted_in_several_tasks(spark, data_dir):
    plan = final_plan(lake.branch_activity(spark, str(data_dir / "sf0.01")))
    ranked = [line for line in plan.split("\n") if "Window [row_number()" in line and "_place" in line]
    assert ranked and all(re.search(r"windowspecdefinition\(date#\d+, commit_count#\d+L,", line) for line in ranked)


@pytest.mark.parametrize("name", ["cleaning_audit", "quarantine_rejects", "silver_commits"])
def test_archive_jobs_read_the_archive_once(spark, data_dir, name):
    plan = final_plan(getattr(lake, name)(spark, str(data_dir / "sf0.01")))
    assert plan.count("FileScan parquet") <= 1


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = final_plan(lake.repo_daily_activity(spark, str(data_dir / "sf0.01")))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "commit_message" not in schema and "head_sha" not in schema
    assert "PushedFilters: [IsNotNull(author_name), IsNotNull(author_email)" in plan


def test_touched_days_prune_partitions(spark):
    path = work_dir(spark, "silver")
    rows = [stored_commit(key=f"k{d}", day=dt.date(2025, 5, d)) for d in range(1, 9)]
    tables.replace_table(commits_df(spark, rows), path, DAY_PARTITIONS)
    df = on_days(tables.read_silver(spark, path), [(2025, 5, 3), (2025, 5, 4)])
    plan = final_plan(df)
    assert "day#" in plan and "IN (3,4)" in plan
    assert df.count() == 2


def test_no_python_evaluation_in_reports(spark, data_dir):
    for name in ["silver_commits", "repo_health", "branch_activity", "contributor_consistency"]:
        plan = final_plan(getattr(lake, name)(spark, str(data_dir / "sf0.01")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_new_commits_are_shuffled_once_to_find_those_not_stored(spark, data_dir):
    root = str(data_dir / "sf0.01")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        new = cleaning.silver_commits(lake.archive_events(spark, root))
        plan = final_plan(periods.unseen_commits(new, lake.commit_history(spark, root)))
    finally:
        spark.conf.set(setting, usual)
    # Once for the new commits, once for the stored keys.
    assert plan.count("Exchange hashpartitioning") == 2


def test_commits_of_a_push_stay_together(spark):
    pushes = [
        event(str(n), repo=f"org/{n}", commits=[commit_entry(f"{n}-{c}") for c in range(20)]) for n in range(50)
    ]
    new = cleaning.silver_commits(events_df(spark, pushes))
    stored = commits_df(spark, [stored_commit(event_id=7, key="seed")])
    ids = [r[0] for r in periods.unseen_commits(new, stored).select("event_id").collect()]
    changes = sum(a != b for a, b in zip(ids, ids[1:]))
    assert len(ids) == 1000 and changes == 49


def test_unseen_commits_compare_null_keys_as_equal(spark):
    keys = "event_id long, commit_sha string"
    new = spark.createDataFrame([(None, "a"), (None, "b"), (1, None), (2, None), (None, None), (3, "c"), (4, "c")], keys)
    stored = spark.createDataFrame([(None, "a"), (1, None), (None, None), (3, "c"), (3, "c")], keys)
    found = {tuple(r) for r in periods.unseen_commits(new, stored).collect()}
    assert found == {(None, "b"), (2, None), (4, "c")}


def test_rows_without_a_whole_day_touch_no_report(spark):
    rows = spark.createDataFrame([(2025, 5, 1), (2025, 5, 1), (2025, None, None), (2025, 5, None), (None, 5, 1)], "year int, month int, day int")
    assert day_list(rows) == [(2025, 5, 1)]
