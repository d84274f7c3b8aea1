"""The incremental merge when keys are replaced repeatedly and when runs stop half-way."""

import pytest
from rows import commit_entry, commits_df, event, events_df, stored_commit

from pushlake.operators import cleaning, marks
from pushlake.plans import jobs
from pushlake.plans.rebuild import rebuild_touched_reports
from pushlake.schemas import DAY_PARTITIONS, SILVER_COLUMNS, SILVER_KEY
from pushlake.session import materialize, work_dir
from pushlake.sources import tables
from pushlake.streaming import merge


def _delivery(spark, repo, day=10):
    row = event("5", repo=repo, created_at=f"2025-07-{day:02d}T12:00:00Z", commits=[commit_entry("a")])
    return events_df(spark, [row])


def _rows(df):
    return sorted((tuple(r) for r in df.select(*SILVER_COLUMNS).collect()), key=repr)


@pytest.fixture
def table(spark):
    """A commit table with one row from before the job, and the job's own folders."""
    base = work_dir(spark, "merge")
    seed = commits_df(spark, [stored_commit(event_id=1, key="seed")])
    tables.replace_table(seed, f"{base}/commits", DAY_PARTITIONS)
    return base


def test_a_key_replaced_several_times_stays_one_row(spark, table):
    deliveries = [_delivery(spark, repo) for repo in ("org/d", "org/c", "org/b", "org/a")]
    for batch in deliveries:
        merge.merge_batch(
            materialize(cleaning.silver_commits(batch)), f"{table}/commits", owned_path=f"{table}/owned"
        )
    everything = deliveries[0]
    for batch in deliveries[1:]:
        everything = everything.union(batch)
    stored = tables.read_silver(spark, f"{table}/commits").where("event_id = 5")
    assert _rows(stored) == _rows(cleaning.silver_commits(everything))
    assert stored.first()["repo_name"] == "org/a"


def test_a_stop_between_recording_the_key_and_writing_the_row(spark, table, monkeypatch):
    batch = materialize(cleaning.silver_commits(_delivery(spark, "org/c")))
    append = merge.append_table

    def stop(df, path, partitions):
        if path.endswith("commits"):
            raise RuntimeError("stopped")
        append(df, path, partitions)

    monkeypatch.setattr(merge, "append_table", stop)
    with pytest.raises(RuntimeError):
        merge.merge_batch(batch, f"{table}/commits", owned_path=f"{table}/owned")
    monkeypatch.undo()
    for repo in ("org/c", "org/b", "org/a"):
        again = materialize(cleaning.silver_commits(_delivery(spark, repo)))
        merge.merge_batch(again, f"{table}/commits", owned_path=f"{table}/owned")
    stored = tables.read_silver(spark, f"{table}/commits").where("event_id = 5")
    assert [r["repo_name"] for r in stored.collect()] == ["org/a"]


def test_a_stop_before_the_rebuild_leaves_no_stale_report(spark, table):
    silver, gold = f"{table}/commits", f"{table}/gold"
    steps = [("org/c", 12, "0"), ("org/b", 14, "1")]  # the second delivery moves the commit to another day
    jobs.refresh_gold(tables.read_silver(spark, silver), gold, create=True)
    for repo, day, batch_id in steps:
        new = materialize(cleaning.silver_commits(_delivery(spark, repo, day)))
        journal = f"{table}/removed_days/{batch_id}"
        if batch_id == "1":  # a first run that ends after the merge
            new = materialize(new.replace("org/b", "org/a", "repo_name"))
            merge.merge_batch(new, silver, journal=journal)
        merge.merge_batch(new, silver, journal=journal)
        rebuild_touched_reports(spark, silver, gold, merge.changed_days(new, journal))
    final = tables.read_silver(spark, silver)
    assert final.count() == 2
    for name in jobs.REPORTS:
        stored = sorted(map(tuple, jobs.read_report(spark, gold, name).collect()), key=repr)
        assert stored == sorted(map(tuple, jobs.compute_report(name, final).collect()), key=repr), name


def test_a_load_without_rejects_leaves_an_empty_quarantine(spark, table):
    stored = jobs.write_quarantine(_delivery(spark, "org/a"), f"{table}/quarantine")
    assert stored.columns == jobs.QUARANTINE_SCHEMA_COLUMNS and stored.count() == 0


def test_a_late_event_does_not_widen_the_searched_ids(spark):
    from pushlake.operators.periods import narrow_to_key_range

    import datetime as dt

    stored = commits_df(spark, [stored_commit(event_id=i, key=f"s{i}") for i in (3, 500, 1000)])
    new = commits_df(
        spark,
        [
            stored_commit(event_id=3, key="late", day=dt.date(2025, 6, 1)),
            stored_commit(event_id=999, key="n1"),
            stored_commit(event_id=1001, key="n2"),
        ],
    )
    assert sorted(r["event_id"] for r in narrow_to_key_range(stored, new).collect()) == [3, 1000]


def test_only_possible_matches_are_compared(spark, table, monkeypatch):
    """A batch is never broadcast by an estimate of its size; null keys find their partners."""
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    new = [stored_commit(event_id=i, key=f"k{i}") for i in range(2, 200)]
    batch = materialize(commits_df(spark, [stored_commit(event_id=None, key="seed"), *new]))
    merge.merge_batch(batch, f"{table}/commits")
    monkeypatch.setattr(merge, "materialize", recorded)
    result = merge.merge_batch(batch, f"{table}/commits")
    assert result.added.count() == 0 and tables.read_silver(spark, f"{table}/commits").count() == 200
    joins = [line for plan in plans for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert joins and all("_mark_row" in line for line in joins)
    others = commits_df(spark, [stored_commit(event_id=None, key="seed"), stored_commit(event_id=7, key="k7")])
    assert marks.may_match(batch, others, SILVER_KEY).count() == 2
