"""Jobs that change stored commits, in different orders and with stops: reports always equal a full recomputation."""

import datetime as dt

import pytest
from rows import commit_entry, commits_df, event, events_df, stored_commit

from pushlake.operators import cleaning
from pushlake.plans import cycle, jobs, repair
from pushlake.plans.rebuild import rebuild_touched_reports
from pushlake.schemas import DAY_PARTITIONS, SILVER_COLUMNS
from pushlake.session import work_dir
from pushlake.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _assert_reports_current(spark, silver, gold):
    commits = tables.read_silver(spark, silver)
    for name in jobs.REPORTS:
        assert _rows(jobs.read_report(spark, gold, name)) == _rows(jobs.compute_report(name, commits)), name


@pytest.fixture
def lake_dir(spark):
    """A commit table over two months and years with its reports."""
    base = work_dir(spark, "lake")
    days = [dt.date(y, m, d) for y in (2024, 2025) for m in (6, 7) for d in (3, 4)]
    people = ("Kim Lee", "Ada Moe")
    seed = commits_df(spark, [stored_commit(author=a, day=d, event_id=d.day) for a in people for d in days])
    tables.replace_table(seed, f"{base}/commits", DAY_PARTITIONS)
    jobs.refresh_gold(seed, f"{base}/gold", create=True)
    return base


def _events(spark, day, key, year=2025):
    return events_df(
        spark, [event(key, created_at=f"{year}-07-{day:02d}T12:00:00Z", commits=[commit_entry(key, name=f"Person {key}")])]
    )


def test_reports_after_the_commit_job_ran_alone(spark, lake_dir):
    silver, gold = f"{lake_dir}/commits", f"{lake_dir}/gold"
    first = jobs.refresh_silver(_events(spark, 5, "50"), silver)
    rebuild_touched_reports(spark, silver, gold, first.where("event_id = 50"))
    _assert_reports_current(spark, silver, gold)
    # Two jobs change July without a report job after them: one adds, one replaces the table.
    jobs.append_silver(_events(spark, 4, "51", year=2024), silver)
    jobs.refresh_silver(_events(spark, 9, "52"), silver)
    new = jobs.refresh_silver(_events(spark, 6, "53"), silver).where("event_id = 53")
    rebuild_touched_reports(spark, silver, gold, new)
    consistency = jobs.read_report(spark, gold, "contributor_consistency")
    expected = jobs.compute_report("contributor_consistency", tables.read_silver(spark, silver))
    assert _rows(consistency) == _rows(expected)
    assert consistency.where("month = 7").count() == 8


def _twice_stored(spark, silver):
    """Rows stored twice: as they are, with another name, and under another day."""
    stored = tables.read_silver(spark, silver)
    again = [tuple(r) for r in stored.where("year = 2025").collect()]
    moved = list(stored.where("year = 2024 AND month = 6 AND day = 4").first())
    at = SILVER_COLUMNS.index
    moved[at("created_at")], moved[at("day")] = dt.datetime(2024, 6, 2, 8), 2
    other = list(again[0])
    other[at("author_name")] = "A. Person"
    alone = stored_commit(day=dt.date(2024, 8, 9), event_id=None, key="x")
    later = stored_commit(day=dt.date(2024, 8, 10), event_id=None, key="x")
    undated = list(stored_commit(event_id=7, key="undated"))
    for c in ("created_at", "year", "month", "day"):
        undated[at(c)] = None
    extra = commits_df(spark, [*again, tuple(moved), tuple(other), alone, later, tuple(undated), tuple(undated)])
    tables.append_table(extra, silver, DAY_PARTITIONS)


def test_a_repair_leaves_one_row_per_commit(spark, lake_dir):
    silver, gold, state = f"{lake_dir}/commits", f"{lake_dir}/gold", f"{lake_dir}/state"
    _twice_stored(spark, silver)
    jobs.refresh_gold(tables.read_silver(spark, silver), gold, create=True)
    expected = _rows(cleaning.dedupe_commits(tables.read_silver(spark, silver)))
    assert _rows(repair.repair_commit_table(spark, silver, gold, state)) == expected
    _assert_reports_current(spark, silver, gold)
    files = sorted(spark.read.parquet(silver).inputFiles())
    assert _rows(repair.repair_commit_table(spark, silver, gold, state)) == expected
    assert sorted(spark.read.parquet(silver).inputFiles()) == files


@pytest.mark.parametrize("step", ["replace_partitions", "empty_partitions", "rebuild_touched_reports"])
def test_a_repair_that_stops_is_finished_by_the_next(spark, lake_dir, monkeypatch, step):
    silver, gold, state = f"{lake_dir}/commits", f"{lake_dir}/gold", f"{lake_dir}/state"
    _twice_stored(spark, silver)
    jobs.refresh_gold(tables.read_silver(spark, silver), gold, create=True)
    expected = cleaning.dedupe_commits(tables.read_silver(spark, silver)).collect()

    def stop(*args):
        if step == "replace_partitions":  # in the middle: one day is lost, none is replaced
            tables.empty_partitions(spark, silver, repair.SILVER_SCHEMA, DAY_PARTITIONS, [(2025, 7, 3)])
        raise RuntimeError("stopped")

    monkeypatch.setattr(repair, step, stop)
    with pytest.raises(RuntimeError, match="stopped"):
        repair.repair_commit_table(spark, silver, gold, state)
    monkeypatch.undo()
    # Another job stores a commit before the repair goes on.
    later = commits_df(spark, [stored_commit(day=dt.date(2025, 7, 4), event_id=99, key="later")])
    tables.append_table(later, silver, DAY_PARTITIONS)
    final = repair.repair_commit_table(spark, silver, gold, state)
    assert _rows(final) == sorted([*map(tuple, expected), *map(tuple, later.collect())], key=repr)
    _assert_reports_current(spark, silver, gold)


def test_a_replay_in_steps_of_any_size_ends_alike(spark, lake_dir):
    hours = [
        events_df(
            spark,
            [
                event("60", created_at="2025-07-08T10:00:00Z", repo=repo, commits=[commit_entry("s")], source_file=file),
                event(key, created_at=f"2025-07-0{key[-1]}T10:00:00Z", commits=[commit_entry(key)], source_file=file),
            ],
        )
        for key, repo, file in [("61", "org/c", "f1"), ("62", "org/a", "f2"), ("63", "org/b", "f3"), ("64", "org/d", "f4")]
    ]
    archive = hours[0]
    for more in hours[1:]:
        archive = archive.unionByName(more)
    start = tables.read_silver(spark, f"{lake_dir}/commits")
    expected = _rows(start.unionByName(cleaning.silver_commits(archive)))
    for sizes in ([2, 1], [4]):
        base = work_dir(spark, "replay")
        silver, gold = f"{base}/commits", f"{base}/gold"
        tables.replace_table(start, silver, DAY_PARTITIONS)
        jobs.refresh_gold(start, gold, create=True)
        for size in sizes[:-1]:
            cycle.replay_hours(spark, archive, silver, gold, base, size, max_steps=1)
        assert _rows(cycle.replay_hours(spark, archive, silver, gold, base, sizes[-1])) == expected
        _assert_reports_current(spark, silver, gold)
