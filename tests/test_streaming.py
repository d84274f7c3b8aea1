"""Streaming jobs: stop and restart over newly landed hours, end equal to batch."""

from pyspark.sql import functions as F
from rows import commit_entry, commits_df, event, events_df, stored_commit

from pushlake.operators import cleaning
from pushlake.plans import jobs
from pushlake.schemas import DAY_PARTITIONS, SILVER_COLUMNS
from pushlake.session import work_dir
from pushlake.sources import tables
from pushlake.streaming import jobs as streaming


def _file(day, hour):
    return f"bronze/2025/07/{day:02d}/{hour:02d}/data.json.gz"


def _phases():
    first = [
        event("1", created_at="2025-07-10T10:05:00Z", commits=[commit_entry("a"), commit_entry("b")],
              source_file=_file(10, 10)),
        event("2", created_at="2025-07-10T10:50:00Z", repo="org/zeta", commits=[commit_entry("c")],
              source_file=_file(10, 11)),
        event("3", type_="WatchEvent", commits=None, source_file=_file(10, 11)),
    ]
    second = [
        event("2", created_at="2025-07-10T10:50:00Z", repo="org/alpha", commits=[commit_entry("c")],
              source_file=_file(11, 9)),
        event("1", created_at="2025-07-10T10:05:00Z", commits=[commit_entry("a")],
              source_file=_file(11, 9)),
        event("4", created_at="2025-07-09T23:59:00Z", commits=[commit_entry("d")],
              source_file=_file(11, 10)),
        event("abc", created_at="2025-07-11T10:00:00Z", commits=[commit_entry("e")],
              source_file=_file(11, 10)),
    ]
    return first, second


def _rows(df):
    return sorted((tuple(r) for r in df.select(*SILVER_COLUMNS).collect()), key=repr)


def test_streamed_activity_equals_batch(spark):
    from pushlake.operators import reports

    src = work_dir(spark, "commit-files")
    rows = [stored_commit(author=f"Dev {i % 3}", event_id=i, key=f"k{i}") for i in range(9)]
    df = commits_df(spark, rows)
    df.where(F.col("event_id") < 5).write.mode("append").parquet(src)
    state = work_dir(spark, "activity")
    streaming.stream_repo_daily_activity(spark, src, state, max_files_per_trigger=1)
    df.where(F.col("event_id") >= 5).write.mode("append").parquet(src)
    out = streaming.stream_repo_daily_activity(spark, src, state, max_files_per_trigger=1)
    expected = reports.repo_daily_activity(df)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_replay_by_hour_resumes_and_matches_incremental(spark):
    from pushlake.plans import cycle

    first, second = _phases()
    every = events_df(spark, first + second)
    state = work_dir(spark, "replay")
    silver, gold = f"{state}/commits", f"{state}/gold"
    seed = commits_df(spark, [stored_commit(event_id=100 + i, key=f"seed{i}") for i in range(4)])
    tables.replace_table(seed, silver, DAY_PARTITIONS)
    jobs.refresh_gold(tables.read_silver(spark, silver), gold, create=True)
    early = every.where(F.col("source_file") < _file(11, 9))
    cycle.replay_hours(spark, early, silver, gold, state)
    final = cycle.replay_hours(spark, every, silver, gold, state)
    new = cleaning.silver_commits(every)
    assert _rows(final) == sorted(_rows(seed) + _rows(new), key=repr)
    for name in jobs.REPORTS:
        stored = jobs.read_report(spark, gold, name)
        expected = jobs.compute_report(name, final)
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(
            map(tuple, expected.collect()), key=repr
        ), name
