"""Invariants: stored schemas, unique keys, order- and partitioning-independence."""

from pyspark.sql import functions as F

from pushlake.operators import cleaning, reports
from pushlake.plans import jobs, lake
from pushlake.schemas import (
    BRANCH_ACTIVITY_TABLE_SCHEMA,
    CONTRIBUTOR_CONSISTENCY_SCHEMA,
    REPO_HEALTH_TABLE_SCHEMA,
    SILVER_SCHEMA,
)
from pushlake.session import work_dir


def _shape(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def test_stored_tables_keep_names_order_and_types(spark, data_dir):
    root = str(data_dir / "sf0.01")
    silver = lake.silver_create(spark, root)
    assert _shape(silver) == _shape(spark.createDataFrame([], SILVER_SCHEMA))
    gold = work_dir(spark, "gold")
    jobs.refresh_gold(lake.commit_history(spark, root), gold, create=True)
    for name, schema in [
        ("repo_health", REPO_HEALTH_TABLE_SCHEMA),
        ("branch_activity", BRANCH_ACTIVITY_TABLE_SCHEMA),
        ("contributor_consistency", CONTRIBUTOR_CONSISTENCY_SCHEMA),
    ]:
        stored = jobs.read_report(spark, gold, name)
        assert _shape(stored) == _shape(spark.createDataFrame([], schema)), name


def test_commit_keys_are_unique(spark, data_dir):
    silver = lake.silver_commits(spark, str(data_dir / "odd"))
    keys = silver.select(F.coalesce(F.col("event_id").cast("string"), F.lit("<null>")), "commit_sha")
    assert silver.count() == keys.distinct().count()


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cleaning_ignores_input_order_and_partitioning(spark, data_dir):
    events = lake.archive_events(spark, str(data_dir / "odd"))
    a = cleaning.silver_commits(events)
    b = cleaning.silver_commits(events.repartition(7, "source_file").sortWithinPartitions(F.rand(3)))
    c = cleaning.silver_commits(events.union(events).coalesce(1))
    assert _bag(a) == _bag(b) == _bag(c)


def test_reports_ignore_input_partitioning(spark, data_dir):
    commits = lake.commit_history(spark, str(data_dir / "odd"))
    shuffled = commits.repartition(5, "author_email")
    for fn in (reports.repo_health, reports.branch_activity, reports.contributor_consistency):
        assert _bag(fn(commits)) == _bag(fn(shuffled)), fn.__name__


def test_health_scores_are_bounded(spark, data_dir):
    scored = lake.normalized_activity(spark, str(data_dir / "sf0.01"))
    out = scored.agg(F.min("health_score"), F.max("health_score")).first()
    assert 0 < out[0] and out[1] <= 100
    tops = scored.where(F.col("commit_count") == F.col("max_commits"))
    assert tops.where(F.col("normalized_commit_count") != 100).count() == 0


def test_repeating_input_records_changes_nothing(spark, data_dir):
    events = lake.archive_events(spark, str(data_dir / "sf0.01"))
    once = cleaning.silver_commits(events)
    twice = cleaning.silver_commits(events.unionByName(events.sample(0.3, seed=5)))
    assert _bag(once) == _bag(twice)
