"""Sketch-based queries stay within their error bounds; author scores are sane.

Each approximate result is checked against the exact computation over the
same tables.
"""

import math

import pytest
from pyspark.sql import functions as F

from pushlake.operators import classifier, reports
from pushlake.plans import lake


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approx_distinct_contributors_within_bound(spark, data_dir, folder):
    root = str(data_dir / folder)
    exact = lake.repo_daily_activity(spark, root)
    est = lake.approx_repo_daily_activity(spark, root).select(
        F.col("repo_name").alias("e_repo"),
        F.col("date").alias("e_date"),
        F.col("commit_count").alias("e_commits"),
        "approx_contributors",
    )
    on = exact.repo_name.eqNullSafe(est.e_repo) & (exact.date == est.e_date)
    j = exact.join(est, on, "full_outer").collect()
    assert all(r.commit_count is not None and r.commit_count == r.e_commits for r in j)
    off = [
        r
        for r in j
        if abs(r.approx_contributors - r.contributor_count) > max(1, 0.15 * r.contributor_count)
    ]
    assert len(off) <= 0.01 * len(j)
    assert all(r.approx_contributors >= 1 for r in j)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approx_heavy_hitters_within_bound(spark, data_dir, folder):
    root = str(data_dir / folder)
    human = reports.exclude_bots(lake.commit_history(spark, root)).where(F.col("month").isNotNull())
    true = {(r.month, r.repo_name): r.n for r in human.groupBy("month", "repo_name").agg(F.count("*").alias("n")).collect()}
    total = {r.month: r.n for r in human.groupBy("month").agg(F.count("*").alias("n")).collect()}
    est = lake.approx_top_repos_monthly(spark, root).collect()
    listed = {(r.month, r.repo_name): r.est_commits for r in est}
    for (m, repo), n in true.items():
        if n > 0.05 * total[m]:
            assert (m, repo) in listed
    for (m, repo), e in listed.items():
        assert abs(e - true[(m, repo)]) <= 0.01 * total[m]
    months = [r.month for r in est]
    assert months == sorted(months)
    for m in total:
        rows = [r for r in est if r.month == m]
        assert len(rows) <= 20
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                if true[(m, b.repo_name)] > true[(m, a.repo_name)]:
                    assert true[(m, b.repo_name)] - true[(m, a.repo_name)] <= 0.02 * total[m]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approx_quartiles_are_near_exact_ranks(spark, data_dir, folder):
    root = str(data_dir / folder)
    activity = lake.repo_daily_activity(spark, root)
    counts = {}
    for r in activity.select("date", "commit_count").collect():
        counts.setdefault(r.date, []).append(r.commit_count)
    for r in lake.approx_daily_count_quantiles(spark, root).collect():
        values = sorted(counts[r.date])
        n = len(values)
        assert r.repos == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.date, q, got)
            assert min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_author_scores_cover_every_author(spark, data_dir, folder):
    root = str(data_dir / folder)
    commits = lake.commit_history(spark, root)
    scores, model = classifier.automation_author_scores(commits, lake.author_labels(spark, root))
    rows = scores.collect()
    emails = {r.author_email for r in commits.select("author_email").distinct().collect()} - {"unknown", None}
    assert {r.author_email for r in rows} == emails
    assert all(0.0 <= r.p_automation <= 1.0 for r in rows)
    assert all(r.is_automation == (r.p_automation >= 0.5) for r in rows)
    assert model.holdout_rows > 0.9 * model.train_rows
    assert model.holdout_auc >= 0.9


def test_labels_keep_the_latest_per_normalised_email(spark):
    import datetime as dt

    # Made-up labels: the same person written two ways, relabelled later.
    labels = spark.createDataFrame(
        [
            (" Bot@Example.COM", 0, "import", dt.datetime(2025, 6, 1)),
            ("bot@example.com ", 1, "triage", dt.datetime(2025, 6, 5)),
        ],
        "author_email string, is_automation int, labeled_by string, labeled_at timestamp",
    )
    (row,) = classifier.latest_labels(labels).collect()
    assert (row.author_email, row.label) == ("bot@example.com", 1.0)
