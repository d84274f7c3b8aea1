"""Hand-worked cases: cleaning rules, bot rules, report thresholds and ties."""

import datetime as dt

import pytest
from rows import commit_entry, commits_df, event, events_df, sha, stored_commit

from pushlake.operators import cleaning, hours, reports

DAY = dt.date(2025, 7, 10)


def silver_of(spark, rows):
    return cleaning.silver_commits(events_df(spark, rows)).collect()


def test_non_pushes_and_empty_commit_lists_give_no_rows(spark):
    rows = [
        event("1", type_="WatchEvent", commits=[commit_entry("a")]),
        event("2", type_="pushevent", commits=[commit_entry("b")]),
        event("3", type_=None, commits=[commit_entry("c")]),
        event("4", commits=None),
        event("5", commits=[]),
        event("6", commits=[None]),
    ]
    assert silver_of(spark, rows) == []


def test_missing_required_fields_drop_but_junk_survives_as_null(spark):
    rows = [
        event(None, commits=[commit_entry("a")]),
        event("7", created_at=None, commits=[commit_entry("b")]),
        event("8", commits=[commit_entry(None)]),
        event("abc", commits=[commit_entry("c")]),
        event("9", created_at="junk", commits=[commit_entry("d")]),
    ]
    out = {r.commit_sha: r for r in silver_of(spark, rows)}
    assert set(out) == {sha("c"), sha("d")}
    assert out[sha("c")].event_id is None
    assert out[sha("d")].created_at is None and out[sha("d")].year is None


def test_duplicate_keys_collapse_but_same_sha_under_two_ids_stays(spark):
    c = commit_entry("x")
    rows = [event("1", commits=[c]), event("1", commits=[c]), event("2", commits=[c])]
    out = silver_of(spark, rows)
    assert sorted(r.event_id for r in out) == [1, 2]


def test_survivor_of_differing_rows_is_the_smallest(spark):
    rows = [
        event("1", repo="org/zeta", commits=[commit_entry("x")]),
        event("1", repo="org/alpha", commits=[commit_entry("x")]),
    ]
    (only,) = silver_of(spark, rows)
    assert only.repo_name == "org/alpha"


@pytest.mark.parametrize(
    "ref, expected",
    [
        ("refs/heads/feat/x", "feat/x"),
        ("refs/tags/v1", "refs/tags/v1"),
        (None, "unknown"),
        ("refs/heads/refs/heads/x", "refs/heads/x"),
    ],
)
def test_branch_prefix(spark, ref, expected):
    (row,) = silver_of(spark, [event("1", ref=ref, commits=[commit_entry("a")])])
    assert row.ref == expected


def test_text_normalisation_and_derived_columns(spark):
    entries = [
        commit_entry("a", email=" Kim@Example.COM ", message=None),
        commit_entry("b", message="  "),
        commit_entry("c", message="a\n"),
        commit_entry("d", name=" Kim\tLee ", message="e\u0301😀"),
    ]
    rows = [
        event("1", repo=" org/app ", commits=entries),
        event("2", repo="solo", commits=[commit_entry("e")]),
        event("3", repo=None, commits=[commit_entry("f")]),
        event("4", created_at="2025-07-10T23:30:00-0500", commits=[commit_entry("g")]),
    ]
    out = {r.commit_sha: r for r in silver_of(spark, rows)}
    assert out[sha("a")].author_email == "kim@example.com"
    assert out[sha("a")].commit_message == "No message"
    assert out[sha("a")].commit_message_length == 10
    assert out[sha("b")].commit_message_length == 0
    assert out[sha("c")].commit_message_length == 2
    assert out[sha("d")].author_name == "Kim\tLee"
    assert out[sha("d")].commit_message_length == 3
    assert out[sha("a")].repo_name == "org/app" and out[sha("a")].repo_owner == "org"
    assert out[sha("e")].repo_owner == "solo"
    assert out[sha("f")].repo_owner is None
    assert (out[sha("g")].year, out[sha("g")].month, out[sha("g")].day) == (2025, 7, 11)


@pytest.mark.parametrize(
    "text, parsed",
    [
        ("2025-07-10T12:00:00Z", True),
        ("2025-07-10T12:00:00+05", True),
        ("2025-07-10T12:00:00+0530", True),
        ("2025-07-10T12:00:00+05:30", False),
        ("2025-07-10T12:00:00.250Z", False),
        ("2025-07-10 12:00:00", False),
        ("junk", False),
    ],
)
def test_push_time_shapes(spark, text, parsed):
    (row,) = silver_of(spark, [event("1", created_at=text, commits=[commit_entry("a")])])
    assert (row.created_at is not None) == parsed


@pytest.mark.parametrize(
    "name, email, kept",
    [
        ("renovate[bot]", "dev@example.com", False),
        ("GitHub Actions", "dev@example.com", False),
        ("Mira Abbott", "dev@example.com", False),
        ("github-actions", "dev@example.com", True),
        ("unknown", "dev@example.com", True),
        ("Kim Lee", "action@github.com", False),
        ("Kim Lee", "transaction@github.com", False),
        ("Kim Lee", "github-actions@github.com", False),
        (None, "dev@example.com", False),
        ("Kim Lee", None, False),
    ],
)
def test_bot_rules(spark, name, email, kept):
    row = stored_commit(author="x", email="x@example.com")
    row = row[:9] + (email, name) + row[11:]
    out = reports.exclude_bots(commits_df(spark, [row])).count()
    assert out == (1 if kept else 0)


def _repo_day(repo, commits, authors, day=DAY):
    return [
        stored_commit(repo=repo, author=f"Dev {i % authors}", day=day, event_id=i, hour=i % 24)
        for i in range(commits)
    ]


def test_repo_health_one_day(spark):
    rows = (
        _repo_day("org/a", 10, 6)
        + _repo_day("org/b", 8, 2)
        + _repo_day("org/c", 5, 3)
        + _repo_day("org/d", 12, 1)
    )
    out = {r.repo_name: r for r in reports.repo_health(commits_df(spark, rows)).collect()}
    assert set(out) == {"org/a", "org/b", "org/c"}
    a, b, c = out["org/a"], out["org/b"], out["org/c"]
    assert (a.rank, b.rank, c.rank) == (1, 2, 3)
    assert {a.max_commits, b.max_commits, c.max_commits} == {12}
    assert (a.normalized_commit_count, a.normalized_contributor_count, a.health_score) == (
        83.33,
        100.0,
        90.0,
    )
    assert (b.normalized_commit_count, b.normalized_contributor_count, b.health_score) == (
        66.67,
        33.33,
        53.33,
    )
    assert (c.normalized_commit_count, c.normalized_contributor_count, c.health_score) == (
        41.67,
        50.0,
        45.0,
    )
    assert (a.health_flag, b.health_flag, c.health_flag) == ("healthy", "risky", "moderate")


def test_repo_health_ties_break_by_name(spark):
    rows = _repo_day("org/y", 4, 2) + _repo_day("org/x", 4, 2)
    out = {r.repo_name: r.rank for r in reports.repo_health(commits_df(spark, rows)).collect()}
    assert out == {"org/x": 1, "org/y": 2}


def _branch(repo, ref, n, day=DAY):
    return [
        stored_commit(repo=repo, ref=ref, author="Kim Lee", day=day, event_id=i, key=f"{repo}{ref}{i}")
        for i in range(n)
    ]


def test_branch_counts_multiply_by_slots(spark):
    rows = (
        _branch("org/a", "main", 7)
        + _branch("org/a", "dev", 6)
        + _branch("org/a", "fix", 3)
        + _branch("org/a", "tmp", 2)
        + _branch("org/b", "main", 5)
    )
    df = commits_df(spark, rows)
    default = {
        (r.repo_name, r.branch): (r.commit_count, r.percentile, r.activity_flag)
        for r in reports.branch_activity(df, top_n=2).collect()
    }
    assert default == {
        ("org/a", "main"): (14, 3, "inactive"),
        ("org/a", "dev"): (12, 2, "inactive"),
        ("org/a", "fix"): (6, 1, "inactive"),
    }
    true = {
        (r.repo_name, r.branch): (r.commit_count, r.percentile)
        for r in reports.branch_activity(df, top_n=2, true_counts=True).collect()
    }
    assert true == {("org/a", "main"): (7, 2), ("org/a", "dev"): (6, 1)}


def test_branch_label_boundaries(spark):
    rows = []
    for i in range(100):
        rows += _branch(f"org/r{i:03d}", "main", 5 + i)
    out = reports.branch_activity(commits_df(spark, rows)).groupBy("activity_flag").count()
    counts = {r.activity_flag: r["count"] for r in out.collect()}
    assert counts == {"inactive": 24, "moderate": 51, "active": 25}


def _active_days(repo, author, days, start=dt.date(2025, 7, 1), email=None):
    return [
        stored_commit(repo=repo, author=author, email=email, day=start + dt.timedelta(days=d), event_id=d)
        for d in range(days)
    ]


def test_consistency_levels_and_two_emails(spark):
    rows = (
        _active_days("org/a", "Ann One", 6)
        + _active_days("org/a", "Bob Two", 7)
        + _active_days("org/a", "Cat Three", 14)
        + _active_days("org/a", "Dan Four", 15)
        + _active_days("org/a", "Eve Five", 2, email="eve@one.example")
        + _active_days("org/a", "Eve Five", 2, email="eve@two.example", start=dt.date(2025, 7, 20))
    )
    out = {
        (r.contributor, r.contributor_email): r.consistency_level
        for r in reports.contributor_consistency(commits_df(spark, rows)).collect()
    }
    levels = {k[0]: v for k, v in out.items() if k[0] != "Eve Five"}
    assert levels == {"Ann One": "low", "Bob Two": "moderate", "Cat Three": "moderate", "Dan Four": "high"}
    assert sum(1 for k in out if k[0] == "Eve Five") == 2


def test_top_repos_pool_years_unless_by_year(spark):
    rows = []
    for i in range(10):
        rows.append(stored_commit(repo="org/a", author="Ann One", day=dt.date(2024, 7, 1 + i), event_id=i))
    rows.append(stored_commit(repo="org/a", author="Ann One", day=dt.date(2025, 7, 1), event_id=50))
    for i in range(5):
        rows.append(stored_commit(repo="org/b", author="Bob Two", day=dt.date(2025, 7, 2 + i), event_id=60 + i))
    df = commits_df(spark, rows)
    pooled = {(r.repo_name, r.year) for r in reports.contributor_consistency(df, top_n=1).collect()}
    assert pooled == {("org/a", 2024), ("org/a", 2025)}
    per_year = {
        (r.repo_name, r.year) for r in reports.contributor_consistency(df, top_n=1, by_year=True).collect()
    }
    assert per_year == {("org/a", 2024), ("org/b", 2025)}


@pytest.mark.parametrize(
    "available, fresh",
    [
        (["2025-07-10 11", "2025-07-10 10", "2025-07-10 08"], dt.datetime(2025, 7, 10, 10)),
        (["2025-07-10 11"], None),
        (["2025-07-09 12"], dt.datetime(2025, 7, 9, 12)),
        (["2025-07-09 11"], None),
    ],
)
def test_freshest_hour_look_back(spark, available, fresh):
    runs = spark.createDataFrame(
        [(1, dt.datetime(2025, 7, 10, 12), dt.datetime(2025, 7, 10, 12, 30), "success", 1)],
        "run_id long, logical_time timestamp, started_at timestamp, state string, try_number int",
    )
    files = spark.createDataFrame(
        [
            (
                "s3a://bucket.example/bronze/" + h[:10].replace("-", "/") + f"/{h[11:]}/data.json.gz",
                "object",
                100,
                dt.datetime(2025, 7, 10, 12, 0),
            )
            for h in available
        ],
        "path string, store string, size_bytes long, modified_at timestamp",
    )
    (row,) = hours.freshest_hour(runs, files).collect()
    assert row.fresh_hour == fresh
    if fresh:
        assert row.bronze_key == fresh.strftime("bronze/%Y/%m/%d/%H/data.json.gz")


def test_hour_manifest_floors_and_empties(spark):
    runs = spark.createDataFrame([(1,)], "run_id long")
    out = hours.hour_manifest(runs, "2025-07-10 10:30:00", "2025-07-10 12:00:00").collect()
    assert [r.hour_start.hour for r in out] == [10, 11, 12]
    assert out[0].url == "https://archive.example/2025-07-10-10.json.gz"
    assert out[0].bronze_key == "bronze/2025/07/10/10/data.json.gz"
    assert hours.hour_manifest(runs, "2025-07-10 13:00:00", "2025-07-10 12:00:00").count() == 0


def test_plans_have_no_python_evaluation(spark):
    df = reports.repo_health(commits_df(spark, _repo_day("org/a", 5, 3)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_display_order(spark):
    rows = _repo_day("org/a", 6, 3) + _repo_day("org/b", 9, 3, day=dt.date(2025, 7, 9))
    df = reports.in_display_order("repo_health", reports.repo_health(commits_df(spark, rows)))
    assert [(r.date.day, r.rank) for r in df.collect()] == [(9, 1), (10, 1)]


def test_health_with_a_learned_automation_list(spark):
    rows = _repo_day("org/a", 10, 6) + _repo_day("org/b", 8, 2) + [
        stored_commit(repo="org/b", author="release-please", email="release@tools.example", event_id=900 + i)
        for i in range(20)
    ]
    df = commits_df(spark, rows)
    rule_based = {r.repo_name: r.commit_count for r in reports.repo_health(df).collect()}
    assert rule_based["org/b"] == 28
    flagged = spark.createDataFrame([("release@tools.example",)], "author_email string")
    learned = {r.repo_name: r for r in reports.repo_health_excluding(df, flagged).collect()}
    assert learned["org/b"].commit_count == 8 and learned["org/b"].max_commits == 10
    assert learned["org/a"].rank == 1
