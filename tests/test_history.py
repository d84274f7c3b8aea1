"""Branch history, report freshness and activity over time, on made-up rows worked out by hand or brute force."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from rows import commit_entry, commits_df, event, events_df, stored_commit

from pushlake.operators import freshness, history, network, rolling, sessions, shifts
from pushlake.operators.numbering import number_rows
from pushlake.plans import lake, summaries
from pushlake.schemas import DAY_PARTITIONS
from pushlake.session import work_dir
from pushlake.sources import tables

PUSHES = "event_id long, created_at timestamp, repo_name string, ref string, before_sha string, head_sha string"
NOON = dt.datetime(2025, 7, 10, 12)


def _followed(rows):
    """Every push's history, found by going through the earlier pushes of its branch one by one."""

    def same(a, b):
        return a is not None and a != history.NO_COMMIT and a == b

    pushes = sorted({(r[0], *r[2:]) for r in rows})
    out, chains = {}, {}
    branches = defaultdict(list)
    for push_id, repo, ref, before, head in pushes:
        earlier = branches[repo, ref]
        found = [e[0] for e in earlier if same(e[2], before)]
        predecessor = max(found, default=None)
        rewritten = any(same(e[1], head) or (same(e[1], before) and e[3] == predecessor) for e in earlier)
        chain, position = chains.get(predecessor, (push_id, 0))
        chains[push_id] = chain, position + 1
        earlier.append((push_id, before, head, predecessor))
        out[push_id] = (push_id, repo, ref, predecessor, chain, position + 1, rewritten)
    return sorted(out.values())


@pytest.mark.parametrize("seed", range(3))
def test_branch_history_equals_following_each_chain(spark, seed):
    pick = random.Random(seed)
    commits = [None, history.NO_COMMIT, *"abcdef"]
    rows = [
        (i, NOON, pick.choice(["org/a", "org/b"]), pick.choice(["main", "dev"]), pick.choice(commits), pick.choice(commits))
        for i in range(1, 80)
    ]
    # One long line, and pushes delivered twice.
    rows += [(100 + i, NOON, "org/long", "main", f"c{i}", f"c{i + 1}") for i in range(70)] + rows[::9]
    pick.shuffle(rows)
    found = history.branch_history(spark.createDataFrame(rows, PUSHES)).collect()
    assert sorted(map(tuple, found)) == _followed(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_branch_history_of_the_stored_pushes(spark, data_dir, folder):
    root = str(data_dir / folder)
    rows = [tuple(r) for r in lake.branch_pushes(spark, root).select(*[c.split()[0] for c in PUSHES.split(", ")]).collect()]
    assert sorted(map(tuple, lake.branch_history(spark, root).collect())) == _followed(rows)


def test_branch_history_of_no_pushes(spark):
    assert history.branch_history(spark.createDataFrame([], PUSHES)).collect() == []


def _file(day, hour):
    return f"bronze/2025/07/{day:02d}/{hour:02d}/data.json.gz"


WRITES = "write_id long, report string, year int, month int, day int, read_through string, state string, ended_at timestamp"


@pytest.fixture
def late_archive(spark):
    """A day with two commits in time and one that arrives a day late; the late one is delivered twice."""
    people = ("Kim Lee", "Ada Moe", "Noor Ali")
    rows = [
        event(str(i), created_at=f"2025-07-10T{9 + i:02d}:30:00Z", source_file=_file(*arrived),
              commits=[commit_entry(name, name=name)])
        for i, (name, arrived) in enumerate(zip(people, [(10, 9), (10, 10), (11, 3)]))
    ]
    return events_df(spark, rows + [{**rows[2], "source_file": _file(11, 5)}])


def test_report_freshness_after_a_failed_write_and_a_late_commit(spark, late_archive):
    writes = [
        (1, "repo_health", 2025, 7, 10, _file(10, 9), "success", NOON),
        (2, "repo_health", 2025, 7, 10, _file(10, 10), "success", NOON),
        (3, "repo_health", 2025, 7, 10, _file(11, 3), "failed", NOON),
        (4, "branch_activity", 2025, 7, 10, None, None, None),
        (5, "contributor_consistency", 2025, 7, None, _file(11, 3), "success", NOON),
        (6, "repo_health", 2025, 7, 9, _file(10, 9), "success", NOON),
    ]
    found = freshness.report_freshness(late_archive, spark.createDataFrame(writes, WRITES)).collect()
    hour, minute = dt.timedelta(hours=1), dt.timedelta(minutes=30)
    day = dt.datetime(2025, 7, 10)
    assert {(r[0], r[3]): tuple(r)[4:] for r in found} == {
        ("repo_health", 10): (day + 10 * hour + minute, day + 10 * hour, 1),
        ("branch_activity", 10): (None, None, 3),
        ("contributor_consistency", None): (day + 11 * hour + minute, day + 27 * hour, 0),
        ("repo_health", 9): (None, None, 0),
    }


def test_restated_health_lists_what_a_late_commit_changes(spark, late_archive):
    def changed(read_through):
        writes = spark.createDataFrame([(1, "repo_health", 2025, 7, 10, read_through, "success", NOON)], WRITES)
        return [tuple(r)[2:] for r in freshness.restated_health(late_archive, writes).collect()]

    now = (1, 3, 3, 100.0, "moderate")
    assert changed(_file(10, 10)) == [(1, 2, 2, 100.0, "risky", *now)]
    assert changed(_file(10, 9)) == [(None, None, None, None, None, *now)]
    assert changed(None) == [(None, None, None, None, None, *now)]
    assert changed(_file(11, 3)) == []


def test_sessions_end_after_a_pause_of_exactly_two_hours(spark):
    times = ["22:00:00", "23:59:59", "25:59:58", "27:59:58", "27:59:58"]  # the third is after midnight
    rows = []
    for i, text in enumerate(times):
        h, m, s = map(int, text.split(":"))
        at = dt.datetime(2025, 7, 31) + dt.timedelta(hours=h, minutes=m, seconds=s)
        row = list(stored_commit(event_id=i // 2, key=f"k{i}", repo=None if i == 1 else f"org/{i % 2}"))
        rows.append((*row[:1], at, *row[2:]))
    no_pusher = (*rows[0][:2], None, *rows[0][3:])
    found = sessions.work_sessions(commits_df(spark, rows + rows[:2] + [no_pusher])).collect()
    start = dt.datetime(2025, 7, 31, 22)
    assert sorted(tuple(r)[1:] for r in found) == [
        (start, start + dt.timedelta(hours=3, minutes=59, seconds=58), 2, 3, 1),
        (start + dt.timedelta(hours=5, minutes=59, seconds=58),) * 2 + (2, 2, 2),
    ]


def _plain_cuts(series, first=0):
    """Cuts by the definition: strength (nT - kS)^2 / (n(nQ - S^2)), both sides searched again."""
    n, total, squares = len(series), sum(series), sum(x * x for x in series)
    spread = n * (n * squares - total * total)
    best = (Fraction(0), 0)
    for k in range(1, n):
        strength = Fraction((n * sum(series[:k]) - k * total) ** 2, spread) if spread else Fraction(0)
        best = max(best, (strength, -k))
    if best[0] <= Fraction("2.65"):
        return []
    k = -best[1]
    return _plain_cuts(series[:k], first) + [first + k] + _plain_cuts(series[k:], first + k)


def test_cuts_equal_their_definition():
    pick = random.Random(4)
    for _ in range(60):
        series = [pick.randint(0, 3) + level for level in pick.choices([0, 0, 4, 9], k=3) for _ in range(pick.randint(1, 25))]
        assert shifts.find_cuts(np.array(series)) == _plain_cuts(series)


def test_activity_shifts_find_planted_days_only(spark):
    def commits(repo, rates):
        start = dt.date(2025, 5, 1)
        return [
            stored_commit(repo=repo, day=start + dt.timedelta(days=d), event_id=100 * d + i, key=f"{repo}{d}-{i}")
            for d, rate in enumerate(rates)
            for i in range(rate)
        ]

    rows = commits("org/moved", [1, 2] * 15 + [8, 9] * 15) + commits("org/steady", [2, 3] * 30) + commits("org/gone", [5] * 20)
    found = shifts.activity_shifts(commits_df(spark, rows + rows[:50])).collect()
    assert sorted(map(tuple, found)) == [
        ("org/gone", dt.date(2025, 5, 21), 5.0, 0.0),
        ("org/moved", dt.date(2025, 5, 31), 1.5, 8.5),
    ]
    assert shifts.activity_shifts(commits_df(spark, [])).collect() == []


def test_rolling_contributors_count_each_author_once(spark):
    day = dt.date(2025, 5, 1)
    pick = random.Random(2)
    seen = [("org/a", f"P {pick.randint(1, 400)}", day + dt.timedelta(days=pick.randint(0, 40))) for _ in range(3000)]
    seen += [("org/b", "Ada Moe", day), ("org/b", "Ada Moe", day + dt.timedelta(days=9))]
    rows = commits_df(spark, [stored_commit(repo=r, author=a, day=d, key=str(i)) for i, (r, a, d) in enumerate(seen)])
    found = rolling.rolling_contributors(rolling.daily_summaries(rows)).collect()
    expected = {}
    for repo in ("org/a", "org/b"):
        for back in range(41):
            end = day + dt.timedelta(days=back)
            window = [a for r, a, d in seen if r == repo and end - dt.timedelta(days=27) <= d <= end]
            if window:
                expected[repo, end] = len(window), len(set(window))
    assert {(r.repo_name, r.date): r.commits for r in found} == {k: v[0] for k, v in expected.items()}
    for r in found:
        exact = expected[r.repo_name, r.date][1]
        assert abs(r.contributors - exact) <= max(1, 0.05 * exact)


def test_a_late_commit_renews_its_own_day_only(spark):
    base = work_dir(spark, "rolling")
    silver, path = f"{base}/commits", f"{base}/summaries"
    days = [dt.date(2025, 7, d) for d in (1, 2, 3)]
    old = commits_df(spark, [stored_commit(day=d, key=str(d)) for d in days])
    tables.replace_table(old, silver, DAY_PARTITIONS)
    summaries.renew_summaries(spark, silver, path)
    before = set(spark.read.parquet(path).inputFiles())
    late = commits_df(spark, [stored_commit(author="Ada Moe", day=days[1], key="late")])
    tables.append_table(late, silver, DAY_PARTITIONS)
    summaries.renew_summaries(spark, silver, path, late)
    kept = before & set(spark.read.parquet(path).inputFiles())
    assert len(before) == 3 and len(kept) == 2 and not any("/day=2/" in file for file in kept)
    found = {r.date: (r.commits, r.contributors) for r in summaries.rolling_contributors(spark, path).collect()}
    assert found == {days[0]: (1, 1), days[1]: (3, 2), days[2]: (4, 2)}


def _exact_shares(links):
    repos, people = (sorted({link[side] for link in links}) for side in (0, 1))
    member = np.zeros((len(repos), len(people)))
    for repo, person in links:
        member[repos.index(repo), people.index(person)] = 1
    step = (member / member.sum(axis=1, keepdims=True)) @ (member / member.sum(axis=0)).T
    size = len(repos)
    return dict(zip(repos, np.linalg.solve(np.eye(size) - 0.85 * step.T, np.full(size, 0.15 / size))))


def test_central_repositories_equal_the_exact_solution(spark):
    pick = random.Random(8)
    links = {(f"org/r{min(pick.randint(0, 30), pick.randint(0, 30))}", f"p{pick.randint(0, 25)}@example.com") for _ in range(90)}
    links |= {("org/alone", "one@example.com"), ("org/pair", "two@example.com"), ("org/pair2", "two@example.com")}
    rows = [stored_commit(repo=r, email=p, event_id=i) for i, (r, p) in enumerate(sorted(links))]
    extra = [stored_commit(repo="org/none", email="unknown"), stored_commit(repo=None), stored_commit(author="a bot")]
    found = network.central_repositories(commits_df(spark, rows + rows[:20] + extra)).collect()
    exact = _exact_shares(links)
    assert {r.repo_name for r in found} == set(exact)
    assert all(abs(r.score / exact[r.repo_name] - 1) <= 1e-4 for r in found)
    assert abs(sum(r.score for r in found) - 1) <= 1e-4
    ordered = sorted(found, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(exact) + 1))
    assert all(a.score >= b.score for a, b in zip(ordered, ordered[1:]))
    assert all(r.contributors == sum(link[0] == r.repo_name for link in links) for r in found)


def test_scores_that_do_not_settle_are_an_error(spark):
    links = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2), ("c", 3)], "repo string, member int")
    with pytest.raises(RuntimeError, match="not settled"):
        network.visit_shares(links, max_rounds=1)
    assert network.visit_shares(links.limit(0)).collect() == []


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1000).selectExpr("(id * 7919) % 1000 AS v").repartition(7)
    assert all(r.place == r.v + 1 for r in number_rows(df, [df.v.asc()], "place").collect())


def test_branch_buckets_equal_ntile(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from pushlake.operators import reports

    counts = reports.branch_daily_counts(lake.commit_history(spark, str(data_dir / "sf0.1"))).withColumnRenamed("ref", "branch")
    w = Window.partitionBy("date").orderBy("commit_count", F.asc_nulls_last("repo_name"), F.asc_nulls_last("branch"))
    both = reports.with_percentile(counts).withColumn("expected", F.ntile(100).over(w))
    assert both.count() == counts.count() and both.where("percentile != expected").count() == 0
