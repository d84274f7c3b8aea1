"""Reference SQL (DuckDB dialect) for the reports, over ``commit_history``.

Independent statements of each report and step, used by the tests to check
the DataFrame versions. Dates are UTC calendar dates of ``created_at``.
"""

HUMAN_CTE = """
human AS (
    SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date
    FROM commit_history
    WHERE NOT (contains(lower(author_name), 'bot')
            OR contains(lower(author_name), 'github action')
            OR contains(lower(author_email), 'action@github.com')
            OR contains(lower(author_email), 'github-actions@github.com'))
)"""

ACTIVITY_CTE = """
activity AS (
    SELECT repo_name, date, count(*) AS commit_count,
           count(DISTINCT author_name) AS contributor_count
    FROM human WHERE date IS NOT NULL
    GROUP BY repo_name, date
)"""

NORMALIZED_CTE = """
normalized AS (
    SELECT *,
        commit_count / max_commits * 100 AS normalized_commit_count,
        contributor_count / max_contributors * 100 AS normalized_contributor_count,
        commit_count / max_commits * 100 * 0.6
            + contributor_count / max_contributors * 100 * 0.4 AS health_score
    FROM (
        SELECT *,
            max(commit_count) OVER (PARTITION BY date) AS max_commits,
            max(contributor_count) OVER (PARTITION BY date) AS max_contributors
        FROM activity
    )
)"""

BRANCH_COUNTS_CTE = """
branch_counts AS (
    SELECT repo_name, ref, date, count(*) AS commit_count
    FROM human WHERE date IS NOT NULL
    GROUP BY repo_name, ref, date
)"""

TOP_BRANCHES_CTE = """
top_branches AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (
            PARTITION BY date
            ORDER BY commit_count DESC, repo_name ASC NULLS LAST, ref ASC NULLS LAST
        ) AS INTEGER) AS rank
        FROM branch_counts
    ) WHERE rank <= 100
)"""

EXCLUDE_BOTS_SQL = "WITH" + HUMAN_CTE + "\nSELECT * EXCLUDE (date) FROM human"

REPO_DAILY_ACTIVITY_SQL = "WITH" + HUMAN_CTE + "," + ACTIVITY_CTE + "\nSELECT * FROM activity"

NORMALIZED_ACTIVITY_SQL = (
    "WITH"
    + HUMAN_CTE
    + ","
    + ACTIVITY_CTE
    + ","
    + NORMALIZED_CTE
    + """
SELECT repo_name, date, commit_count, contributor_count, max_commits, max_contributors,
       normalized_commit_count, normalized_contributor_count, health_score
FROM normalized"""
)

REPO_HEALTH_SQL = (
    "WITH"
    + HUMAN_CTE
    + ","
    + ACTIVITY_CTE
    + ","
    + NORMALIZED_CTE
    + """
SELECT repo_name, date, rank, max_commits, commit_count, contributor_count,
       round(normalized_commit_count, 2) AS normalized_commit_count,
       round(normalized_contributor_count, 2) AS normalized_contributor_count,
       round(health_score, 2) AS health_score,
       health_flag
FROM (
    SELECT *,
        CAST(row_number() OVER (
            PARTITION BY date ORDER BY commit_count DESC, repo_name ASC NULLS LAST
        ) AS INTEGER) AS rank,
        CASE WHEN contributor_count <= 2 THEN 'risky'
             WHEN health_score > 75 AND contributor_count > 5 THEN 'healthy'
             ELSE 'moderate' END AS health_flag
    FROM normalized
    WHERE contributor_count > 1
)
WHERE rank <= 50"""
)

BRANCH_DAILY_COUNTS_SQL = (
    "WITH" + HUMAN_CTE + "," + BRANCH_COUNTS_CTE + "\nSELECT * FROM branch_counts"
)

TOP_BRANCHES_DAILY_SQL = (
    "WITH"
    + HUMAN_CTE
    + ","
    + BRANCH_COUNTS_CTE
    + ","
    + TOP_BRANCHES_CTE
    + "\nSELECT repo_name, ref, date, commit_count, rank FROM top_branches"
)


def _branch_activity(factor: str) -> str:
    return (
        "WITH"
        + HUMAN_CTE
        + ","
        + BRANCH_COUNTS_CTE
        + ","
        + TOP_BRANCHES_CTE
        + f""",
slots AS (
    SELECT repo_name, date, count(*) AS k
    FROM top_branches WHERE repo_name IS NOT NULL
    GROUP BY repo_name, date
),
kept AS (
    SELECT b.repo_name, b.ref AS branch, b.date, b.commit_count * {factor} AS commit_count
    FROM branch_counts b JOIN slots s ON b.repo_name = s.repo_name AND b.date = s.date
    WHERE b.commit_count * {factor} >= 5
)
SELECT repo_name, branch, date, commit_count, percentile,
       CASE WHEN percentile > 75 THEN 'active'
            WHEN percentile BETWEEN 25 AND 75 THEN 'moderate'
            ELSE 'inactive' END AS activity_flag
FROM (
    SELECT *, CAST(ntile(100) OVER (
        PARTITION BY date
        ORDER BY commit_count ASC, repo_name ASC NULLS LAST, branch ASC NULLS LAST
    ) AS INTEGER) AS percentile
    FROM kept
)"""
    )


BRANCH_ACTIVITY_SQL = _branch_activity("s.k")

BRANCH_ACTIVITY_TRUE_COUNTS_SQL = _branch_activity("1")


def _top_repos(period: str) -> str:
    return f"""
top_repos AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (
            PARTITION BY {period}
            ORDER BY repo_commit_count DESC, repo_name ASC NULLS LAST
        ) AS INTEGER) AS repo_rank
        FROM (
            SELECT repo_name, {period}, count(*) AS repo_commit_count
            FROM human WHERE {' AND '.join(c.strip() + ' IS NOT NULL' for c in period.split(','))}
            GROUP BY repo_name, {period}
        )
    ) WHERE repo_rank <= 20
)"""


TOP_REPOS_MONTHLY_SQL = (
    "WITH"
    + HUMAN_CTE
    + ","
    + _top_repos("month")
    + "\nSELECT repo_name, month, repo_commit_count, repo_rank FROM top_repos"
)


def _consistency(period: str, join_on: str) -> str:
    return (
        "WITH"
        + HUMAN_CTE
        + ","
        + _top_repos(period)
        + f"""
SELECT repo_name, contributor, contributor_email, year, month, active_days,
       CASE WHEN active_days >= 15 THEN 'high'
            WHEN active_days >= 7 THEN 'moderate'
            ELSE 'low' END AS consistency_level
FROM (
    SELECT h.repo_name, h.author_name AS contributor, h.author_email AS contributor_email,
           h.year, h.month, count(DISTINCT h.date) AS active_days
    FROM human h
    WHERE EXISTS (SELECT 1 FROM top_repos t WHERE {join_on})
    GROUP BY h.repo_name, h.author_name, h.author_email, h.year, h.month
)
WHERE active_days >= 1"""
    )


CONTRIBUTOR_CONSISTENCY_SQL = _consistency(
    "month", "t.repo_name = h.repo_name AND t.month = h.month"
)

CONTRIBUTOR_CONSISTENCY_BY_YEAR_SQL = _consistency(
    "year, month",
    "t.repo_name = h.repo_name AND t.year = h.year AND t.month = h.month",
)
