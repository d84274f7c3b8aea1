"""Reference SQL (DuckDB dialect) for work sessions, over a table of commits named ``commits``."""

WORK_SESSIONS_SQL = """
WITH kept AS (
    SELECT * FROM commits
    WHERE actor_id IS NOT NULL AND event_id IS NOT NULL AND created_at IS NOT NULL
      AND NOT contains(lower(author_name), 'bot') AND NOT contains(lower(author_name), 'github action')
      AND NOT contains(lower(author_email), 'action@github.com')
      AND NOT contains(lower(author_email), 'github-actions@github.com')
),
marked AS (
    SELECT *, coalesce(created_at - lag(created_at) OVER w >= INTERVAL 2 HOUR, true) AS begins
    FROM kept WINDOW w AS (PARTITION BY actor_id ORDER BY created_at)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY actor_id ORDER BY created_at) AS session FROM marked
)
SELECT
    actor_id, min(created_at) AS session_start, max(created_at) AS session_end,
    count(DISTINCT event_id) AS pushes, count(DISTINCT (event_id, commit_sha)) AS commits,
    count(DISTINCT repo_name) AS repositories
FROM numbered GROUP BY actor_id, session"""
