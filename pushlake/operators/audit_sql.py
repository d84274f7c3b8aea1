"""Reference SQL (DuckDB dialect) for the archive and commit audits."""

from pushlake.operators.cleaning_sql import DEDUPE_COMMITS_SQL, DERIVE_COLUMNS_SQL

# Event id text to BIGINT, null for anything but a decimal integer.
ID_EXPR = (
    r"(CASE WHEN regexp_full_match(COL, '\s*[+-]?[0-9]+\s*') "
    r"THEN try_cast(trim(COL) AS BIGINT) END)"
)

# Push time text to TIMESTAMPTZ: seconds followed by 'Z', +HH or +HHmm.
TIME_EXPR = (
    "(CASE WHEN regexp_full_match(COL, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}|[+-][0-9]{4})') "
    "THEN try_strptime(regexp_replace(COL, 'Z$', '+00'), '%Y-%m-%dT%H:%M:%S%z') END)"
)

# UTC hour encoded in an archive path.
FILE_HOUR_EXPR = (
    "timezone('UTC', try_strptime(regexp_extract(COL, "
    r"'bronze/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/data\.json\.gz', 1), '%Y/%m/%d/%H'))"
)


def _id(c: str) -> str:
    return ID_EXPR.replace("COL", c)


def _time(c: str) -> str:
    return TIME_EXPR.replace("COL", c)


HUMAN_TEST = """NOT (contains(lower(author_name), 'bot')
        OR contains(lower(author_name), 'github action')
        OR contains(lower(author_email), 'action@github.com')
        OR contains(lower(author_email), 'github-actions@github.com'))"""

PUSHED_COMMITS = """
    SELECT source_file, id, created_at, c.sha AS sha FROM (
        SELECT source_file, id, created_at, unnest(payload.commits) AS c
        FROM archive_events WHERE type = 'PushEvent'
    )"""

CLEANING_AUDIT_SQL = f"""
WITH per_file AS (
    SELECT source_file,
        count(*) AS records,
        count(*) FILTER (WHERE type = 'PushEvent') AS pushes,
        CAST(coalesce(sum(CASE WHEN type = 'PushEvent' THEN len(payload.commits) END), 0)
             AS BIGINT) AS commits
    FROM archive_events GROUP BY source_file
),
k AS (
    SELECT source_file,
        (id IS NOT NULL AND created_at IS NOT NULL AND sha IS NOT NULL) AS complete,
        {_id("id")} AS event_id, sha AS commit_sha,
        {_time("created_at")} IS NULL AS bad_time,
        {_id("id")} IS NULL AS bad_id
    FROM ({PUSHED_COMMITS})
),
per_file_commits AS (
    SELECT source_file,
        count(*) FILTER (WHERE NOT complete) AS incomplete,
        count(*) FILTER (WHERE complete AND bad_time) AS bad_time,
        count(*) FILTER (WHERE complete AND bad_id) AS bad_id
    FROM k GROUP BY source_file
),
dups AS (
    SELECT source_file, CAST(sum(n - 1) AS BIGINT) AS duplicates FROM (
        SELECT source_file, event_id, commit_sha, count(*) AS n
        FROM k WHERE complete GROUP BY source_file, event_id, commit_sha
    ) GROUP BY source_file
)
SELECT p.source_file, records, pushes, commits,
    coalesce(incomplete, 0) AS incomplete,
    coalesce(bad_time, 0) AS bad_time,
    coalesce(bad_id, 0) AS bad_id,
    coalesce(duplicates, 0) AS duplicates,
    commits - coalesce(incomplete, 0) - coalesce(duplicates, 0) AS kept
FROM per_file p
LEFT JOIN per_file_commits USING (source_file)
LEFT JOIN dups USING (source_file)"""

QUARANTINE_REJECTS_SQL = f"""
SELECT source_file, id AS event_id_text, created_at AS created_at_text,
    CAST(NULL AS VARCHAR) AS commit_sha,
    CASE WHEN type IS DISTINCT FROM 'PushEvent' THEN 'not_push' ELSE 'no_commits' END AS reason
FROM archive_events
WHERE type IS DISTINCT FROM 'PushEvent'
   OR payload.commits IS NULL OR len(payload.commits) = 0
UNION ALL
SELECT * FROM (
    SELECT source_file, id AS event_id_text, created_at AS created_at_text, sha AS commit_sha,
        CASE WHEN id IS NULL OR created_at IS NULL OR sha IS NULL THEN 'missing_field'
             WHEN {_time("created_at")} IS NULL THEN 'bad_time'
             WHEN {_id("id")} IS NULL THEN 'bad_id' END AS reason
    FROM ({PUSHED_COMMITS})
) WHERE reason IS NOT NULL"""

REDELIVERED_EVENTS_SQL = """
SELECT id, count(*) AS deliveries, count(DISTINCT source_file) AS files,
    min(source_file) AS first_file, max(source_file) AS last_file,
    count(DISTINCT {'t': type, 'a': actor, 'r': repo, 'p': payload, 'c': created_at}) = 1
        AS identical
FROM archive_events
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = f"""
SELECT source_file, file_hour,
    count(t) AS parsed,
    count(*) FILTER (WHERE t < file_hour) AS late,
    CAST(max(CASE WHEN t < file_hour
        THEN floor((epoch(file_hour) - epoch(t)) / 3600) END) AS BIGINT) AS max_lag_hours
FROM (
    SELECT source_file, {FILE_HOUR_EXPR.replace("COL", "source_file")} AS file_hour,
        {_time("created_at")} AS t
    FROM archive_events
)
GROUP BY source_file, file_hour"""

REPEATED_SHAS_SQL = """
SELECT commit_sha,
    count(DISTINCT event_id) AS events,
    count(DISTINCT repo_name) AS repos,
    count(DISTINCT ref) AS refs,
    min(created_at) AS first_seen,
    max(created_at) AS last_seen
FROM commit_history
GROUP BY commit_sha
HAVING count(DISTINCT event_id) >= 2"""

AUTOMATION_SHARE_SQL = f"""
SELECT repo_name, date, commits, automation, automation / commits AS share FROM (
    SELECT repo_name, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date,
        count(*) AS commits,
        count(*) FILTER (WHERE NOT coalesce({HUMAN_TEST}, false)) AS automation
    FROM commit_history
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)"""

OWNER_DAILY_ACTIVITY_SQL = f"""
SELECT repo_owner, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date,
    count(*) AS commits,
    count(DISTINCT repo_name) AS repos,
    count(DISTINCT author_email) AS authors
FROM commit_history
WHERE created_at IS NOT NULL AND {HUMAN_TEST}
GROUP BY ALL"""

SCAN_DAY_SQL = "SELECT * FROM archive_events WHERE starts_with(source_file, 'bronze/2025/07/10/')"

TOUCHED_PERIODS_SQL = (
    "WITH silver AS ("
    + DEDUPE_COMMITS_SQL
    + """
),
added AS (
    SELECT * FROM silver s
    WHERE s.created_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM commit_history h
        WHERE h.event_id IS NOT DISTINCT FROM s.event_id
          AND h.commit_sha IS NOT DISTINCT FROM s.commit_sha)
),
years AS (
    SELECT year FROM commit_history WHERE year IS NOT NULL
    UNION SELECT year FROM added WHERE year IS NOT NULL
)
SELECT DISTINCT 'day' AS kind, year, month, day FROM added
UNION ALL
SELECT 'month' AS kind, y.year, m.month, CAST(NULL AS INTEGER) AS day
FROM years y, (SELECT DISTINCT month FROM added) m"""
)


_REST = (
    "created_at", "actor_id", "actor_login", "repo_name", "ref", "head_sha", "before_sha",
    "author_email", "author_name", "commit_message", "commit_url", "commit_message_length",
    "repo_owner", "year", "month", "day",
)

REDELIVERY_CONFLICTS_SQL = (
    "WITH d AS ("
    + DERIVE_COLUMNS_SQL
    + ")\nSELECT event_id, commit_sha, deliveries, variants, list_filter([\n    "
    + ",\n    ".join(
        f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) "
        f"THEN '{c}' END"
        for c in _REST
    )
    + "\n], lambda x: x IS NOT NULL) AS differing_fields\nFROM (\n"
    + "    SELECT *, count(*) OVER k AS deliveries,\n"
    + "        count(DISTINCT {" + ", ".join(f"'{c}': {c}" for c in _REST) + "}) OVER k AS variants\n"
    + "    FROM d WINDOW k AS (PARTITION BY event_id, commit_sha)\n"
    + ") WHERE variants > 1\nGROUP BY event_id, commit_sha, deliveries, variants"
)
