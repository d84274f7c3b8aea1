"""Reference SQL (DuckDB dialect) for report freshness, over ``archive_events`` and ``report_writes``."""

from pushlake.operators.cleaning_sql import DEDUPE_COMMITS_SQL

REPORT_FRESHNESS_SQL = (
    DEDUPE_COMMITS_SQL.removesuffix("\nSELECT * FROM deduped")
    + r""",
arrivals AS (
    SELECT
        CASE WHEN regexp_full_match(id, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(id) AS BIGINT) END AS event_id,
        c.sha AS commit_sha,
        min(source_file) AS arrived
    FROM (SELECT *, unnest(payload.commits) AS c FROM archive_events WHERE type = 'PushEvent')
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND c.sha IS NOT NULL
    GROUP BY ALL
),
commits AS (
    SELECT d.created_at, d.year, d.month, d.day, a.arrived
    FROM deduped d JOIN arrivals a
      ON d.event_id IS NOT DISTINCT FROM a.event_id AND d.commit_sha = a.commit_sha
    WHERE d.created_at IS NOT NULL
),
partitions AS (SELECT DISTINCT report, year, month, day FROM report_writes),
last_writes AS (
    SELECT report, year, month, day, read_through FROM report_writes WHERE state = 'success'
    QUALIFY row_number() OVER (PARTITION BY report, year, month, day ORDER BY write_id DESC) = 1
),
paired AS (
    SELECT p.*, c.created_at, c.arrived, coalesce(c.arrived <= w.read_through, false) AS reflected
    FROM partitions p
    LEFT JOIN last_writes w
      ON p.report = w.report AND p.year = w.year AND p.month = w.month AND p.day IS NOT DISTINCT FROM w.day
    LEFT JOIN commits c
      ON p.year = c.year AND p.month = c.month AND (p.day IS NULL OR p.day = c.day)
)
SELECT
    report, year, month, day,
    max(created_at) FILTER (reflected) AS newest_push,
    try_strptime(
        regexp_extract(max(arrived) FILTER (reflected), '[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}') || ' +00',
        '%Y/%m/%d/%H %z'
    ) AS archive_hour,
    count(created_at) FILTER (NOT reflected) AS missing_commits
FROM paired
GROUP BY ALL"""
)
