"""Reference SQL (DuckDB dialect) for the archive-hour queries."""

KEY_REGEX = r"bronze/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/data\.json\.gz(\.tmp)?$"

LISTED_CTE = f"""
listed AS (
    SELECT path, store, size_bytes, modified_at,
        timezone('UTC', try_strptime(regexp_extract(path, '{KEY_REGEX}', 1), '%Y/%m/%d/%H'))
            AS hour_start,
        regexp_extract(path, '{KEY_REGEX}', 2) <> '' AS partial
    FROM archive_files
    WHERE regexp_matches(path, '{KEY_REGEX}')
)"""

EXPECTED_CTE = """
expected AS (
    SELECT timezone('UTC', h) AS hour_start
    FROM unnest(generate_series(TIMESTAMP '2025-06-01 00:00:00',
                                TIMESTAMP '2025-07-31 23:00:00', INTERVAL 1 HOUR)) AS t(h)
)"""

HOUR_MANIFEST_SQL = """
WITH b AS (
    SELECT date_trunc('hour', min(logical_time) AT TIME ZONE 'UTC') AS f,
           max(logical_time) AT TIME ZONE 'UTC' AS l
    FROM ingest_runs
)
SELECT timezone('UTC', h) AS hour_start,
    replace('https://archive.example/{ts}.json.gz', '{ts}', strftime(h, '%Y-%m-%d-%H')) AS url,
    strftime(h, 'bronze/%Y/%m/%d/%H/data.json.gz') AS bronze_key
FROM b, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS t(h)"""

FRESHEST_HOUR_SQL = (
    "WITH"
    + LISTED_CTE
    + """,
avail AS (
    SELECT hour_start, modified_at FROM listed
    WHERE store = 'object' AND NOT partial AND size_bytes > 0
),
runs AS (
    SELECT run_id, started_at AS as_of,
        timezone('UTC', date_trunc('hour', started_at AT TIME ZONE 'UTC')) AS base
    FROM ingest_runs
)
SELECT run_id, as_of, fresh_hour,
    CASE WHEN fresh_hour IS NOT NULL
         THEN strftime(fresh_hour AT TIME ZONE 'UTC', 'bronze/%Y/%m/%d/%H/data.json.gz') END
        AS bronze_key
FROM (
    SELECT r.run_id, r.as_of, max(a.hour_start) AS fresh_hour
    FROM runs r LEFT JOIN avail a
      ON a.hour_start BETWEEN r.base - INTERVAL 24 HOUR AND r.base - INTERVAL 2 HOUR
     AND a.modified_at <= r.as_of
    GROUP BY r.run_id, r.as_of
)"""
)

PARTITION_READINESS_SQL = (
    "WITH"
    + LISTED_CTE
    + ","
    + EXPECTED_CTE
    + """,
stores AS (SELECT * FROM (VALUES ('local'), ('object')) AS s(store)),
complete AS (SELECT * FROM listed WHERE NOT partial),
partials AS (SELECT DISTINCT hour_start, store FROM listed WHERE partial)
SELECT e.hour_start, s.store,
    c.path IS NOT NULL AS present,
    c.size_bytes,
    c.modified_at AS landed_at,
    p.store IS NOT NULL AS partial,
    c.path IS NOT NULL AND coalesce(c.size_bytes > 0, false) AS ready
FROM expected e CROSS JOIN stores s
LEFT JOIN complete c ON c.hour_start = e.hour_start AND c.store = s.store
LEFT JOIN partials p ON p.hour_start = e.hour_start AND p.store = s.store"""
)

GAP_BACKFILL_SQL = (
    "WITH"
    + LISTED_CTE
    + ","
    + EXPECTED_CTE
    + """,
loc AS (
    SELECT hour_start,
        bool_or(NOT partial AND size_bytes > 0) AS good,
        bool_or(NOT partial AND size_bytes = 0) AS empty,
        bool_or(partial) AS part
    FROM listed WHERE store = 'local' GROUP BY hour_start
),
src AS (
    SELECT hour_start, max(path) AS source_path FROM listed
    WHERE store = 'object' AND NOT partial AND size_bytes > 0 GROUP BY hour_start
)
SELECT e.hour_start,
    CASE WHEN coalesce(l.empty, false) THEN 'empty'
         WHEN coalesce(l.part, false) THEN 'partial'
         ELSE 'absent' END AS local_state,
    s.source_path
FROM expected e
LEFT JOIN loc l USING (hour_start)
LEFT JOIN src s USING (hour_start)
WHERE NOT coalesce(l.good, false)"""
)
