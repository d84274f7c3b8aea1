"""Reference SQL (DuckDB dialect) for each cleaning step, over ``archive_events``.

Each constant states one step's result declaratively, so tests can compare the
DataFrame steps with an independent engine. The constants build on each other
as common table expressions, in the same order as the steps.
"""

FLAT_CTE = """
flat AS (
    SELECT
        e.id AS event_id,
        e.created_at AS created_at,
        e.actor.id AS actor_id,
        e.actor.login AS actor_login,
        e.repo.name AS repo_name,
        e.payload.ref AS ref,
        e.payload.head AS head_sha,
        e.payload.before AS before_sha,
        e.c.sha AS commit_sha,
        e.c.author.email AS author_email,
        e.c.author.name AS author_name,
        e.c.message AS commit_message,
        e.c.url AS commit_url
    FROM (
        SELECT *, unnest(payload.commits) AS c
        FROM archive_events
        WHERE type = 'PushEvent'
    ) AS e
)"""

COMPLETE_CTE = """
complete AS (
    SELECT * FROM flat
    WHERE event_id IS NOT NULL AND created_at IS NOT NULL AND commit_sha IS NOT NULL
)"""

FILLED_CTE = """
filled AS (
    SELECT
        event_id, created_at, actor_id, actor_login, repo_name,
        coalesce(ref, 'unknown') AS ref,
        coalesce(head_sha, 'unknown') AS head_sha,
        coalesce(before_sha, 'unknown') AS before_sha,
        commit_sha,
        coalesce(author_email, 'unknown') AS author_email,
        coalesce(author_name, 'unknown') AS author_name,
        coalesce(commit_message, 'No message') AS commit_message,
        coalesce(commit_url, 'No URL') AS commit_url
    FROM complete
)"""

NORMALIZED_CTE = r"""
normalized AS (
    SELECT
        CASE WHEN regexp_full_match(event_id, '\s*[+-]?[0-9]+\s*')
             THEN try_cast(trim(event_id) AS BIGINT) END AS event_id,
        CASE WHEN regexp_full_match(created_at,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}|[+-][0-9]{4})')
             THEN try_strptime(regexp_replace(created_at, 'Z$', '+00'), '%Y-%m-%dT%H:%M:%S%z')
        END AS created_at,
        actor_id,
        trim(actor_login, ' ') AS actor_login,
        trim(repo_name, ' ') AS repo_name,
        regexp_replace(ref, '^refs/heads/', '') AS ref,
        head_sha,
        before_sha,
        commit_sha,
        lower(trim(author_email, ' ')) AS author_email,
        trim(author_name, ' ') AS author_name,
        trim(commit_message, ' ') AS commit_message,
        commit_url
    FROM filled
)"""

DERIVED_CTE = """
derived AS (
    SELECT
        *,
        CAST(length(commit_message) AS INTEGER) AS commit_message_length,
        split_part(repo_name, '/', 1) AS repo_owner,
        CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
        CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
        CAST(day(created_at AT TIME ZONE 'UTC') AS INTEGER) AS day
    FROM normalized
)"""

DEDUPED_CTE = """
deduped AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id, commit_sha
            ORDER BY created_at ASC NULLS FIRST, actor_id ASC NULLS FIRST,
                     actor_login ASC NULLS FIRST, repo_name ASC NULLS FIRST,
                     ref ASC NULLS FIRST, head_sha ASC NULLS FIRST,
                     before_sha ASC NULLS FIRST, author_email ASC NULLS FIRST,
                     author_name ASC NULLS FIRST, commit_message ASC NULLS FIRST,
                     commit_url ASC NULLS FIRST, commit_message_length ASC NULLS FIRST,
                     repo_owner ASC NULLS FIRST, year ASC NULLS FIRST,
                     month ASC NULLS FIRST, day ASC NULLS FIRST
        ) AS rn
        FROM derived
    ) WHERE rn = 1
)"""

FILTER_PUSHES_SQL = "SELECT * FROM archive_events WHERE type = 'PushEvent'"

FLATTEN_COMMITS_SQL = "WITH" + FLAT_CTE + "\nSELECT * FROM flat"

DROP_INCOMPLETE_SQL = "WITH" + FLAT_CTE + "," + COMPLETE_CTE + "\nSELECT * FROM complete"

FILL_DEFAULTS_SQL = (
    "WITH" + FLAT_CTE + "," + COMPLETE_CTE + "," + FILLED_CTE + "\nSELECT * FROM filled"
)

NORMALIZE_COMMITS_SQL = (
    "WITH"
    + FLAT_CTE
    + ","
    + COMPLETE_CTE
    + ","
    + FILLED_CTE
    + ","
    + NORMALIZED_CTE
    + "\nSELECT * FROM normalized"
)

DERIVE_COLUMNS_SQL = (
    "WITH"
    + FLAT_CTE
    + ","
    + COMPLETE_CTE
    + ","
    + FILLED_CTE
    + ","
    + NORMALIZED_CTE
    + ","
    + DERIVED_CTE
    + "\nSELECT * FROM derived"
)

# Also the whole cleaned commit table: silver_commits is the same computation.
DEDUPE_COMMITS_SQL = (
    "WITH"
    + FLAT_CTE
    + ","
    + COMPLETE_CTE
    + ","
    + FILLED_CTE
    + ","
    + NORMALIZED_CTE
    + ","
    + DERIVED_CTE
    + ","
    + DEDUPED_CTE
    + "\nSELECT * FROM deduped"
)

SILVER_COMMITS_SQL = DEDUPE_COMMITS_SQL
