"""Reference SQL (DuckDB dialect) for what the batch jobs leave in their tables."""

from pushlake.operators.audit_sql import QUARANTINE_REJECTS_SQL
from pushlake.operators.cleaning_sql import SILVER_COMMITS_SQL
from pushlake.operators.reports_sql import (
    BRANCH_ACTIVITY_SQL,
    CONTRIBUTOR_CONSISTENCY_SQL,
    REPO_HEALTH_SQL,
)

# The replaced commit table holds exactly the cleaned commits.
SILVER_CREATE_SQL = SILVER_COMMITS_SQL
FULL_REBUILD_SQL = SILVER_COMMITS_SQL

# The quarantine table holds exactly the rejects.
QUARANTINE_TABLE_SQL = QUARANTINE_REJECTS_SQL

GOLD_DAILY_WRITE_SQL = f"""
SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day
FROM ({REPO_HEALTH_SQL})"""

GOLD_MONTHLY_WRITE_SQL = CONTRIBUTOR_CONSISTENCY_SQL

LAND_BRONZE_SQL = r"""
SELECT
    CAST(regexp_extract(source_file, 'bronze/([0-9]{4})/', 1) AS INTEGER) AS year,
    CAST(regexp_extract(source_file, 'bronze/[0-9]{4}/([0-9]{2})/', 1) AS INTEGER) AS month,
    CAST(regexp_extract(source_file, 'bronze/[0-9]{4}/[0-9]{2}/([0-9]{2})/', 1) AS INTEGER) AS day,
    CAST(regexp_extract(source_file, 'bronze/[0-9]{4}/[0-9]{2}/[0-9]{2}/([0-9]{2})/', 1)
         AS INTEGER) AS hour,
    line
FROM archive_lines"""

GOLD_REFRESH_SQL = f"""
WITH rh AS ({REPO_HEALTH_SQL}),
ba AS ({BRANCH_ACTIVITY_SQL}),
cc AS ({CONTRIBUTOR_CONSISTENCY_SQL})
SELECT 'repo_health' AS report, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       count(*) AS row_count
FROM rh GROUP BY ALL
UNION ALL
SELECT 'branch_activity', CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER),
       CAST(day(date) AS INTEGER), count(*)
FROM ba GROUP BY ALL
UNION ALL
SELECT 'contributor_consistency', year, month, CAST(NULL AS INTEGER), count(*)
FROM cc GROUP BY ALL"""
