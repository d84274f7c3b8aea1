"""Every query with reference SQL equals that SQL on the shared tables."""

import pytest
from helpers import assert_same, duck

from pushlake.operators import audit_sql, cleaning_sql, freshness_sql, hours_sql, reports_sql, sessions, sessions_sql
from pushlake.plans import jobs_sql, lake
from pushlake.sources import archive_sql

CASES = {
    "filter_pushes": cleaning_sql.FILTER_PUSHES_SQL,
    "flatten_commits": cleaning_sql.FLATTEN_COMMITS_SQL,
    "drop_incomplete": cleaning_sql.DROP_INCOMPLETE_SQL,
    "fill_defaults": cleaning_sql.FILL_DEFAULTS_SQL,
    "normalize_commits": cleaning_sql.NORMALIZE_COMMITS_SQL,
    "derive_columns": cleaning_sql.DERIVE_COLUMNS_SQL,
    "dedupe_commits": cleaning_sql.DEDUPE_COMMITS_SQL,
    "silver_commits": cleaning_sql.SILVER_COMMITS_SQL,
    "exclude_bots": reports_sql.EXCLUDE_BOTS_SQL,
    "repo_daily_activity": reports_sql.REPO_DAILY_ACTIVITY_SQL,
    "normalized_activity": reports_sql.NORMALIZED_ACTIVITY_SQL,
    "repo_health": reports_sql.REPO_HEALTH_SQL,
    "branch_daily_counts": reports_sql.BRANCH_DAILY_COUNTS_SQL,
    "top_branches_daily": reports_sql.TOP_BRANCHES_DAILY_SQL,
    "branch_activity": reports_sql.BRANCH_ACTIVITY_SQL,
    "branch_activity_true_counts": reports_sql.BRANCH_ACTIVITY_TRUE_COUNTS_SQL,
    "top_repos_monthly": reports_sql.TOP_REPOS_MONTHLY_SQL,
    "contributor_consistency": reports_sql.CONTRIBUTOR_CONSISTENCY_SQL,
    "contributor_consistency_by_year": reports_sql.CONTRIBUTOR_CONSISTENCY_BY_YEAR_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = data_dir / folder
    if not root.exists():
        pytest.skip(f"no {folder} tables")
    con = duck(root)
    df = getattr(lake, name)(spark, str(root))
    n = assert_same(df, con, CASES[name])
    assert n > 0


MORE_CASES = {
    "cleaning_audit": audit_sql.CLEANING_AUDIT_SQL,
    "redelivered_events": audit_sql.REDELIVERED_EVENTS_SQL,
    "late_arrivals": audit_sql.LATE_ARRIVALS_SQL,
    "repeated_shas": audit_sql.REPEATED_SHAS_SQL,
    "automation_share": audit_sql.AUTOMATION_SHARE_SQL,
    "owner_daily_activity": audit_sql.OWNER_DAILY_ACTIVITY_SQL,
    "scan_day": audit_sql.SCAN_DAY_SQL,
    "touched_periods": audit_sql.TOUCHED_PERIODS_SQL,
    "parse_events": archive_sql.PARSE_EVENTS_SQL,
    "hour_manifest": hours_sql.HOUR_MANIFEST_SQL,
    "freshest_hour": hours_sql.FRESHEST_HOUR_SQL,
    "partition_readiness": hours_sql.PARTITION_READINESS_SQL,
    "gap_backfill": hours_sql.GAP_BACKFILL_SQL,
    "report_freshness": freshness_sql.REPORT_FRESHNESS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MORE_CASES))
def test_more_queries_match_reference_sql(spark, data_dir, folder, name):
    root = data_dir / folder
    con = duck(root)
    df = getattr(lake, name)(spark, str(root))
    n = assert_same(df, con, MORE_CASES[name])
    assert n > 0


JOB_CASES = {
    "quarantine_rejects": jobs_sql.QUARANTINE_TABLE_SQL,
    "silver_create": jobs_sql.SILVER_CREATE_SQL,
    "full_rebuild": jobs_sql.FULL_REBUILD_SQL,
    "gold_daily_write": jobs_sql.GOLD_DAILY_WRITE_SQL,
    "gold_monthly_write": jobs_sql.GOLD_MONTHLY_WRITE_SQL,
    "land_bronze": jobs_sql.LAND_BRONZE_SQL,
    "raw_lines_to_silver": archive_sql.RAW_LINES_TO_SILVER_SQL,
    "gold_refresh": jobs_sql.GOLD_REFRESH_SQL,
}


@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_written_tables_match_reference_sql(spark, data_dir, name):
    root = data_dir / "odd"
    con = duck(root)
    df = getattr(lake, name)(spark, str(root))
    n = assert_same(df, con, JOB_CASES[name])
    assert n > 0


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_redelivery_conflicts_match_reference_sql(spark, data_dir, folder):
    root = data_dir / folder
    df = lake.redelivery_conflicts(spark, str(root))
    n = assert_same(df, duck(root), audit_sql.REDELIVERY_CONFLICTS_SQL)
    assert n > 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_work_sessions_match_reference_sql(spark, data_dir, folder):
    root = data_dir / folder
    con = duck(root)
    con.execute("CREATE VIEW commits AS SELECT * FROM commit_history")
    df = sessions.work_sessions(lake.commit_history(spark, str(root)))
    assert assert_same(df, con, sessions_sql.WORK_SESSIONS_SQL) > 0
