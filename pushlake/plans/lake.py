"""Queries bound to a lake folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds one Parquet table
per name (``archive_events``, ``archive_lines``, ``commit_history``,
``archive_files``, ``ingest_runs``, ``author_labels``), and returns a lazy
DataFrame. They pin the session to UTC, since report days are UTC days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushlake.operators import approx, audit, classifier, cleaning, freshness, history, hours, people, periods, reports
from pushlake.plans import jobs
from pushlake.session import use_utc, work_dir
from pushlake.sources import archive
from pushlake.sources.tables import read_table


def archive_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "archive_events")


def commit_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "commit_history")


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "archive_lines")


def archive_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "archive_files")


def ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "ingest_runs")


def author_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "author_labels")


def report_writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "report_writes")


def branch_pushes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "branch_pushes")


# Cleaning steps over the decoded archive records.


def filter_pushes(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.filter_pushes(archive_events(spark, root))


def flatten_commits(spark: SparkSession, root: str) -> DataFrame:
    return filter_pushes(spark, root).transform(cleaning.flatten_commits)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return flatten_commits(spark, root).transform(cleaning.drop_incomplete)


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    return drop_incomplete(spark, root).transform(cleaning.fill_defaults)


def normalize_commits(spark: SparkSession, root: str) -> DataFrame:
    return fill_defaults(spark, root).transform(cleaning.normalize_commits)


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    return normalize_commits(spark, root).transform(cleaning.derive_columns)


def dedupe_commits(spark: SparkSession, root: str) -> DataFrame:
    return derive_columns(spark, root).transform(cleaning.dedupe_commits)


def silver_commits(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.silver_commits(archive_events(spark, root))


# Reports and their steps over the stored commit table.


def exclude_bots(spark: SparkSession, root: str) -> DataFrame:
    return reports.exclude_bots(commit_history(spark, root))


def repo_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.repo_daily_activity(commit_history(spark, root))


def normalized_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.normalized_activity(repo_daily_activity(spark, root))


def repo_health(spark: SparkSession, root: str) -> DataFrame:
    return reports.repo_health(commit_history(spark, root))


def branch_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.branch_daily_counts(commit_history(spark, root))


def top_branches_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_branches_daily(branch_daily_counts(spark, root))


def branch_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.branch_activity(commit_history(spark, root))


def branch_activity_true_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.branch_activity(commit_history(spark, root), true_counts=True)


def top_repos_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_repos_monthly(commit_history(spark, root))


def contributor_consistency(spark: SparkSession, root: str) -> DataFrame:
    return reports.contributor_consistency(commit_history(spark, root))


def contributor_consistency_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.contributor_consistency(commit_history(spark, root), by_year=True)


# Archive sources.


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    return archive.decode_lines(archive_lines(spark, root))


def scan_day(spark: SparkSession, root: str, day: str = "2025-07-10") -> DataFrame:
    return archive.scan_day(archive_events(spark, root), day)


# Audits of the archive and of the stored commits.


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.cleaning_audit(archive_events(spark, root))


def redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    return audit.redelivered_events(archive_events(spark, root))


def redelivery_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audit.redelivery_conflicts(derive_columns(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return audit.late_arrivals(archive_events(spark, root))


def repeated_shas(spark: SparkSession, root: str) -> DataFrame:
    return audit.repeated_shas(commit_history(spark, root))


def automation_share(spark: SparkSession, root: str) -> DataFrame:
    return audit.automation_share(commit_history(spark, root))


def owner_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return audit.owner_daily_activity(commit_history(spark, root))


# Archive hours.


def hour_manifest(spark: SparkSession, root: str) -> DataFrame:
    return hours.hour_manifest(ingest_runs(spark, root))


def freshest_hour(spark: SparkSession, root: str) -> DataFrame:
    return hours.freshest_hour(ingest_runs(spark, root), archive_files(spark, root))


def partition_readiness(spark: SparkSession, root: str) -> DataFrame:
    return hours.partition_readiness(archive_files(spark, root))


def gap_backfill(spark: SparkSession, root: str) -> DataFrame:
    return hours.gap_backfill(archive_files(spark, root))


# Stored reports and branches over time.


def report_freshness(spark: SparkSession, root: str) -> DataFrame:
    return freshness.report_freshness(archive_events(spark, root), report_writes(spark, root))


def restated_health(spark: SparkSession, root: str) -> DataFrame:
    return freshness.restated_health(archive_events(spark, root), report_writes(spark, root))


def branch_history(spark: SparkSession, root: str) -> DataFrame:
    return history.branch_history(branch_pushes(spark, root))


# Approximate report steps.


def approx_repo_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_repo_daily_activity(commit_history(spark, root))


def approx_top_repos_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_repos_monthly(commit_history(spark, root))


def approx_daily_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_count_quantiles(repo_daily_activity(spark, root))


# Incremental planning.


def touched_periods(spark: SparkSession, root: str) -> DataFrame:
    stored = commit_history(spark, root)
    added = periods.unseen_commits(silver_commits(spark, root), stored)
    return periods.touched_periods(added, stored)


# Jobs that write tables. Each call writes under a new folder in the session's
# shared checkpoint folder and returns the stored table read back.


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    return jobs.write_quarantine(archive_events(spark, root), work_dir(spark, "quarantine"))


def silver_create(spark: SparkSession, root: str) -> DataFrame:
    return jobs.create_silver(archive_events(spark, root), work_dir(spark, "silver"))


def raw_lines_to_silver(spark: SparkSession, root: str) -> DataFrame:
    return jobs.rebuild_silver_from_lines(archive_lines(spark, root), work_dir(spark, "silver"))


def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    bronze = work_dir(spark, "bronze")
    archive.land_bronze(archive_lines(spark, root), bronze)
    return archive.read_landed(spark, bronze)


def gold_daily_write(spark: SparkSession, root: str) -> DataFrame:
    gold = work_dir(spark, "gold")
    report = jobs.compute_report("repo_health", commit_history(spark, root))
    jobs.write_report(report, jobs.report_path(gold, "repo_health"), "repo_health", create=True)
    return jobs.read_report(spark, gold, "repo_health")


def gold_monthly_write(spark: SparkSession, root: str) -> DataFrame:
    gold = work_dir(spark, "gold")
    name = "contributor_consistency"
    report = jobs.compute_report(name, commit_history(spark, root))
    jobs.write_report(report, jobs.report_path(gold, name), name, create=True)
    return jobs.read_report(spark, gold, name)


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    return jobs.refresh_gold(commit_history(spark, root), work_dir(spark, "gold"))


def full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "rebuild")
    return jobs.full_rebuild(archive_events(spark, root), f"{base}/silver", f"{base}/gold")


def automation_author_classifier(spark: SparkSession, root: str) -> DataFrame:
    return jobs.write_author_scores(
        commit_history(spark, root), author_labels(spark, root), work_dir(spark, "authors")
    )


def scored_repo_health(spark: SparkSession, root: str) -> DataFrame:
    commits = commit_history(spark, root)
    scores, _ = classifier.automation_author_scores(commits, author_labels(spark, root))
    return reports.repo_health_excluding(commits, scores.where("is_automation"))


def push_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return people.push_size_distribution(commit_history(spark, root))


def ordered_reports(spark: SparkSession, root: str) -> DataFrame:
    """The three reports exported in reading order; returns where each of their rows stands.

    Every report is written with all its columns, sorted, to a folder of its own.
    """
    commits, folder = commit_history(spark, root), work_dir(spark, "exports")
    return jobs.export_reports(commits, folder)
