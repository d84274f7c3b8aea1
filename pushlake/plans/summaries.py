"""The stored daily summaries that rolling contributor numbers are answered from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushlake.operators import rolling
from pushlake.plans.rebuild import day_list, on_days, replace_periods
from pushlake.schemas import DAY_PARTITIONS
from pushlake.session import use_utc
from pushlake.sources.tables import read_silver, read_stored, replace_table, table_exists, with_date_parts


def renew_summaries(spark: SparkSession, silver_path: str, path: str, touched: DataFrame | None = None) -> None:
    """Summarise the days that rows of ``touched`` fall in anew; all days if there is no table yet.

    Only the partitions of these days are read and replaced.
    """
    use_utc(spark)
    commits = read_silver(spark, silver_path)
    if touched is None or not table_exists(spark, path):
        replace_table(with_date_parts(rolling.daily_summaries(commits)), path, DAY_PARTITIONS)
        return
    days = day_list(touched)
    if days:
        renewed = with_date_parts(rolling.daily_summaries(on_days(commits, days)))
        replace_periods(renewed, path, rolling.SUMMARY_SCHEMA, DAY_PARTITIONS, days)


def rolling_contributors(spark: SparkSession, path: str) -> DataFrame:
    """Contributors of the last weeks for every repository and day, from the stored summaries alone."""
    return rolling.rolling_contributors(read_stored(use_utc(spark), path, rolling.SUMMARY_SCHEMA))
