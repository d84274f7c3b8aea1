"""Archive hours: which hours exist, which have landed, and which to fetch.

The hourly ingest names each archive hour by a source address and a storage
key ``bronze/yyyy/MM/dd/HH/data.json.gz``. These operators turn hour ranges,
file listings and ingest runs into tables, so gaps, empty files and partial
uploads are visible and repairable with ordinary joins. Hour ranges are
generated with ``sequence`` inside Spark; a range of H hours makes H rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlake.functions.columns import archive_key

DEFAULT_URL_TEMPLATE = "https://archive.example/{ts}.json.gz"

# Hour stamp used in source addresses: zero-padded, 24-hour.
URL_HOUR_FORMAT = "yyyy-MM-dd-HH"

STORES = ("local", "object")

# A listed file of an hour: its key, optionally with the '.tmp' of an upload
# still in progress.
LISTED_KEY_REGEX = r"bronze/(\d{4})/(\d{2})/(\d{2})/(\d{2})/data\.json\.gz(\.tmp)?$"

# Look-back of the hourly ingest, in hours before the hour it runs in. The
# newest candidate is probed but never chosen, so the window starts 2 hours back.
MIN_LAG_HOURS = 2
MAX_LAG_HOURS = 24


def hour_range(first: Column, last: Column) -> Column:
    """Array of whole hours from floor(first) to last; empty when first > last."""
    start = F.date_trunc("hour", first)
    return F.when(
        start <= last,
        F.sequence(start, last, F.expr("INTERVAL 1 HOUR")),
    ).otherwise(F.array().cast("array<timestamp>"))


def hour_manifest_between(bounds: DataFrame, template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    """One row per hour between each row's ``first`` and ``last`` columns."""
    hours = bounds.select(F.explode(hour_range(F.col("first"), F.col("last"))).alias("hour_start"))
    return hours.select(
        "hour_start",
        F.replace(F.lit(template), F.lit("{ts}"), F.date_format("hour_start", URL_HOUR_FORMAT)).alias(
            "url"
        ),
        archive_key("hour_start").alias("bronze_key"),
    )


def hour_manifest(
    runs: DataFrame,
    first: str | None = None,
    last: str | None = None,
    template: str = DEFAULT_URL_TEMPLATE,
) -> DataFrame:
    """Hours from ``first`` to ``last`` (UTC text); defaults span the runs' logical hours."""
    bounds = runs.agg(
        (F.to_timestamp(F.lit(first)) if first else F.min("logical_time")).alias("first"),
        (F.to_timestamp(F.lit(last)) if last else F.max("logical_time")).alias("last"),
    )
    return hour_manifest_between(bounds, template)


def listed_hours(files: DataFrame) -> DataFrame:
    """Archive listings with the hour each path belongs to and whether it is partial."""
    key = F.regexp_extract("path", LISTED_KEY_REGEX, 0)
    stamp = F.concat(
        F.regexp_extract("path", LISTED_KEY_REGEX, 1),
        F.lit("-"),
        F.regexp_extract("path", LISTED_KEY_REGEX, 2),
        F.lit("-"),
        F.regexp_extract("path", LISTED_KEY_REGEX, 3),
        F.lit(" "),
        F.regexp_extract("path", LISTED_KEY_REGEX, 4),
    )
    return (
        files.where(key != "")
        .withColumn("hour_start", F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH")))
        .withColumn("partial", F.regexp_extract("path", LISTED_KEY_REGEX, 5) != "")
        .where(F.col("hour_start").isNotNull())
    )


def freshest_hour(
    runs: DataFrame,
    files: DataFrame,
    store: str = "object",
    min_lag_hours: int = MIN_LAG_HOURS,
    max_lag_hours: int = MAX_LAG_HOURS,
) -> DataFrame:
    """For each run, the newest hour available at its start within the look-back.

    Each run expands to its fixed number of candidate hours, which are then
    equi-joined with the available files, so there is no range join.
    """
    available = (
        listed_hours(files)
        .where((F.col("store") == store) & ~F.col("partial") & (F.col("size_bytes") > 0))
        .select("hour_start", "modified_at")
    )
    base = F.date_trunc("hour", F.col("started_at"))
    candidates = runs.select(
        "run_id",
        F.col("started_at").alias("as_of"),
        F.explode(
            F.sequence(
                base - F.make_dt_interval(hours=F.lit(max_lag_hours)),
                base - F.make_dt_interval(hours=F.lit(min_lag_hours)),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start"),
    )
    found = (
        candidates.join(available, "hour_start")
        .where(F.col("modified_at") <= F.col("as_of"))
        .groupBy("run_id")
        .agg(F.max("hour_start").alias("fresh_hour"))
    )
    return (
        runs.select("run_id", F.col("started_at").alias("as_of"))
        .join(found, "run_id", "left")
        .select(
            "run_id",
            "as_of",
            "fresh_hour",
            F.when(F.col("fresh_hour").isNotNull(), archive_key("fresh_hour")).alias("bronze_key"),
        )
    )


def _expected(spark: SparkSession, first: str, last: str) -> DataFrame:
    bounds = spark.range(1).select(
        F.to_timestamp(F.lit(first)).alias("first"), F.to_timestamp(F.lit(last)).alias("last")
    )
    return bounds.select(F.explode(hour_range(F.col("first"), F.col("last"))).alias("hour_start"))


def partition_readiness(
    files: DataFrame,
    first: str = "2025-06-01 00:00:00",
    last: str = "2025-07-31 23:00:00",
    stores: tuple[str, ...] = STORES,
) -> DataFrame:
    """Per expected hour and store: complete file present, its size and landing, partials."""
    spark = files.sparkSession
    expected = _expected(spark, first, last).withColumn(
        "store", F.explode(F.array(*[F.lit(s) for s in stores]))
    )
    listed = listed_hours(files)
    per_hour = listed.groupBy("hour_start", "store").agg(
        F.max(F.when(~F.col("partial"), F.struct("modified_at", "size_bytes"))).alias("_file"),
        F.max(F.col("partial").cast("int")).alias("_partial"),
    )
    joined = expected.join(per_hour, ["hour_start", "store"], "left")
    present = F.col("_file").isNotNull()
    return joined.select(
        "hour_start",
        "store",
        present.alias("present"),
        F.col("_file.size_bytes").alias("size_bytes"),
        F.col("_file.modified_at").alias("landed_at"),
        F.coalesce(F.col("_partial") == 1, F.lit(False)).alias("partial"),
        (present & F.coalesce(F.col("_file.size_bytes") > 0, F.lit(False))).alias("ready"),
    )


def gap_backfill(
    files: DataFrame,
    first: str = "2025-06-01 00:00:00",
    last: str = "2025-07-31 23:00:00",
    target: str = "local",
    source: str = "object",
) -> DataFrame:
    """Hours the ``target`` store lacks a non-empty file for, with a ``source`` copy."""
    spark = files.sparkSession
    listed = listed_hours(files)
    complete = ~F.col("partial")
    at_target = listed.where(F.col("store") == target).groupBy("hour_start").agg(
        F.max((complete & (F.col("size_bytes") > 0)).cast("int")).alias("_good"),
        F.max((complete & (F.col("size_bytes") == 0)).cast("int")).alias("_empty"),
        F.max(F.col("partial").cast("int")).alias("_partial"),
    )
    at_source = (
        listed.where((F.col("store") == source) & complete & (F.col("size_bytes") > 0))
        .groupBy("hour_start")
        .agg(F.max("path").alias("source_path"))
    )
    gaps = (
        _expected(spark, first, last)
        .join(at_target, "hour_start", "left")
        .where(F.coalesce(F.col("_good"), F.lit(0)) == 0)
    )
    state = (
        F.when(F.col("_empty") == 1, "empty").when(F.col("_partial") == 1, "partial").otherwise("absent")
    )
    return gaps.join(at_source, "hour_start", "left").select(
        "hour_start", state.alias("local_state"), "source_path"
    )
