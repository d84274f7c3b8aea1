"""Structured Streaming jobs over archive files and stored commits.

Sources are file streams: landed archive hours (JSON lines under
``year=/month=/day=/hour=`` folders) or Parquet commit files. Every job keeps
its progress in a checkpoint folder, so a stopped job restarts where it left
off, and writes through ``foreachBatch`` with idempotent table operations, so
a batch that runs twice leaves the same tables. There are no watermarks: late
records are never dropped, and each touched report period is recomputed whole
from the stored table, which is what makes the end state equal a batch run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pushlake.functions.columns import null_safe_key_match
from pushlake.operators import cleaning, reports
from pushlake.schemas import (
    DAY_PARTITIONS,
    EVENT_SCHEMA,
    REPO_HEALTH_SCHEMA,
    REPO_HEALTH_TABLE_SCHEMA,
    SILVER_SCHEMA,
    field_names,
)
from pushlake.session import materialize, use_utc
from pushlake.sources.archive import HOUR_PARTITIONS
from pushlake.sources.tables import (
    read_silver,
    read_if_stored,
    read_stored,
    replace_partitions,
    table_exists,
    with_date_parts,
)
from pushlake.plans.rebuild import day_list, on_days, rebuild_touched_reports, replace_periods
from pushlake.streaming.merge import changed_days, merge_batch

LANDED_EVENT_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(c, T.IntegerType()) for c in HOUR_PARTITIONS]
)

VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("commits", T.LongType()),
        T.StructField("pushes", T.LongType()),
        T.StructField("repos", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

AUTHOR_DAY_SCHEMA = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)


def read_archive_stream(
    spark: SparkSession, landed_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed archive hours as a stream of decoded records with ``source_file``."""
    reader = spark.readStream.schema(LANDED_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.json(landed_root)
    source = F.format_string("bronze/%04d/%02d/%02d/%02d/data.json.gz", *HOUR_PARTITIONS)
    return df.withColumn("source_file", source).drop(*HOUR_PARTITIONS)


def read_commit_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stored commit files as a stream, columns in cleaned-table order."""
    reader = spark.readStream.schema(SILVER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now, in as many batches as the source allows."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stream_silver(
    spark: SparkSession,
    landed_root: str,
    silver_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Build the commit table from archive hours as they arrive.

    Each batch is cleaned and deduplicated, then merged by key; a row that
    sorts before the stored one replaces it, so the final table equals the
    cleaned commits of the whole archive however the input was batched.
    """
    use_utc(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = materialize(cleaning.silver_commits(batch))
        merge_batch(new, silver_path)

    run_until_caught_up(read_archive_stream(spark, landed_root, max_files_per_trigger), on_batch, checkpoint)
    return read_if_stored(spark, silver_path, SILVER_SCHEMA)


def incremental_refresh(
    spark: SparkSession,
    landed_root: str,
    silver_path: str,
    gold_root: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge newly landed archive hours into the commit table and repair reports.

    Rows stored before the job started are never changed. Periods to rebuild
    come from the whole batch and from a journal of removed rows' days, so a
    retried batch whose merge already happened still rebuilds its reports.
    """
    use_utc(spark)
    owned = f"{state_dir.rstrip('/')}/owned_keys"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = materialize(cleaning.silver_commits(batch))
        journal = f"{state_dir.rstrip('/')}/removed_days/{batch_id}"
        merge_batch(new, silver_path, owned_path=owned, journal=journal)
        rebuild_touched_reports(spark, silver_path, gold_root, changed_days(new, journal))

    run_until_caught_up(
        read_archive_stream(spark, landed_root, max_files_per_trigger),
        on_batch,
        f"{state_dir.rstrip('/')}/checkpoint",
    )
    return read_silver(spark, silver_path)


def hourly_volume(commits: DataFrame) -> DataFrame:
    """Commits, distinct pushes and distinct repositories per one-hour window."""
    return (
        commits.where(F.col("created_at").isNotNull())
        .groupBy(F.window("created_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.count_distinct("event_id").alias("pushes"),
            F.count_distinct("repo_name").alias("repos"),
        )
        .select(F.col("w.start").alias("window_start"), "commits", "pushes", "repos")
    )


def hourly_commit_volume(
    spark: SparkSession,
    landed_root: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly commit volume of the archive stream, each commit counted once.

    The stream keeps its own deduplicated commit table; each batch recomputes
    the windows of the days it touched from that table.
    """
    use_utc(spark)
    base = state_dir.rstrip("/")
    silver_path, volume_path = f"{base}/commits", f"{base}/volume"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = materialize(cleaning.silver_commits(batch))
        journal = f"{base}/removed_days/{batch_id}"
        merge_batch(new, silver_path, journal=journal)
        days = day_list(changed_days(new, journal))
        if not days:
            return
        day_rows = on_days(read_silver(spark, silver_path), days)
        volume = with_date_parts(hourly_volume(day_rows), "window_start")
        replace_periods(volume, volume_path, VOLUME_SCHEMA, DAY_PARTITIONS, days)

    run_until_caught_up(
        read_archive_stream(spark, landed_root, max_files_per_trigger),
        on_batch,
        f"{base}/checkpoint",
    )
    volume = read_if_stored(spark, volume_path, VOLUME_SCHEMA)
    return volume.select("window_start", "commits", "pushes", "repos")


def _author_day_counts(commits: DataFrame) -> DataFrame:
    """Streaming state: non-automation commits per (repository, day, author name)."""
    return (
        commits.transform(reports.exclude_bots)
        .transform(reports.with_date)
        .groupBy("repo_name", "date", "author_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _upsert_author_days(updates: DataFrame, path: str) -> list[tuple]:
    """Replace the updated (repository, day, author) totals; returns the touched days."""
    spark = updates.sparkSession
    updates = materialize(with_date_parts(updates, "date"))
    days = day_list(updates)
    if not days:
        return days
    if table_exists(spark, path):
        old = on_days(read_stored(spark, path, AUTHOR_DAY_SCHEMA), days)
        keys = ["repo_name", "date", "author_name"]
        upd = updates.select(*[F.col(k).alias("_u_" + k) for k in keys])
        cond = null_safe_key_match([old[k] for k in keys], [upd["_u_" + k] for k in keys])
        merged = old.join(upd, cond, "left_anti").unionByName(updates)
    else:
        merged = updates
    replace_partitions(materialize(merged), path, DAY_PARTITIONS)
    return days


def _activity_from_author_days(author_days: DataFrame) -> DataFrame:
    return author_days.groupBy("repo_name", "date").agg(
        F.sum("n").cast("long").alias("commit_count"),
        F.count(F.lit(1)).alias("contributor_count"),
    )


def stream_repo_daily_activity(
    spark: SparkSession,
    source: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Repository-day activity kept current as commit files stream in.

    Spark's checkpointed state holds one count per (repository, day, author);
    each batch's updated totals replace the stored ones, and the activity is an
    aggregate of that table. Late rows update their own day; nothing expires.
    """
    use_utc(spark)
    base = state_dir.rstrip("/")
    counts_path = f"{base}/author_days"

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        _upsert_author_days(updates, counts_path)

    stream = _author_day_counts(read_commit_stream(spark, source, max_files_per_trigger))
    run_until_caught_up(stream, on_batch, f"{base}/checkpoint", output_mode="update")
    return _activity_from_author_days(read_if_stored(spark, counts_path, AUTHOR_DAY_SCHEMA))


def stream_repo_health(
    spark: SparkSession,
    source: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    top_n: int = 50,
) -> DataFrame:
    """The daily health report maintained as commit files stream in.

    After each batch, every day with new rows is recomputed whole from the
    stored per-author counts and its report partition replaced.
    """
    use_utc(spark)
    base = state_dir.rstrip("/")
    counts_path, health_path = f"{base}/author_days", f"{base}/repo_health"

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        days = _upsert_author_days(updates, counts_path)
        if not days:
            return
        author_days = on_days(read_stored(spark, counts_path, AUTHOR_DAY_SCHEMA), days)
        health = with_date_parts(
            reports.repo_health_from_activity(_activity_from_author_days(author_days), top_n)
        )
        replace_periods(health, health_path, REPO_HEALTH_TABLE_SCHEMA, DAY_PARTITIONS, days)

    stream = _author_day_counts(read_commit_stream(spark, source, max_files_per_trigger))
    run_until_caught_up(stream, on_batch, f"{base}/checkpoint", output_mode="update")
    health = read_if_stored(spark, health_path, REPO_HEALTH_TABLE_SCHEMA)
    return health.select(*field_names(REPO_HEALTH_SCHEMA))
