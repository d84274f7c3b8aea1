"""The scheduled hourly cycle, and replaying a backlog one archive hour at a time.

One cycle: choose the freshest archive hour for an ingest run, land that
hour's raw lines, check that they landed, merge its commits into the commit
table (new keys only), then rebuild the report periods the hour touched.

A replay walks archive files in hour order, one merge-and-rebuild step per
file or per run of files, recording the finished files in a progress table so
that a stopped replay resumes after the last finished step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlake.operators import cleaning, hours, periods
from pushlake.plans.rebuild import rebuild_touched_reports
from pushlake.schemas import DAY_PARTITIONS
from pushlake.session import materialize, use_utc
from pushlake.sources import archive
from pushlake.sources.tables import append_table, read_silver, table_exists
from pushlake.streaming.merge import changed_days, merge_batch

CYCLE_SCHEMA = (
    "run_id long, as_of timestamp, fresh_hour timestamp, bronze_key string, "
    "status string, lines_landed long, commits_read long, commits_added long, days_rebuilt long"
)


def hourly_cycle(
    spark: SparkSession,
    runs: DataFrame,
    files: DataFrame,
    source_lines: DataFrame,
    silver_path: str,
    gold_root: str,
    bronze_root: str,
    run_id: int | None = None,
) -> DataFrame:
    """Run one cycle for ``run_id`` (default: the latest run); returns its summary row.

    ``source_lines`` stands for the remote archive: raw lines with their
    ``source_file`` key. Only the chosen hour is read from it and landed.
    """
    use_utc(spark)
    chosen = hours.freshest_hour(runs, files)
    if run_id is None:
        chosen = chosen.orderBy(F.col("as_of").desc(), F.col("run_id").desc()).limit(1)
    else:
        chosen = chosen.where(F.col("run_id") == run_id)
    run = chosen.first()
    if run is None:
        raise ValueError(f"no ingest run {run_id}")

    def summary(status, landed=0, read=0, added=0, days=0):
        row = (run.run_id, run.as_of, run.fresh_hour, run.bronze_key, status, landed, read, added, days)
        return spark.createDataFrame([row], CYCLE_SCHEMA)

    if run.fresh_hour is None:
        return summary("no_fresh_hour")
    h = run.fresh_hour
    hour_lines = source_lines.where(F.col("source_file") == run.bronze_key)
    n_expected = hour_lines.count()
    if n_expected == 0:
        return summary("not_available")
    archive.land_bronze(hour_lines, bronze_root)
    landed = archive.read_landed(spark, bronze_root).where(
        (F.col("year") == h.year)
        & (F.col("month") == h.month)
        & (F.col("day") == h.day)
        & (F.col("hour") == h.hour)
    )
    n_landed = landed.count()
    if n_landed != n_expected:
        return summary("not_landed", n_landed)
    events = archive.decode_lines(
        landed.select(F.lit(run.bronze_key).alias("source_file"), "line")
    )
    new = materialize(cleaning.silver_commits(events))
    if table_exists(spark, silver_path):
        stored = periods.narrow_to_key_range(read_silver(spark, silver_path), new)
        added = materialize(periods.unseen_commits(new, stored))
    else:
        added = new
    append_table(added, silver_path, DAY_PARTITIONS)
    touched = new.select(*DAY_PARTITIONS)
    days = touched.where(F.col("year").isNotNull()).distinct().count()
    rebuild_touched_reports(spark, silver_path, gold_root, touched)
    return summary("refreshed", n_landed, new.count(), added.count(), days)


PROGRESS_SCHEMA = "source_file string"


def replay_hours(
    spark: SparkSession,
    events: DataFrame,
    silver_path: str,
    gold_root: str,
    state_dir: str,
    files_per_step: int = 1,
    max_steps: int | None = None,
) -> DataFrame:
    """Process archive files in hour order, carrying the tables forward.

    Each step merges the cleaned commits of the next ``files_per_step`` files
    like the incremental refresh (new keys; rows this replay added may be
    replaced by a row that sorts first; earlier rows untouched) and rebuilds the
    periods they touch. Merging several hours at once gives the same tables as
    merging them one by one, in fewer steps. A step's files are then recorded,
    so a rerun skips every finished step, whatever number of files it takes at
    a time. ``max_steps`` stops early, leaving the rest to the next run.
    """
    use_utc(spark)
    base = state_dir.rstrip("/")
    owned, progress = f"{base}/owned_keys", f"{base}/progress"
    done = set()
    if table_exists(spark, progress):
        done = {r[0] for r in spark.read.schema(PROGRESS_SCHEMA).parquet(progress).collect()}
    pending = [
        r[0]
        for r in events.select("source_file").distinct().orderBy("source_file").collect()
        if r[0] not in done
    ]
    steps = [pending[i : i + files_per_step] for i in range(0, len(pending), files_per_step)]
    for files in steps[:max_steps]:
        # The range lets the reader skip other files; some within it may be finished already.
        batch = events.where(F.col("source_file").between(files[0], files[-1]) & F.col("source_file").isin(files))
        new = materialize(cleaning.silver_commits(batch))
        # A stopped step runs again from its first file, perhaps over more or fewer files.
        journal = f"{base}/removed_days/{files[0].replace('/', '-')}"
        merge_batch(new, silver_path, owned_path=owned, journal=journal)
        rebuild_touched_reports(spark, silver_path, gold_root, changed_days(new, journal))
        append_table(spark.createDataFrame([(file,) for file in files], PROGRESS_SCHEMA), progress, [])
    return read_silver(spark, silver_path)
