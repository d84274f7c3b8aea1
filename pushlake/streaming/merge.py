"""Per-batch merge of cleaned commits into the stored commit table.

Used from ``foreachBatch``, which may run a batch more than once, so every
step is idempotent: rerunning a batch leaves the table as one run did.

For each key (event_id, commit_sha, nulls equal) in the batch:

- no stored row: the batch row is added;
- a stored row this job owns (it was added by an earlier batch) that sorts
  after the batch row: the batch row replaces it, so the table ends with the
  row ``dedupe_commits`` would keep over the whole input;
- otherwise the stored row stays.

Rows the job did not add (rows present before it started) are never touched.
Replacements rewrite only the day partitions that held a replaced row; all
other changes are appends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlake.functions.columns import null_safe_key_match
from pushlake.operators.marks import may_match, with_mark
from pushlake.operators.periods import narrow_to_key_range
from pushlake.schemas import DAY_PARTITIONS, SILVER_COLUMNS, SILVER_KEY, SILVER_SCHEMA
from pushlake.session import materialize
from pushlake.sources.tables import (
    day_filter,
    append_table,
    empty_partitions,
    read_silver,
    replace_partitions,
    replace_table,
    table_exists,
)

REST = [c for c in SILVER_COLUMNS if c not in SILVER_KEY]
KEY_SCHEMA = "event_id bigint, commit_sha string"


@dataclass
class MergeResult:
    """What a batch changed: rows added and rows removed (as stored before)."""

    added: DataFrame
    removed: DataFrame


def merge_batch(
    batch: DataFrame,
    silver_path: str,
    owned_path: str | None = None,
    journal: str | None = None,
) -> MergeResult:
    """Merge one batch of cleaned, deduplicated commits into the table.

    ``owned_path`` holds the keys this job has added; when it is None every
    stored row counts as owned (the table was built by this job alone).

    ``journal`` is a folder for this batch alone. The days of rows about to be
    removed are written there before the table changes, so that a rerun after a
    stop, which finds those rows gone, still knows them (``changed_days``).

    ``batch`` is read several times, so it should be checkpointed. Only its rows
    that may have a stored partner are compared, and shuffled for it.
    """
    spark: SparkSession = batch.sparkSession
    empty = spark.createDataFrame([], SILVER_SCHEMA)
    if not table_exists(spark, silver_path):
        if owned_path is not None:
            replace_table(batch.select(*SILVER_KEY), owned_path, [])
        replace_table(batch, silver_path, DAY_PARTITIONS)
        return MergeResult(added=read_silver(spark, silver_path), removed=empty)

    stored = read_silver(spark, silver_path)
    partners = materialize(may_match(narrow_to_key_range(stored, batch), batch, SILVER_KEY))
    marked = with_mark(batch, partners, SILVER_KEY)
    fresh, known = marked.where("NOT _marked").drop("_marked"), marked.where("_marked").drop("_marked")
    s = partners.select(*[F.col(c).alias("_s_" + c) for c in SILVER_COLUMNS])
    cond = null_safe_key_match([known[k] for k in SILVER_KEY], [s["_s_" + k] for k in SILVER_KEY])
    # Sizes estimated from compressed files are far too low; without the hint, large tables are broadcast.
    paired = known.join(s.hint("merge"), cond, "left")
    if owned_path is not None and table_exists(spark, owned_path):
        # A run that stopped after recording its keys records them again.
        recorded = spark.read.schema(KEY_SCHEMA).parquet(owned_path)
        owned = may_match(recorded, partners, SILVER_KEY).distinct().select(
            *[F.col(k).alias("_o_" + k) for k in SILVER_KEY], F.lit(True).alias("_owned")
        )
        ocond = null_safe_key_match(
            [paired[k] for k in SILVER_KEY], [owned["_o_" + k] for k in SILVER_KEY]
        )
        paired = paired.join(owned.hint("merge"), ocond, "left").withColumn(
            "_owned", F.coalesce("_owned", F.lit(False))
        )
    else:
        paired = paired.withColumn("_owned", F.lit(owned_path is None))
    has_stored = F.col("_s_commit_sha").isNotNull()
    smaller = F.struct(*REST) < F.struct(*[F.col("_s_" + c) for c in REST])
    decided = paired.withColumn(
        "_action",
        F.when(~has_stored, "add").when(F.col("_owned") & smaller, "replace").otherwise("keep"),
    ).where(F.col("_action") != "keep")
    decided = materialize(decided)

    added = fresh.unionByName(decided.select(*SILVER_COLUMNS))
    removed = decided.where(F.col("_action") == "replace").select(
        *[F.col("_s_" + c).alias(c) for c in SILVER_COLUMNS]
    )
    if owned_path is not None:
        # A replaced row's key is owned already.
        new_keys = fresh.unionByName(decided.where(F.col("_action") == "add").select(*SILVER_COLUMNS))
        append_table(new_keys.select(*SILVER_KEY), owned_path, [])

    removed_parts = [
        tuple(r) for r in removed.select(*DAY_PARTITIONS).distinct().collect()
    ]
    if removed_parts and journal is not None:
        append_table(removed.select(*DAY_PARTITIONS).distinct(), journal, [])
    if removed_parts:
        _drop_rows(spark, stored, removed, removed_parts, silver_path)
    append_table(added, silver_path, DAY_PARTITIONS)
    return MergeResult(added=added, removed=removed)


def _drop_rows(
    spark: SparkSession,
    stored: DataFrame,
    removed: DataFrame,
    parts: list[tuple],
    silver_path: str,
) -> None:
    """Rewrite the listed day partitions without the removed rows."""
    in_parts = stored.where(day_filter(parts))
    gone = removed.select(*[F.col(k).alias("_r_" + k) for k in SILVER_KEY])
    cond = null_safe_key_match([in_parts[k] for k in SILVER_KEY], [gone["_r_" + k] for k in SILVER_KEY])
    kept = materialize(in_parts.join(gone, cond, "left_anti"))
    replace_partitions(kept, silver_path, DAY_PARTITIONS)
    left = {tuple(r) for r in kept.select(*DAY_PARTITIONS).distinct().collect()}
    cleared = [p for p in parts if p not in left]
    if cleared:
        empty_partitions(spark, silver_path, SILVER_SCHEMA, DAY_PARTITIONS, cleared)


def changed_days(batch: DataFrame, journal: str) -> DataFrame:
    """(year, month, day) of every row a merged batch brought or removed, in any of its runs."""
    days = batch.select(*DAY_PARTITIONS)
    if not table_exists(batch.sparkSession, journal):
        return days
    return days.unionByName(batch.sparkSession.read.schema(days.schema).parquet(journal))
