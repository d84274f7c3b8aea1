"""Mixing documents of several sources towards target shares.

DataFrame functions only. Within a source, documents are drawn without
replacement by exponential keys scaled by a quality weight, so a better
document is likelier to be taken early, and the draw is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushlake.session import materialize
from pushlake.sources.tables import broadcast_if_small

# Columns that the mix adds.
ADDED = ("size", "source_size", "target", "copies")
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A quality weight from 0.1 to 1: the share of a text left without digits and ASCII symbols."""
    junk = F.length(text) - F.length(F.translate(text, "0123456789#$%&*+/<=>@[\\]^_`{|}~", ""))
    return F.greatest(F.lit(0.1), 1.0 - F.coalesce(junk / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...], cap: float) -> DataFrame:
    """`source, source_size, target` for a table of `source, source_size`.

    Sources in order of code points, null last, take the weights in turn and
    share `share` times the total size by weight. No target exceeds `cap` times
    its source; what a full source can't take is shared again among the rest.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    everything = Window.partitionBy()
    # Sources fill up in order of limit per weight: `level` is the target per unit
    # of weight if all before this one are full. It falls once sources stop filling
    # up, so the highest level that its source can take in holds for the rest.
    filling = Window.orderBy("fill", F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (
        sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", cap * F.col("source_size"))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("total", share * F.sum("source_size").over(everything))
        .withColumn(
            "level",
            (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after),
        )
        .withColumn("common", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
    )
    target = F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    weights: tuple[float, ...] = (3, 1, 2),
    cap: float = 2.0,
    quality: Column | None = None,
    seed: int = 7,
    slices: int = 1024,
) -> DataFrame:
    """`docs` with `size`, `source_size`, `target` and `copies`, how often the mix takes each one.

    `size` counts words. A target of e whole sources and a rest takes every
    document e times, then once more those with the smallest keys -ln(u) / quality
    until their sizes reach the rest; the last one counts if it brings the sum
    nearer. u is a hash of id, text and seed. `quality` is a positive column,
    by default the share of the text that is neither digits nor symbols.

    To find where a source's budget ends, sizes are summed by `slices` ranges of
    keys; only the range in which the budget ends is sorted, so a source with a
    third of all rows needs no sort of its own.

    Null and empty texts have size 0 and follow the same rule; a null source is
    a source of its own. Rows that repeat id and text have equal keys and are
    taken or left together. Columns named like the added ones are replaced.
    """
    weight = letter_share(F.col("text")) if quality is None else quality
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / 2.0**53
    keyed = docs.withColumns({"size": word_count(F.col("text")), "__key": -F.log(uniform) / weight})
    key_slice = F.floor(slices * (1 - F.exp(-F.col("__key"))))
    drawn = materialize(
        keyed.select("source", "size", F.col("__key").alias("key"), key_slice.alias("slice"))
    )
    sliced = drawn.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    targets = source_targets(
        drawn.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, cap
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(
        targets.withColumn("epochs", epochs)
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "__source")
    )
    same_source = F.col("source").eqNullSafe(F.col("__source"))
    last_slices = (
        sliced.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("slice")))
        .join(plan.where("rest > 0"), same_source)
        .where("upto > rest AND upto - size <= rest")
        .select("__source", F.col("slice").alias("last_slice"), F.expr("rest - upto + size").alias("room"))
    )
    taken = (
        drawn.join(last_slices, same_source & (F.col("slice") == F.col("last_slice")))
        .groupBy("__source", "last_slice", "key")
        .agg(F.sum("size").alias("size"), F.first("room").alias("room"))
        .withColumn("upto", F.sum("size").over(Window.partitionBy("__source").orderBy("key")))
        .groupBy(F.col("__source").alias("s"), F.col("last_slice").alias("__last_slice"))
        .agg(F.max(F.when(F.expr("upto - size / 2 <= room"), F.col("key"))).alias("__last_key"))
    )
    decided = materialize(
        plan.join(taken, F.col("__source").eqNullSafe(F.col("s")), "left").select(
            "__source", "source_size", "target", F.col("epochs").alias("__epochs"), "__last_slice", "__last_key"
        )
    )
    once_more = (key_slice < F.col("__last_slice")) | (F.col("__key") <= F.col("__last_key"))
    return (
        keyed.drop(*ADDED[1:])
        .join(broadcast_if_small(decided), same_source)
        .withColumn("copies", F.col("__epochs") + F.coalesce(once_more, F.lit(False)).cast("long"))
        .drop("__source", "__key", "__epochs", "__last_slice", "__last_key")
    )
