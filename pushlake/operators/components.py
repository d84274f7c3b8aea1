"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlake.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return tuple(row)


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """`node, component` for every node with a link to another: the smallest node it reaches.

    Distributed union-find by alternating contractions: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours, until
    each node points straight at its root. A step is two aggregations and two
    joins over the links, so no component is ever gathered in one place, and
    the number of steps grows with the logarithm of the graph's size. Each
    step's links go to the shared checkpoint folder. Links with a null end and
    links of a node to itself are ignored; the smallest node of a component is
    listed too.
    """
    links = materialize(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct()
    )
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("nearest"))
        spread = (
            both.join(nearest, "high")
            .where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.least("nearest", "high").alias("low"))
            .distinct()
        )
        lowest = spread.groupBy("high").agg(F.min("low").alias("lowest"))
        pulled = (
            spread.join(lowest, "high")
            .where(F.col("low") != F.col("lowest"))
            .select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        )
        links = materialize(pulled.unionByName(lowest.toDF("high", "low")).distinct())
        previous, state = state, _fingerprint(links)
        if state == previous:
            break
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.toDF("node", "component").unionByName(roots)
