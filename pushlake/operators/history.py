"""The history of a branch, from pushes linked by the commits before and after.

A push moves a branch from one commit to another. Its predecessor is the push
that brought the branch to where it starts, so pushes form chains. A branch
that returns to a commit it had left, or leaves a commit twice, was rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushlake.session import materialize

# What a branch stands at before it exists.
NO_COMMIT = "0" * 40

BRANCH = ["repo_name", "ref"]


def with_predecessors(pushes: DataFrame) -> DataFrame:
    """`event_id, repo_name, ref, predecessor_id, rewritten` of every push, copies counting once.

    Every push shows up at the commit it leaves and at the one it reaches. The
    rows of one commit of one branch, in order, tell which earlier push reached
    it last and whether an earlier one left it, so no pushes are paired.
    """
    known = pushes.groupBy("event_id").agg(F.min(F.struct(*BRANCH, "before_sha", "head_sha")).alias("push"))
    known = known.select("event_id", "push.*")
    sides = [
        known.select("event_id", *BRANCH, F.lit(side).alias("side"), F.nullif(c, F.lit(NO_COMMIT)).alias("sha"))
        for side, c in enumerate(("before_sha", "head_sha"))
    ]
    # A push leaves a commit before it reaches one, so it never finds itself.
    earlier = Window.partitionBy(*BRANCH, "sha").orderBy("event_id", "side")
    named = F.col("sha").isNotNull()
    places = sides[0].unionByName(sides[1]).withColumns(
        {
            "reached": F.when(named, F.max(F.when(F.col("side") == 1, F.col("event_id"))).over(earlier)),
            "left": F.when(named, F.min(F.when(F.col("side") == 0, F.col("event_id"))).over(earlier)),
        }
    )
    own = places.groupBy("event_id", *BRANCH).agg(
        F.max(F.when(F.col("side") == 0, F.col("sha"))).alias("start"),
        F.max(F.when(F.col("side") == 0, F.col("reached"))).alias("predecessor_id"),
        F.coalesce(F.max(F.when(F.col("side") == 1, F.col("left") < F.col("event_id"))), F.lit(False)).alias("returned"),
    )
    alike = Window.partitionBy(*BRANCH, "start", "predecessor_id").orderBy("event_id")
    repeated = F.col("start").isNotNull() & (F.min("event_id").over(alike) < F.col("event_id"))
    return own.select("event_id", *BRANCH, "predecessor_id", (F.col("returned") | repeated).alias("rewritten"))


def follow_chains(links: DataFrame) -> DataFrame:
    """`event_id, chain_id, position`: where going from predecessor to predecessor ends, and after how many pushes.

    Each round doubles how far every push has looked ahead, so even the longest
    chain takes only as many rounds as its length has binary digits. Pushes that
    have arrived are put aside.
    """
    ahead = materialize(
        links.select(
            "event_id",
            F.coalesce("predecessor_id", "event_id").alias("at"),
            F.col("predecessor_id").isNotNull().cast("long").alias("steps"),
            F.col("predecessor_id").isNull().alias("done"),
        )
    )
    finished = []
    while True:
        finished.append(ahead.where("done"))
        open_ = ahead.where("NOT done")
        if open_.isEmpty():
            break
        # Whatever a push looks at has looked as far itself, or has arrived.
        seen = _union([*finished, open_])
        further = seen.select(F.col("event_id").alias("at"), F.col("at").alias("_at"), F.col("steps").alias("_steps"), "done")
        ahead = materialize(
            open_.drop("done")
            .join(further, "at")
            .select("event_id", F.col("_at").alias("at"), (F.col("steps") + F.col("_steps")).alias("steps"), "done")
        )
    return _union(finished).select("event_id", F.col("at").alias("chain_id"), (F.col("steps") + 1).alias("position"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def branch_history(pushes: DataFrame) -> DataFrame:
    """Every push with its predecessor, its place in its chain, and whether it rewrote history."""
    linked = materialize(with_predecessors(pushes))
    chains = follow_chains(linked)
    return linked.join(chains, "event_id").select(
        "event_id", *BRANCH, "predecessor_id", "chain_id", "position", "rewritten"
    )
