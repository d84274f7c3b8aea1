"""Ranking repositories by the contributors they share.

Somebody at a repository goes to one of its contributors, from there to one of
that contributor's repositories, and once in a while to any repository at all.
The share of time spent at a repository is its score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlake.operators.numbering import number_rows
from pushlake.operators.reports import exclude_bots
from pushlake.session import materialize

FOLLOW = 0.85
NOBODY = ["unknown", ""]


def visit_shares(links: DataFrame, follow: float = FOLLOW, error: float = 1e-4, max_rounds: int = 100) -> DataFrame:
    """`repo, members, score` from distinct `repo, member` links; scores sum to 1.

    The scores solve x = A x for one step A of the walk. Walking step by step
    takes about a hundred rounds. As links work both ways, A has real
    eigenvalues from 0 to `follow`, and Chebyshev's iteration, which knows that
    range, takes about twenty. What a step still changes, compared with the share
    that comes from anywhere, bounds the relative error of every score. Raises
    an error if that is not below `error` after `max_rounds`.
    """
    members = links.groupBy("repo").agg(F.count("*").alias("members"))
    repos = links.groupBy("member").agg(F.count("*").alias("repos"))
    edges = materialize(links.join(members, "repo").join(repos, "member"))
    state = materialize(members)
    count = state.count()
    if not count:
        return state.withColumn("score", F.lit(0.0))
    anywhere = (1 - follow) / count
    middle, half = 1 - follow / 2, follow / 2
    state = state.withColumns({"score": F.lit(1 / count), "move": F.lit(0.0)})
    factor = 0.0
    for _ in range(max_rounds):
        passed = edges.join(state.select("repo", "score"), "repo").withColumn("part", F.col("score") / F.col("members"))
        given = passed.groupBy("member").agg((F.sum("part") / F.first("repos")).alias("part"))
        arrived = edges.select("repo", "member").join(given, "member").groupBy("repo").agg(F.sum("part").alias("part"))
        left = follow * F.col("part") + anywhere - F.col("score")
        stepped = materialize(state.join(arrived, "repo").withColumn("left", left).drop("part"))
        if stepped.agg(F.max(F.abs("left"))).first()[0] <= error * anywhere:
            return stepped.select("repo", "members", "score")
        following = 1 / (2 * middle / half - factor) if factor else half / middle
        move = (
            following * factor * F.col("move") + 2 * following / half * F.col("left")
            if factor
            else F.col("left") / middle
        )
        state = stepped.withColumn("move", move).withColumn("score", F.col("score") + F.col("move")).drop("left")
        factor = following
    raise RuntimeError(f"scores have not settled after {max_rounds} rounds")


def central_repositories(commits: DataFrame) -> DataFrame:
    """Every repository with its number of contributors, its score and its rank.

    A contributor is an email address; how often somebody committed does not
    matter. Automation, placeholder addresses and rows without a repository
    don't count.
    """
    links = (
        exclude_bots(commits)
        .where(F.col("repo_name").isNotNull() & ~F.col("author_email").isin(NOBODY))
        .select(F.col("repo_name").alias("repo"), F.col("author_email").alias("member"))
        .distinct()
    )
    scored = visit_shares(links).select(F.col("repo").alias("repo_name"), F.col("members").alias("contributors"), "score")
    return number_rows(scored, [F.desc("score"), F.asc("repo_name")], "rank")
