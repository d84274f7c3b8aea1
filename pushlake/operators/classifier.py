"""Scoring commit authors as automation or human, learned from hand labels.

The substring rules of the reports catch the usual automation names, but not
release tools, sync jobs or CI runners with ordinary-looking names. This model
learns from labelled emails using only what the stored commits say about an
email: the shape of its names, how templated and repetitive its messages are,
and how much it commits. Features are one aggregation per email; training is
Spark ML logistic regression, so both scale with the number of authors.

To measure its quality, 30% of the labelled emails at a time are held out until
each has been scored by a model that never saw its label. The measure is the
area under the ROC curve over these scores, an email weighing as much as it has
commits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushlake.functions.columns import is_automation
from pushlake.session import materialize

# Lower-cased message openings typical of generated commits.
TEMPLATE_PREFIXES = (
    "bump ",
    "update ",
    "chore(deps",
    "chore(main): release",
    "chore: release",
    "release ",
    "sync ",
    "auto",
    "merge ",
)

# Lower-cased name and email words typical of automation accounts.
AUTOMATION_FRAGMENTS = ("bot", "action", "ci", "sync", "release", "deploy", "runner")

HOLDOUT_PERCENT = 30
UNKNOWN = "unknown"


def latest_labels(labels: DataFrame) -> DataFrame:
    """One label per email: trimmed of spaces and lower-cased, latest label wins."""
    return (
        labels.withColumn("author_email", F.lower(F.trim("author_email")))
        .groupBy("author_email")
        .agg(F.max_by("is_automation", "labeled_at").cast("double").alias("label"))
    )


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def author_features(commits: DataFrame) -> DataFrame:
    """One row of numeric features per author email (except the 'unknown' fill)."""
    name = F.lower(F.col("author_name"))
    msg = F.lower(F.col("commit_message"))
    email = F.lower(F.col("author_email"))
    templated = F.lit(False)
    for p in TEMPLATE_PREFIXES:
        templated = templated | msg.startswith(p)
    name_hit = F.lit(False)
    email_hit = F.lit(False)
    for frag in AUTOMATION_FRAGMENTS:
        word = rf"(^|[^a-z]){frag}s?([^a-z]|$)"
        name_hit = name_hit | name.rlike(word)
        email_hit = email_hit | F.split(email, "@")[0].rlike(word)
    known_name = F.col("author_name") != UNKNOWN
    feats = (
        commits.where(F.col("author_email").isNotNull() & (F.col("author_email") != UNKNOWN))
        .groupBy("author_email")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.count_if(~is_automation()).alias("kept_commits"),
            F.approx_count_distinct("commit_message").alias("messages"),
            F.approx_count_distinct("repo_name").alias("repos"),
            F.approx_count_distinct("author_name").alias("names"),
            _share(known_name & ~F.col("author_name").contains(" ")).alias("one_word_name"),
            _share(name.contains("-")).alias("hyphen_name"),
            _share(name_hit).alias("name_fragment"),
            _share(email_hit).alias("email_fragment"),
            _share(email.contains("noreply")).alias("noreply_email"),
            _share(templated).alias("templated"),
            _share(F.col("commit_message").contains("\n")).alias("multiline"),
            F.avg(F.length("commit_message")).alias("mean_length"),
        )
    )
    return feats.select(
        "author_email",
        "commits",
        "kept_commits",
        F.log1p("commits").alias("log_commits"),
        F.greatest(F.lit(0.0), 1.0 - F.col("messages") / F.col("commits")).alias("repetition"),
        F.log1p("repos").alias("log_repos"),
        F.log1p("names").alias("log_names"),
        "one_word_name",
        "hyphen_name",
        "name_fragment",
        "email_fragment",
        "noreply_email",
        "templated",
        "multiline",
        F.log1p("mean_length").alias("log_length"),
    )


FEATURES = (
    "log_commits",
    "repetition",
    "log_repos",
    "log_names",
    "one_word_name",
    "hyphen_name",
    "name_fragment",
    "email_fragment",
    "noreply_email",
    "templated",
    "multiline",
    "log_length",
)


def hold_out_rounds(percent: int = HOLDOUT_PERCENT) -> list[Column]:
    """Filters that each hold out `percent` of the emails, by a hash; together they cover all."""
    place = F.pmod(F.xxhash64("author_email"), F.lit(100))
    return [F.pmod(place - start, F.lit(100)) < percent for start in range(0, 100, percent)]


@dataclass
class AuthorModel:
    """The model learned from all labels, and how well such models score emails they never saw."""

    model: PipelineModel
    holdout_auc: float | None
    train_rows: int
    holdout_rows: int


def _fit(rows: DataFrame, reg: float) -> PipelineModel:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0),
        ]
    ).fit(rows)


def held_out_scores(labelled: DataFrame, reg: float = 0.05) -> DataFrame:
    """`author_email, label, commits, p_automation`, each from a model fitted without that email's label."""
    scored = None
    for held_out in hold_out_rounds():
        found = _fit(labelled.where(~held_out), reg).transform(labelled.where(held_out))
        found = found.select("author_email", "label", "commits", vector_to_array("probability")[1].alias("p_automation"))
        # The last round overlaps the first ones; an email keeps its first score.
        fresh = found if scored is None else found.join(scored, "author_email", "left_anti")
        scored = materialize(fresh if scored is None else scored.unionByName(fresh))
    return scored


def train(features: DataFrame, labels: DataFrame, reg: float = 0.05) -> AuthorModel:
    """Fit on all labelled emails with commits, and measure such models on held-out ones.

    Emails labelled human though the substring rules remove all their commits
    are doubtful and don't count in the measure. It is null if one of the labels
    does not occur.
    """
    labelled = materialize(features.join(latest_labels(labels), "author_email"))
    trusted = labelled.where("label = 1 OR kept_commits > 0").select("author_email")
    scores, auc = held_out_scores(labelled, reg).join(trusted, "author_email", "left_semi"), None
    kinds = {r[0]: r[1] for r in scores.groupBy("label").count().collect()}
    if len(kinds) == 2:
        auc = BinaryClassificationEvaluator(
            labelCol="label", rawPredictionCol="p_automation", weightCol="commits", numBins=0
        ).evaluate(scores)
    return AuthorModel(_fit(labelled, reg), auc, labelled.count(), sum(kinds.values()))


def score(model: AuthorModel, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """p_automation and the thresholded flag for every author email."""
    scored = model.model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select(
        "author_email",
        p.alias("p_automation"),
        (p >= threshold).alias("is_automation"),
    )


def automation_author_scores(commits: DataFrame, labels: DataFrame) -> tuple[DataFrame, AuthorModel]:
    """Learn from the labels, then score every commit author."""
    features = materialize(author_features(commits))
    model = train(features, labels)
    return score(model, features), model
