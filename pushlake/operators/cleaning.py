"""Archive records to the cleaned commit table.

The steps run in a fixed order, and the order changes results: completeness is
judged on raw text before anything is parsed, so a junk id or push time
survives as null; placeholders are filled before trimming, so a blank message
becomes '' with length 0.

    filter_pushes -> flatten_commits -> drop_incomplete -> fill_defaults
        -> normalize_commits -> derive_columns -> dedupe_commits

All steps but the last are narrow (no shuffle). The last is one aggregation on
(event_id, commit_sha), dealt to tasks by event id, so a hot repository never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlake.functions.columns import (
    parse_event_id,
    parse_push_time,
    repo_owner,
    strip_branch_prefix,
    trim_spaces,
)
from pushlake.schemas import SILVER_COLUMNS, SILVER_KEY

PUSH_EVENT = "PushEvent"

REQUIRED_FIELDS = ("event_id", "created_at", "commit_sha")

# Placeholders for missing values, by column.
FILL_VALUES = {
    "author_email": "unknown",
    "author_name": "unknown",
    "ref": "unknown",
    "head_sha": "unknown",
    "before_sha": "unknown",
    "commit_message": "No message",
    "commit_url": "No URL",
}

FLAT_COLUMNS = [
    ("event_id", "id"),
    ("created_at", "created_at"),
    ("actor_id", "actor.id"),
    ("actor_login", "actor.login"),
    ("repo_name", "repo.name"),
    ("ref", "payload.ref"),
    ("head_sha", "payload.head"),
    ("before_sha", "payload.before"),
    ("commit_sha", "commit.sha"),
    ("author_email", "commit.author.email"),
    ("author_name", "commit.author.name"),
    ("commit_message", "commit.message"),
    ("commit_url", "commit.url"),
]


def filter_pushes(events: DataFrame, event_type: str = PUSH_EVENT) -> DataFrame:
    """Keep records whose type equals ``event_type`` exactly (case-sensitive)."""
    return events.where(F.col("type") == event_type)


def flatten_commits(pushes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``payload.commits``, with thirteen lifted fields.

    A null or empty commit list yields no row; a null element yields a row
    whose commit fields are null. ``keep`` names record columns to carry along.
    """
    exploded = pushes.withColumn("commit", F.explode("payload.commits"))
    return exploded.select(*[F.col(src).alias(name) for name, src in FLAT_COLUMNS], *keep)


def drop_incomplete(flat: DataFrame, required: tuple[str, ...] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows with a null event id, push time or SHA; junk text counts as present."""
    return flat.na.drop(subset=list(required))


def fill_defaults(flat: DataFrame, values: dict[str, str] | None = None) -> DataFrame:
    """Replace nulls by fixed placeholders; empty strings stay as they are."""
    values = FILL_VALUES if values is None else values
    return flat.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def normalize_commits(filled: DataFrame) -> DataFrame:
    """Parse id and time, strip the branch prefix, trim text, lower-case emails."""
    return filled.withColumns(
        {
            "event_id": parse_event_id("event_id"),
            "created_at": parse_push_time("created_at"),
            "ref": strip_branch_prefix("ref"),
            "author_email": F.lower(trim_spaces("author_email")),
            "author_name": trim_spaces("author_name"),
            "actor_login": trim_spaces("actor_login"),
            "repo_name": trim_spaces("repo_name"),
            "commit_message": trim_spaces("commit_message"),
        }
    )


def derive_columns(normalized: DataFrame) -> DataFrame:
    """Add message length (code points), repository owner and UTC date parts."""
    return normalized.withColumns(
        {
            "commit_message_length": F.length("commit_message"),
            "repo_owner": repo_owner("repo_name"),
            "year": F.year("created_at"),
            "month": F.month("created_at"),
            "day": F.dayofmonth("created_at"),
        }
    )


def dedupe_commits(derived: DataFrame) -> DataFrame:
    """One row per (event_id, commit_sha), null keys equal.

    The survivor is fixed: the row that sorts first by the other columns in
    schema order, ascending with nulls first. ``min`` over a struct compares
    field by field in exactly that order.

    The commits of a push stay side by side, here and in later shuffles. They
    repeat its repository, branch and head, so their blocks compress much better.
    """
    columns = [c for c in SILVER_COLUMNS if c in derived.columns]
    rest = [c for c in columns if c not in SILVER_KEY]
    first = derived.repartition("event_id").groupBy(*SILVER_KEY).agg(F.min(F.struct(*rest)).alias("_row"))
    return first.select(*[F.col(c) if c in SILVER_KEY else F.col("_row." + c).alias(c) for c in columns])


def _normalized(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return (
        events.transform(filter_pushes)
        .transform(flatten_commits, keep)
        .transform(drop_incomplete)
        .transform(fill_defaults)
        .transform(normalize_commits)
    )


def clean_commits(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every cleaning step up to derive_columns; one row per commit, no dedupe."""
    return _normalized(events, keep).transform(derive_columns)


def silver_commits(events: DataFrame) -> DataFrame:
    """Archive records to the cleaned, deduplicated commit table.

    Derived columns follow from the others, which decide first which row stays.
    They are added last here, so that they are not shuffled.
    """
    return _normalized(events).transform(dedupe_commits).transform(derive_columns).select(*SILVER_COLUMNS)
