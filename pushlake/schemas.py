"""Schemas of the archive records, the cleaned commit table and the reports.

The archive schema is fixed and applied on read, never inferred, so unknown
fields are ignored and mistyped fields become null instead of failing a load.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMMIT_ENTRY = T.StructType(
    [
        T.StructField("sha", T.StringType()),
        T.StructField(
            "author",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("email", T.StringType()),
                ]
            ),
        ),
        T.StructField("message", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# One decoded archive record: a GitHub-style event with its push payload.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "actor",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("login", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "repo",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("url", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("ref", T.StringType()),
                    T.StructField("head", T.StringType()),
                    T.StructField("before", T.StringType()),
                    T.StructField("commits", T.ArrayType(COMMIT_ENTRY)),
                ]
            ),
        ),
        T.StructField("created_at", T.StringType()),
    ]
)

# A decoded record together with the archive file it was read from.
ARCHIVE_EVENT_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("source_file", T.StringType())]
)

# Flattened commit rows before any parsing: all raw text except actor_id.
FLAT_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("head_sha", T.StringType()),
        T.StructField("before_sha", T.StringType()),
        T.StructField("commit_sha", T.StringType()),
        T.StructField("author_email", T.StringType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("commit_message", T.StringType()),
        T.StructField("commit_url", T.StringType()),
    ]
)

# The cleaned commit table, in stored column order.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("head_sha", T.StringType()),
        T.StructField("before_sha", T.StringType()),
        T.StructField("commit_sha", T.StringType()),
        T.StructField("author_email", T.StringType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("commit_message", T.StringType()),
        T.StructField("commit_url", T.StringType()),
        T.StructField("commit_message_length", T.IntegerType()),
        T.StructField("repo_owner", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SILVER_KEY = ["event_id", "commit_sha"]
DAY_PARTITIONS = ["year", "month", "day"]
MONTH_PARTITIONS = ["year", "month"]

REPO_HEALTH_SCHEMA = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("max_commits", T.LongType()),
        T.StructField("commit_count", T.LongType()),
        T.StructField("contributor_count", T.LongType()),
        T.StructField("normalized_commit_count", T.DoubleType()),
        T.StructField("normalized_contributor_count", T.DoubleType()),
        T.StructField("health_score", T.DoubleType()),
        T.StructField("health_flag", T.StringType()),
    ]
)

BRANCH_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("commit_count", T.LongType()),
        T.StructField("percentile", T.IntegerType()),
        T.StructField("activity_flag", T.StringType()),
    ]
)

CONTRIBUTOR_CONSISTENCY_SCHEMA = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("contributor", T.StringType()),
        T.StructField("contributor_email", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("active_days", T.LongType()),
        T.StructField("consistency_level", T.StringType()),
    ]
)

_DATE_PARTS = [
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
]

# Stored daily reports carry the calendar parts of their date as partitions.
REPO_HEALTH_TABLE_SCHEMA = T.StructType(REPO_HEALTH_SCHEMA.fields + _DATE_PARTS)
BRANCH_ACTIVITY_TABLE_SCHEMA = T.StructType(BRANCH_ACTIVITY_SCHEMA.fields + _DATE_PARTS)

COMMIT_HISTORY_SCHEMA = SILVER_SCHEMA

ARCHIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def field_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
