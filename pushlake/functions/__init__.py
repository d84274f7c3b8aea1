"""Column expressions used throughout the library."""

from pushlake.functions.columns import (
    ARCHIVE_KEY_FORMAT,
    BOT_EMAIL_PATTERNS,
    BOT_NAME_PATTERNS,
    PUSH_TIME_PATTERN,
    archive_hour,
    archive_key,
    is_automation,
    is_human,
    null_safe_key_match,
    parse_event_id,
    parse_push_time,
    repo_owner,
    strip_branch_prefix,
    trim_spaces,
    utc_date,
)

__all__ = [
    "ARCHIVE_KEY_FORMAT",
    "BOT_EMAIL_PATTERNS",
    "BOT_NAME_PATTERNS",
    "PUSH_TIME_PATTERN",
    "archive_hour",
    "archive_key",
    "is_automation",
    "is_human",
    "null_safe_key_match",
    "parse_event_id",
    "parse_push_time",
    "repo_owner",
    "strip_branch_prefix",
    "trim_spaces",
    "utc_date",
]
