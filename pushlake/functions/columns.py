"""Column expressions shared by the cleaning steps, the reports and the audits.

Every function returns a JVM-side ``Column``; nothing here evaluates Python per
row, so all of it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Push times are ISO-8601 seconds followed by 'Z' or a +HH / +HHmm offset.
PUSH_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

# The one branch prefix that is stripped; tags keep their 'refs/tags/' prefix.
BRANCH_PREFIX = "refs/heads/"

# Substrings that mark an automation author (tested on lower-cased values).
BOT_NAME_PATTERNS = ("bot", "github action")
BOT_EMAIL_PATTERNS = ("action@github.com", "github-actions@github.com")

# Archive file key of one UTC hour, as landed by the hourly ingest.
ARCHIVE_KEY_FORMAT = "'bronze/'yyyy/MM/dd/HH'/data.json.gz'"
ARCHIVE_KEY_REGEX = r"bronze/(\d{4})/(\d{2})/(\d{2})/(\d{2})/data\.json\.gz"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_push_time(c: str | Column) -> Column:
    """Push time text to a timestamp; any other shape gives null, never an error."""
    return F.try_to_timestamp(col_of(c), F.lit(PUSH_TIME_PATTERN))


def parse_event_id(c: str | Column) -> Column:
    """Event id text to bigint; junk such as '12.7', '' or 'abc' gives null."""
    return col_of(c).try_cast("long")


def strip_branch_prefix(c: str | Column) -> Column:
    """Remove one leading 'refs/heads/'."""
    return F.regexp_replace(col_of(c), "^" + BRANCH_PREFIX, "")


def trim_spaces(c: str | Column) -> Column:
    """Trim U+0020 only; tabs and line breaks are kept."""
    return F.trim(col_of(c))


def repo_owner(c: str | Column) -> Column:
    """Text before the first '/', or the whole name when it has none."""
    return F.substring_index(col_of(c), "/", 1)


def utc_date(c: str | Column = "created_at") -> Column:
    """Calendar date of a timestamp; the session time zone must be UTC."""
    return F.to_date(col_of(c))


def is_automation(
    name: str | Column = "author_name",
    email: str | Column = "author_email",
    name_patterns: Sequence[str] = BOT_NAME_PATTERNS,
    email_patterns: Sequence[str] = BOT_EMAIL_PATTERNS,
) -> Column:
    """True when a substring rule marks the author as automation.

    Null when the name or the email is null and no rule matches, so that
    ``~is_automation()`` in a filter drops such rows, as the reports expect.
    """
    lname = F.lower(col_of(name))
    lemail = F.lower(col_of(email))
    tests = [lname.contains(p) for p in name_patterns]
    tests += [lemail.contains(p) for p in email_patterns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def is_human(
    name: str | Column = "author_name",
    email: str | Column = "author_email",
    name_patterns: Sequence[str] = BOT_NAME_PATTERNS,
    email_patterns: Sequence[str] = BOT_EMAIL_PATTERNS,
) -> Column:
    """Filter predicate keeping non-automation commits; null name or email drops."""
    lname = F.lower(col_of(name))
    lemail = F.lower(col_of(email))
    tests = [~lname.contains(p) for p in name_patterns]
    tests += [~lemail.contains(p) for p in email_patterns]
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def archive_key(hour: str | Column) -> Column:
    """'bronze/yyyy/MM/dd/HH/data.json.gz' for an hour timestamp."""
    return F.date_format(col_of(hour), ARCHIVE_KEY_FORMAT)


def archive_hour(path: str | Column) -> Column:
    """UTC hour encoded in an archive path, or null when the path has none."""
    p = col_of(path)
    text = F.regexp_extract(p, ARCHIVE_KEY_REGEX, 0)
    stamp = F.concat_ws(
        " ",
        F.concat_ws(
            "-",
            F.regexp_extract(p, ARCHIVE_KEY_REGEX, 1),
            F.regexp_extract(p, ARCHIVE_KEY_REGEX, 2),
            F.regexp_extract(p, ARCHIVE_KEY_REGEX, 3),
        ),
        F.concat(F.regexp_extract(p, ARCHIVE_KEY_REGEX, 4), F.lit(":00:00")),
    )
    return F.when(text != "", F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")))


def null_safe_key_match(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Conjunction of ``<=>`` tests, so null keys match each other."""
    out = None
    for a, b in zip(left, right):
        t = a.eqNullSafe(b)
        out = t if out is None else out & t
    return out
