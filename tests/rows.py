"""Small invented rows for tests: archive records and stored commits.

All names, emails, repositories and SHAs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pushlake.schemas import ARCHIVE_EVENT_SCHEMA, SILVER_SCHEMA


def sha(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()


def commit_entry(key: str, name="Kim Lee", email="kim@example.com", message="change", url=None):
    return {
        "sha": sha(key) if key is not None else None,
        "author": {"name": name, "email": email},
        "message": message,
        "url": url if url is not None else f"https://forge.example/c/{key}",
    }


def event(
    eid="1",
    type_="PushEvent",
    created_at="2025-07-10T12:00:00Z",
    repo="org/app",
    ref="refs/heads/main",
    commits=None,
    login="kim",
    source_file="bronze/2025/07/10/12/data.json.gz",
):
    return {
        "id": eid,
        "type": type_,
        "actor": {"id": 7, "login": login},
        "repo": {"id": "9", "name": repo, "url": "https://forge.example/r"},
        "payload": {"ref": ref, "head": "h" * 40, "before": "b" * 40, "commits": commits},
        "created_at": created_at,
        "source_file": source_file,
    }


def events_df(spark, rows):
    return spark.createDataFrame(rows, ARCHIVE_EVENT_SCHEMA)


def stored_commit(
    repo="org/app",
    author="Kim Lee",
    email=None,
    day=dt.date(2025, 7, 10),
    ref="main",
    key=None,
    event_id=1,
    hour=12,
):
    email = email if email is not None else author.lower().replace(" ", ".") + "@example.com"
    ts = dt.datetime(day.year, day.month, day.day, hour, 0, 0)
    key = key or f"{repo}|{author}|{day}|{ref}|{event_id}|{hour}"
    message = "change"
    return (
        event_id,
        ts,
        7,
        "kim",
        repo,
        ref,
        "h" * 40,
        "b" * 40,
        sha(key),
        email,
        author,
        message,
        "No URL",
        len(message),
        repo.split("/")[0] if repo else None,
        day.year,
        day.month,
        day.day,
    )


def commits_df(spark, rows):
    return spark.createDataFrame(rows, SILVER_SCHEMA)
