"""Reference SQL (DuckDB dialect) for decoding raw archive lines.

States the decoding rules independently of Spark's JSON reader: a line that
is not valid JSON decodes to nulls; a text field takes a JSON string as is and
any other JSON value as its JSON text (a number keeps its digits); an integer
field takes only JSON integers within 64 bits; a record or list field that
holds another JSON type is null, and only that field.
"""

from pushlake.operators.cleaning_sql import DEDUPE_COMMITS_SQL


def _text(doc: str, path: str) -> str:
    return (
        f"(CASE json_type({doc}, '{path}') WHEN 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({doc}, '{path}') AS VARCHAR) END)"
    )


def _long(doc: str, path: str) -> str:
    return (
        f"(CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({doc}, '{path}') AS BIGINT) END)"
    )


def _is_object(doc: str, path: str) -> str:
    return f"json_type({doc}, '{path}') = 'OBJECT'"


_COMMIT = (
    "CASE WHEN json_type(e) = 'OBJECT' THEN {"
    f"'sha': {_text('e', '$.sha')}, "
    f"'author': CASE WHEN {_is_object('e', '$.author')} THEN "
    f"{{'name': {_text('e', '$.author.name')}, 'email': {_text('e', '$.author.email')}}} END, "
    f"'message': {_text('e', '$.message')}, "
    f"'url': {_text('e', '$.url')}"
    "} END"
)

PARSE_EVENTS_SQL = f"""
SELECT
    source_file,
    line_no,
    CASE WHEN ok THEN {_text('line', '$.id')} END AS id,
    CASE WHEN ok THEN {_text('line', '$.type')} END AS type,
    CASE WHEN ok AND {_is_object('line', '$.actor')} THEN
        {{'id': {_long('line', '$.actor.id')}, 'login': {_text('line', '$.actor.login')}}} END AS actor,
    CASE WHEN ok AND {_is_object('line', '$.repo')} THEN
        {{'id': {_text('line', '$.repo.id')}, 'name': {_text('line', '$.repo.name')},
          'url': {_text('line', '$.repo.url')}}} END AS repo,
    CASE WHEN ok AND {_is_object('line', '$.payload')} THEN
        {{'ref': {_text('line', '$.payload.ref')},
          'head': {_text('line', '$.payload.head')},
          'before': {_text('line', '$.payload.before')},
          'commits': CASE WHEN json_type(line, '$.payload.commits') = 'ARRAY' THEN
              list_transform(json_extract(line, '$.payload.commits[*]'), lambda e: {_COMMIT}) END}}
        END AS payload,
    CASE WHEN ok THEN {_text('line', '$.created_at')} END AS created_at
FROM (SELECT *, coalesce(json_valid(line), false) AS ok FROM archive_lines)"""

RAW_LINES_TO_SILVER_SQL = DEDUPE_COMMITS_SQL.replace(
    "FROM archive_events", f"FROM ({PARSE_EVENTS_SQL}) AS decoded"
)
