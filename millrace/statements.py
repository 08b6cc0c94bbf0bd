"""DuckDB reference queries for validating results independently of the Spark code.

Each statement is stored in its domain's ``sql`` directory, is named for what it computes, and reads the raw
tables as views. ``{{rows other}}`` references another statement's result, and ``{{name argument}}`` expands
to a snippet below, so the rules for parsing dirty input are defined once.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{(\w+) ([^{}]+)\}\}")

# Each ? in a snippet is replaced with the snippet's argument.
SNIPPETS = {
    "number": r"TRY_CAST(regexp_extract(?, '^-{0,1}\d+(\.\d+|)$') AS DOUBLE)",
    "whole": r"TRY_CAST(regexp_extract(?, '^-{0,1}\d+$') AS BIGINT)",
    "instant": (
        r"TRY_CAST(regexp_extract(?, "
        r"'^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+|)|)(Z|[+-]\d\d:\d\d|)|)$') AS TIMESTAMPTZ)"
    ),
    "compact_date": r"CAST(try_strptime(regexp_extract(?, '^\d{8}$'), '%Y%m%d') AS DATE)",
    "list": "CASE WHEN json_type(?) = 'ARRAY' THEN json_extract(?, '$[*]') END",
    "object": "CASE WHEN json_type(?) = 'OBJECT' THEN CAST(? AS MAP(VARCHAR, JSON)) END",
    "json": "CASE WHEN json_valid(?) THEN CAST(? AS JSON) END",
    "files": "(SELECT file_id, landed_at, {{json body}} AS doc FROM lake_files WHERE feed = '?')",
    "messages": "(SELECT * FROM {{rows decoded_messages}} WHERE topic = '?')",
    "each": "unnest({{list ?}}) WITH ORDINALITY",
    "word_list_score": (
        "coalesce(list_avg("
        "[1 FOR word IN ['great', 'good', 'awesome', 'amazing', 'excellent', 'love', 'best', 'fantastic'] "
        "IF contains(lower(?), word)] || "
        "[-1 FOR word IN ['bad', 'terrible', 'worst', 'hate', 'awful', 'poor', 'disappointing'] "
        "IF contains(lower(?), word)]), 0)"
    ),
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in (Path(__file__).parent / "plans").glob("*/sql/*.sql")
    }


def names() -> set[str]:
    """Return the names of all statements."""
    return set(_find_sql_files())


def statement(name: str) -> str:
    """Render a statement as a self-contained ``SELECT``, to be run with the time zone set to UTC."""
    ctes: dict[str, str] = {}
    _include_statement(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _include_statement(name: str, ctes: dict[str, str]) -> str:
    """Add a statement to ``ctes`` after its dependencies, and return its name."""
    if name not in ctes:
        ctes[name] = _expand_placeholders(
            _find_sql_files()[name].read_text(encoding="utf-8"), ctes
        )
    return name


def _expand_placeholders(template: str, ctes: dict[str, str]) -> str:
    def resolve_placeholder(match: re.Match[str]) -> str:
        kind, argument = match.groups()
        return (
            _include_statement(argument, ctes)
            if kind == "rows"
            else _expand_placeholders(SNIPPETS[kind].replace("?", argument), ctes)
        )

    return _PLACEHOLDER.sub(resolve_placeholder, template)
