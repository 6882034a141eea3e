"""Render the reference SQL stored alongside the jobs as DuckDB queries.

Each ``NAME.sql`` file defines the expected output of job ``NAME``, written for clarity rather than
scale. It may reference other SQL files by name as tables. The test suite validates each job against
its reference query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

# Expansions for the ``parse_<type>(column)`` macros; ``$`` is the column placeholder.
PARSE_SQL = {
    "int": r"""CASE WHEN regexp_full_match($, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d*)[ \t\r\n]*')
        THEN try_cast(regexp_replace($, '(?s)^\s*([+-]?)(\d*).*', '\1' || '0' || '\2') AS INTEGER)
        END""",
    "double": r"""CASE
        WHEN regexp_full_match($, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
        AND isfinite(try_cast($ AS DOUBLE)) THEN try_cast($ AS DOUBLE) + 0.0 END""",
    "time": r"""CASE
        WHEN regexp_full_match($, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND $ >= '0001' THEN try_cast($ AS TIMESTAMP) END""",
    "cents": "try_cast(try_cast($::VARCHAR AS DECIMAL(19, 2)) * 100 AS BIGINT)",
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _render_sql(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"parse_(\w+)\((\w+)\)", lambda m: PARSE_SQL[m[1]].replace("$", m[2]), sql
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive SQL file dependencies in topological order."""
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _render_sql(name))
    deps = [
        n
        for table in tables
        if table in _find_sql_files()
        for n in _resolve_dependencies(table)
    ]
    return [*dict.fromkeys(deps), name]


def has_definition(name: str) -> bool:
    """Return whether job ``name`` has a reference SQL file."""
    return name in _find_sql_files()


def definition(name: str) -> str:
    """Return a self-contained query for ``name`` that reads only the source tables."""
    ctes = ",\n".join(
        f"{n} AS (\n{_render_sql(n)}\n)" for n in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
