"""DuckDB SQL reference implementations of the named queries, for validating results without Spark.

Each statement is stored in the ``sql`` directory next to its query and reads the tables as views.
Statements are written for clarity rather than speed. A ``${name}`` placeholder expands to the
common table expressions in ``steps/name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SQL_STEPS_DIR = _PACKAGE_DIR / "plans" / "sql" / "steps"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_duckdb_sql(query_name: str) -> str:
    """Return the fully expanded SQL statement for a named query."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{query_name}.sql")
    return read_statement(path)


def read_statement(path: Path) -> str:
    """Read a SQL file and recursively expand its ``${name}`` placeholders."""
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: read_statement(_SQL_STEPS_DIR / f"{match[1]}.sql"),
        sql,
    )
