"""DuckDB SQL definitions of the queries, run against views named after the input tables."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def sql_definition(name: str) -> str:
    """Return a query's SQL definition with its includes expanded.

    A line such as ``-- uses: _posts`` is replaced with the contents of that file. Files with a
    leading underscore contain common table expressions shared by several queries.
    """
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"(?m)^ *-- uses: (\w+)$", lambda match: sql_definition(match[1]).strip(), sql
    )


def defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    names = (file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
    return sorted(name for name in names if not name.startswith("_"))
