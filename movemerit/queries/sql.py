"""DuckDB SQL equivalents of the queries, written against views named after the tables."""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent."""
    return name in _SQL_FILES


def render_sql(name: str) -> str:
    """Read ``<name>.sql``, recursively inlining each ``{{other}}`` file as a subquery."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{render_sql(match[1])})", template)
