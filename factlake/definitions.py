"""Reference SQL definitions of the results, stored in ``sql`` folders next to the Spark code.

Each file is a single DuckDB ``SELECT`` that specifies a result without optimizing for scale; the
tests compare the Spark plans against them. A ``{name}`` placeholder includes another definition as
a subquery, which sees any table names shadowed by the enclosing ``WITH`` clause.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Return a single SQL statement that computes ``name`` using only the input tables."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each ``{name}`` placeholder with its definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)
