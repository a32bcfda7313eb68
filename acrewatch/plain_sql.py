"""Load the reference ``.sql`` queries that define each job's output, in DuckDB SQL and for the default study.

They favour readability over performance, and the tests validate the jobs against them. A file declares its
dependencies in a ``-- uses:`` line, and they are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_plain_sql(name: str) -> bool:
    return name in _load_statements()


def plain_sql(name: str) -> str:
    """Build a self-contained query that computes the named result from the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_statements()[cte_name]
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
