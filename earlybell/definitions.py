"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each job has a ``.sql`` file next to its code that computes the same result under the default settings
but is not written to scale. The tests compare the two. A file declares its dependencies on other SQL
files in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements(folder: Path = Path(__file__).parent) -> Mapping[str, str]:
    """Return the contents of all SQL files under ``folder``, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.rglob("*.sql"))
    }


def definition(name: str, sql_by_name: Mapping[str, str] | None = None) -> str:
    """Build the query for ``name`` with its dependencies as CTEs. It expects views named after the input tables."""
    sql_by_name = sql_by_name or statements()

    def resolve_dependencies(query_name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[query_name])
            for dep in line.split(", ")
        ]
        return [
            *(
                upstream
                for dep in direct_deps
                for upstream in resolve_dependencies(dep)
            ),
            query_name,
        ]

    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
        for cte in dict.fromkeys(resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
