"""Reference queries that define each plan's expected output in DuckDB SQL, independently of Spark.

``<plan>.sql`` is the query for the plan of that name. It runs over the snapshot's tables and may reference
the files in ``shared/`` as CTEs. The tests compare each plan against its reference query, if it has one.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    return list(_read_queries(_SQL_DIR))


def get_plan_sql(plan_name: str) -> str:
    """Return the plan's reference query, including the shared CTEs it needs."""
    return prepend_shared_ctes(_read_queries(_SQL_DIR)[plan_name])


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` references, directly or transitively."""
    shared_ctes = _read_queries(_SQL_DIR / "shared")
    required_ctes = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in shared_ctes and token not in required_ctes:
                collect_dependencies(shared_ctes[token])
                required_ctes[token] = shared_ctes[token]

    collect_dependencies(query)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{query})" if required_ctes else query
    )


@cache
def _read_queries(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob("*.sql"))
    }
