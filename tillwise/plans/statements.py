"""Reference implementations of the queries in DuckDB SQL, used to verify results independently.

Each ``<name>.sql`` file next to a query holds a single SELECT over the feeds. A ``-- uses: a, b``
line declares its dependencies: other SQL files whose results it reads as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql(name: str) -> str:
    """Build the full SQL for a query, including its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def names() -> list[str]:
    """Return the sorted names of all reference SQL queries."""
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    package_dir = Path(__file__).parent.parent
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in package_dir.rglob("*.sql")
    }
