"""Reference DuckDB SQL for independently verifying query results.

Each statement is a ``.sql`` file in the ``sql`` directory next to the query's code. The statements
are written for clarity, not scale. A line such as ``-- uses: clean_orders, priced_rows`` declares
dependencies on other files, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_expected_sql(name: str) -> bool:
    """Return whether reference SQL exists. Queries that unzip, sample or fit a model have none."""
    return name in _SQL_FILES


def build_expected_sql(name: str) -> str:
    """Build a self-contained reference query over the input tables, with dependencies as CTEs."""
    ctes = _resolve_dependencies(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
