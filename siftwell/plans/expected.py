"""Load the DuckDB queries that define each plan's expected result.

Each query is stored as `<plan name>.sql` next to the plan's module. It runs against one view per
feed and may also reference the relations defined in `shared/`, such as the cleaned posts.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent / "shared"


def load_expected_sql(plan: Callable) -> str | None:
    """Return the plan's query as a self-contained statement, or `None` if it has no SQL file."""
    sql_path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return (
        prepend_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend a CTE for each shared relation the query depends on."""
    ctes = [
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(query).items()
    ]
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)"


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        sql_path = SHARED_SQL_DIR / f"{name}.sql"
        if sql_path.exists():
            definition = sql_path.read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(definition) | {name: definition}
    return dependencies
