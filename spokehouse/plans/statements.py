"""SQL equivalents of the jobs' results, written in DuckDB's dialect over views named after the feeds.

Each ``.sql`` file next to the jobs contains one SELECT and is named after its result. A directive
such as ``-- uses: trips, visits`` exposes other files as CTEs, and
``-- uses: staged_records AS trip_records`` aliases one so that files listed later read it instead of a feed.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> set[str]:
    return set(_SQL_FILES)


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its transitive dependencies, in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    sql_by_name = {}
    for directive in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency, _, alias in (
            item.partition(" AS ") for item in directive.split(", ")
        ):
            sql_by_name |= _load_with_dependencies(dependency)
            if alias:
                sql_by_name[alias] = f"SELECT * FROM {dependency}"
    return sql_by_name | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained query for the file ``name``, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
