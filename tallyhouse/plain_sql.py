"""Reference SQL statements for validating report results on DuckDB.

Each statement is stored in a ``sql`` folder next to the code it describes and refers to tables
by name. A ``-- uses: a, b`` line declares other statements as dependencies, included as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether an exact reference statement exists for the result ``name``."""
    return name in _SQL_FILES


def _collect_with_dependencies(name: str, statements: dict[str, str]) -> dict[str, str]:
    """Add a statement and its transitive dependencies to ``statements`` in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_with_dependencies(dependency, statements)
    statements.setdefault(name, sql)
    return statements


def build_statement(name: str) -> str:
    """Build self-contained SQL for the result ``name``, with its dependencies as CTEs."""
    statements = _collect_with_dependencies(name, {})
    if len(statements) == 1:
        return statements[name]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}\n"
