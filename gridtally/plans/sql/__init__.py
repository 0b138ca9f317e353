"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark results.

``<query>.sql`` expects the five input tables as views and favors clarity over performance.
A ``-- uses: a, b`` line declares dependencies: the named files, from this directory or
``shared/``, are made available to the query as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _read_sql_file(name: str) -> str:
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the file's transitive dependencies in topological order."""
    dependencies = []
    for line in _USES_PATTERN.findall(_read_sql_file(name)):
        for dependency in line.split(", "):
            dependencies += [*_resolve_dependencies(dependency), dependency]
    return list(dict.fromkeys(dependencies))


def build_statement(name: str) -> str:
    """Build a single SQL statement for the query, with its dependencies as CTEs."""
    ctes = [
        f"{dependency} AS (\n{_read_sql_file(dependency)})"
        for dependency in _resolve_dependencies(name)
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{_read_sql_file(name)})"])
        + "\nFROM result"
    )
