"""Reference implementations of the queries in DuckDB SQL, over views named after the feeds.

The statements in `sql/` implement each rule naively, with dense calendars and all-pairs joins,
whereas the Spark jobs use spans and other optimizations. The tests compare the two. Each
statement declares its dependencies in `-- uses: ...` lines.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def statement(name: str) -> str:
    """Read the named SQL statement, which expects its dependencies to exist as tables."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def resolve_build_order(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    uses_lines = re.findall(r"^-- uses: (.+)$", statement(name), re.MULTILINE)
    dependencies = [
        step
        for line in uses_lines
        for dependency in line.split(", ")
        for step in resolve_build_order(dependency)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_standalone_sql(name: str) -> str:
    """Build a single query for `name` with its dependencies inlined as CTEs, so it needs only the feeds."""
    ctes = ",\n".join(
        f"{step} AS (\n{statement(step)})" for step in resolve_build_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
