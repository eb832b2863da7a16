"""Reference SQL definitions of the queries, in the DuckDB dialect.

A `<name>.sql` file next to a query's code computes the same result as simply as possible, without
optimising for scale. Tests validate each Spark job against its definition. A `-- uses: a, b` line
makes the definitions `a` and `b` available as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes = (
        f"{dep} AS (\n{_read_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
