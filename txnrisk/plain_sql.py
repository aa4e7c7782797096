"""DuckDB reference SQL for the queries, used to cross-check Spark's results on small datasets.

Each package keeps its statements in its `sql` directory. A statement declares dependencies in `-- uses:` lines, as
`package/name` or `package/name as alias`; each becomes a common table expression.
"""

import re
from importlib.resources import files

_USES_LINE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+/(\w+))(?: as (\w+))?")


def load_sql(name: str) -> str:
    """Load the statement `package/name` with its dependencies as CTEs. It expects views named after the input tables."""
    package, _, statement_name = name.partition("/")
    sql = (
        files("txnrisk")
        .joinpath(package, "sql", f"{statement_name}.sql")
        .read_text(encoding="utf-8")
    )
    dependencies = _DEPENDENCY_PATTERN.findall(
        ", ".join(_USES_LINE_PATTERN.findall(sql))
    )
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{alias or base_name} AS (\n{load_sql(dependency)})"
        for dependency, base_name, alias in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
