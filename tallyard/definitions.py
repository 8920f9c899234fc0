"""Reference SQL definitions of the queries, used to validate their results with DuckDB.

Each package stores its definitions in `sql/`, one file per result. A definition declares its
dependencies in a header comment, such as `-- uses: party_table, vote_table`.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_definitions() -> dict[str, Path]:
    """Map each result name to the path of its SQL definition."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql_definition(name: str) -> str:
    """Build a self-contained query for `name` over the input tables, with dependencies as CTEs."""
    sql_paths = list_sql_definitions()
    statements: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        statement = sql_paths[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(statement):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(cte_name, statement)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
