"""Independent DuckDB SQL reference statements that define each query's expected result.

The statements live in the ``sql`` directories next to the queries, one file per result. They read the source tables
by name, and a ``-- uses: a, b`` line declares dependencies on other statements. The tests compare
every query with its reference statement; no job depends on them.
"""

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    sql_dirs = [
        package / "sql"
        for package in files(__package__).iterdir()
        if (package / "sql").is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def build_statement(name: str) -> str:
    """Build a self-contained query for ``name``, with all its dependencies as common table expressions."""
    sql_by_name = definitions()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in _USES_PATTERN.findall(sql_by_name[cte_name]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name, f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
