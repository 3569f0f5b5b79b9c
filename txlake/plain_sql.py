"""Loader for the DuckDB reference SQL that the tests compare query results against.

Each ``<name>.sql`` file sits next to the code it describes and reads the source tables as views. A
``-- uses: a, b`` line declares dependencies on other statements, which are included as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Return the named SQL statement with its transitive dependencies included as CTEs."""
    sql_files = {
        path.stem: path
        for root in (Path(__file__).parent, *extra_dirs)
        for path in root.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
