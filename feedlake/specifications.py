"""DuckDB reference queries that specify each job's output, written independently of the job and not optimized.

Each query is a file named after its job, in a ``sql`` folder next to the job's code. It reads the input tables
and the dependencies listed on its ``-- uses:`` line. Files that start with an underscore are shared CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_specified_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return [name for name in _SQL_FILES if not name.startswith("_")]


def load_specification(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
