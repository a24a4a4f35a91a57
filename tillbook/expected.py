"""Reference queries in DuckDB SQL, used to validate job output.

Each query is stored in the ``sql`` directory next to its job's code. Queries reference input tables
by name and declare dependencies on other queries with a ``-- uses:`` directive.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files under the package and ``extra_dirs``, keyed by query name."""
    return {
        file.stem: file
        for base_dir in (_PACKAGE, *extra_dirs)
        for file in base_dir.glob("*/sql/*.sql")
    }


def expected_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained version of the named query, with its dependencies inlined as CTEs."""
    sql_files = find_sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
