"""Reference implementations of the plans in plain DuckDB SQL over the same tables.

These queries favour clear correctness over performance. The tests compare each plan with its
reference query, and the queries can also cross-check a run on a small extract. Each file in ``sql``
declares its dependencies in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build a self-contained query with all transitive dependencies included as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
