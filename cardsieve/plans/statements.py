"""DuckDB reference SQL that defines the expected results of the named queries.

A `-- uses:` directive lists dependencies, either SQL files in `shared` or other statements. They
are prepended as CTEs in the order listed; `payments=clean_transactions` aliases a CTE. An
`-- omits:` directive lists result columns that SQL cannot reproduce, such as wall-clock timestamps.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PLANS_DIR / "shared"


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in _PLANS_DIR.glob("*/*.sql")
        if path.parent != _SHARED_SQL_DIR
    }


def _parse_directive(sql: str, directive: str) -> list[str]:
    lines = re.findall(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
    return [item for line in lines for item in line.split(", ")]


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(_find_sql_files())


def get_omitted_columns(query_name: str) -> list[str]:
    """Return the result columns that a query's reference SQL omits."""
    return _parse_directive(_find_sql_files()[query_name].read_text(), "omits")


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the CTEs listed in the statement's `-- uses:` directives."""
    ctes = []
    for dependency in _parse_directive(sql, "uses"):
        alias, _, cte_name = dependency.rpartition("=")
        sql_path = _find_sql_files().get(cte_name, _SHARED_SQL_DIR / f"{cte_name}.sql")
        ctes.append(f"{alias or cte_name} AS MATERIALIZED (\n{sql_path.read_text()})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def build_query_sql(query_name: str) -> str:
    """Build a query's self-contained SQL, which reads from views named after the datasets."""
    return prepend_shared_ctes(_find_sql_files()[query_name].read_text())
