"""DuckDB SQL for the corpus queries that can be fully expressed in SQL."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the SQL for query `name`. It expects views named after the tables."""
    return files(__package__).joinpath(f"{name}.sql").read_text("utf-8")
