"""Reference SQL definitions of the queries, which DuckDB can run over views of the input tables."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def has_sql_definition(query_name: str) -> bool:
    """Return whether the query has a SQL definition file."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def definition(query_name: str) -> str:
    """Build the query's full SQL statement, including its dependencies as CTEs.

    A file declares its dependencies on the first line, as in `-- uses: a b`.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            for dependency in sql.partition("\n")[0].removeprefix(_USES_PREFIX).split():
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(query_name)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
        + f"\nSELECT * FROM {query_name}"
    )
