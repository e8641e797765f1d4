"""DuckDB reference SQL that defines the expected query results independently of Spark.

A statement declares its dependencies from ``sql/shared`` in a ``-- uses: a, b`` line. An entry
``a=c`` substitutes relation ``c`` for ``a``. The statements in ``sql/partial`` cover the exact
part of results that are approximate or otherwise not fully specified.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.is_file()
    )


def build_statement(name: str) -> str:
    """Build a query's full SQL, with dependencies as CTEs, over views named after dataset tables."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text()
    relations: dict[str, str] = {}
    _add_relations(sql, relations)
    if not relations:
        return sql
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{body})" for alias, body in relations.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _add_relations(sql: str, relations: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            alias, _, override = dependency.partition("=")
            if alias not in relations:
                relation_sql = (
                    _SQL_FOLDER / "shared" / f"{override or alias}.sql"
                ).read_text()
                _add_relations(relation_sql, relations)
                relations[alias] = relation_sql
