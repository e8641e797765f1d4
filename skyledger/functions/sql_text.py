"""Helpers for formatting Spark SQL identifiers and literals."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str | None) -> str:
    """Format a string as an escaped SQL literal, or ``None`` as ``NULL``."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(sql_literal, values))


def collection_literal(value: list | tuple | dict, sql_type: str) -> Column:
    """Build an array or map literal. Unlike ``lit``, this takes one JVM call regardless of size."""
    return expr(f"from_json({sql_literal(json.dumps(value))}, '{sql_type}')")


def json_path(segments: Sequence[str | int]) -> str:
    """Build a path for Spark's JSON and variant functions from plain keys and array indices."""
    return "$" + "".join(
        f"[{seg}]" if isinstance(seg, int) else f".{seg}" for seg in segments
    )
