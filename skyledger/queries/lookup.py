"""Query lookup by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    documents,
    fetching,
    learning,
    loads,
    quality,
    reports,
    star,
    streams,
)


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Return the public query function with the given name, searching all query modules."""
    for module in (
        documents,
        fetching,
        learning,
        loads,
        quality,
        reports,
        star,
        streams,
    ):
        query_fn = getattr(module, name, None)
        if getattr(
            query_fn, "__module__", None
        ) == module.__name__ and not name.startswith("_"):
            return query_fn
    raise ValueError(f"there is no query {name}")
