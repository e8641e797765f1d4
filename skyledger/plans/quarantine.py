"""Quarantine invalid input so that one bad response never fails a job."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyledger.plans.targets import Target
from skyledger.sources.documents import OK, filter_usable
from skyledger.warehouse import SparseTable, Table, cached


def get_quarantine_table(target: Target, input_type: str) -> Table:
    """Return the quarantine table for one type of input rejected from ``target``."""
    return SparseTable(
        target.warehouse, f"quarantine.{target.name.replace('.', '_')}_{input_type}"
    )


@contextmanager
def sorted_out(checked: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split validated responses into accepted and rejected, caching so each body is parsed once.

    Rejected responses keep their original columns plus ``verdict``.
    """
    is_rejected = col("verdict") != OK
    input_columns = checked.columns[: checked.columns.index("verdict")]
    with cached(checked.withColumn("body", when(is_rejected, col("body")))) as parsed:
        yield filter_usable(parsed), parsed.filter(is_rejected).select(
            *input_columns, "verdict"
        )
