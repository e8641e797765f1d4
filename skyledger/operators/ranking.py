"""Select the top-ranked rows per key, dropping the other rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, row_number

from skyledger.schemas import NUMBER


def max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return the keys and ``order_by`` columns of each key's maximum row. Nulls sort lowest.

    All values come from the same row. ``count_col`` names an optional per-key row count column.
    """
    agg_exprs = [expr(f"max(struct({', '.join(order_by)})) AS _winner")]
    count_cols = [count_col] if count_col else []
    agg_exprs += [count("*").alias(name) for name in count_cols]
    return df.groupBy(*keys).agg(*agg_exprs).select(*keys, "_winner.*", *count_cols)


def max_per_colocated_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Compute :func:`max_per_key` in one sort when each key's rows already share a partition.

    With double-typed keys, an aggregation would sort its output again while still holding the input.
    """
    # Adding zero normalizes -0.0 to 0.0, matching groupBy.
    normalized_keys = {
        key: col(key) + 0.0 for key in keys if df.schema[key].dataType == NUMBER
    }
    rank_window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_cols = (
        [count("*").over(unbounded_window).alias(count_col)] if count_col else []
    )
    rank = row_number().over(rank_window).alias("_rank")
    ranked_df = df.withColumns(normalized_keys).select(
        *keys, *order_by, *count_cols, rank
    )
    return ranked_df.filter("_rank = 1").drop("_rank")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first ``limit`` rows by ``order_by``, ranked from 1 in ``rank_col``.

    Spark also applies the rank limit map-side, so a hot key shuffles few rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)
    return top_df.withColumn(rank_col, col(rank_col).cast("bigint"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each key's first row by ``order_by``, with all of its columns."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
