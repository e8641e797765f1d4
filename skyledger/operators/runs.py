"""Find consecutive runs (gaps and islands) per key without sending a whole series to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lead, lit, max_by, when

Aggregations = Mapping[str, tuple[Callable[[str], Column], Column]]


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    *,
    at: Column,
    block: Column,
    state: Column | None = None,
    max_gap: int | None = None,
    totals: Aggregations | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same key and state.

    ``at`` orders the rows and must be unique per key. A run also ends when ``at`` increases by
    more than ``max_gap``. A null ``state`` is forward-filled. ``totals`` maps each output column
    to an aggregate function and its input. The function must support re-aggregating its own
    partial results, as sum and max do.

    The result has the keys, ``state``, the totals, the run's ``first`` and ``last`` positions, and
    the position of the key's ``next`` row, if any.

    ``block`` must be non-decreasing in ``at``. Runs are found within each block, and only those
    at block boundaries are then merged across a key's blocks.
    """
    totals = totals or {}
    single_row_runs_df = df.select(
        *keys,
        *(value.alias(name) for name, (_, value) in totals.items()),
        block.alias("_scope"),
        (lit(True) if state is None else state).alias("state"),
        at.alias("first"),
        at.alias("last"),
        lit(None).alias("next"),
    )
    partial_runs_df = _merge_adjacent_runs(single_row_runs_df, keys, max_gap, totals)
    # A block's first run may have a null state, so its second can also continue an earlier run.
    is_interior = (col("_run") > 2) & col("next").isNotNull()
    rescoped_df = partial_runs_df.withColumn("_scope", when(is_interior, col("_scope")))
    return _merge_adjacent_runs(rescoped_df, keys, max_gap, totals).drop(
        "_scope", "_run"
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, keys: Sequence[str], max_gap: int | None, totals: Aggregations
) -> DataFrame:
    """Merge contiguous partial runs that have the same key, scope and state."""
    window = Window.partitionBy(*keys, "_scope").orderBy("first")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def lag(name: str) -> Column:
        return F.lag(name).over(window)

    continues_run = (lag("next") == col("first")) & lag("state").eqNullSafe(
        col("state")
    )
    if max_gap is not None:
        continues_run &= col("first") <= lag("last") + max_gap
    return (
        runs_df.withColumn(
            "state", last("state", ignorenulls=True).over(cumulative_window)
        )
        .withColumn("next", coalesce("next", lead("first").over(window)))
        .withColumn(
            "_run", F.sum(when(continues_run, 0).otherwise(1)).over(cumulative_window)
        )
        .groupBy(*keys, "_scope", "_run", "state")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by("next", "last").alias("next"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in totals.items()),
        )
    )
