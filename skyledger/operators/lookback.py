"""Bounded lookback windows, partitioned into time blocks to parallelize long series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    first,
    last,
    lit,
    make_dt_interval,
    spark_partition_id,
    struct,
    when,
)

from skyledger.functions.times import floor_to_multiple, to_seconds

# Block length in lookback intervals. One in this many rows is shuffled twice.
_LOOKBACKS_PER_BLOCK = 16


@dataclass(frozen=True)
class Lookback:
    """A window over a per-key time series, covering up to ``reach`` seconds before each row.

    :meth:`spread` splits the series into blocks and replicates the end of each block into the next.
    Window functions over :attr:`window` then run per block, and :meth:`gather` drops the
    replicated rows. Between the two calls, the ``seconds`` column holds each row's time.
    """

    keys: Sequence[str]
    reach: int

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by key and block, ordered by time."""
        return self.window_by()

    @property
    def is_own(self) -> Column:
        """Whether a row is in its original block, rather than replicated by :meth:`spread`."""
        return col("_block") == self._block(col("seconds"))

    def window_by(self, *extra_keys: Column) -> WindowSpec:
        """Return the window further partitioned by ``extra_keys``, without another shuffle."""
        return Window.partitionBy(*self.keys, "_block", *extra_keys).orderBy("seconds")

    def spread(self, df: DataFrame, timestamp: Column) -> DataFrame:
        """Assign each row to its block, and also to the next if within that block's lookback."""
        seconds = col("seconds")
        blocks = array_distinct(
            array(self._block(seconds), self._block(seconds + self.reach))
        )
        return df.withColumn("seconds", to_seconds(timestamp)).withColumn(
            "_block", explode(blocks)
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Drop replicated rows, keeping each row only in its original block."""
        return df.filter(self.is_own).drop("_block")

    def earlier(self, value: Column | str, seconds: int) -> Column:
        """Return the value from the row exactly ``seconds`` earlier, or null if there is none."""
        return first(value).over(self.window.rangeBetween(-seconds, -seconds))

    def _block(self, seconds: Column) -> Column:
        return floor_to_multiple(seconds, _LOOKBACKS_PER_BLOCK * self.reach)


def join_as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: int,
) -> DataFrame:
    """Join each left row to its key's latest right row at most ``tolerance`` seconds earlier.

    Unmatched left rows get nulls. Right timestamps must be whole seconds and unique per key. Both
    sides are unioned and sorted once, which avoids generating candidate pairs.
    """
    lookback = Lookback([*keys, "_untimed"], tolerance)
    value_cols = [name for name in right_df.columns if name not in keys]
    # Left rows with a null timestamp never match. Partition them separately to avoid skew.
    left_events_df = left_df.withColumns(
        {
            "_clock": coalesce(left_time_col, expr("TIMESTAMP_NTZ '1970-01-01'")),
            "_untimed": when(col(left_time_col).isNull(), spark_partition_id()),
            "_is_left": lit(True),
        }
    )
    right_events_df = right_df.select(
        *keys, col(right_time_col).alias("_clock"), struct(*value_cols).alias("_match")
    )
    combined_df = lookback.spread(
        left_events_df.unionByName(right_events_df, allowMissingColumns=True),
        col("_clock"),
    )
    as_of_window = lookback.window.orderBy("_clock")
    filled_df = combined_df.withColumn(
        "_match", last("_match", ignorenulls=True).over(as_of_window)
    )
    match_age = col("_clock") - col("_match")[right_time_col]
    match = when(match_age <= make_dt_interval(secs=lit(tolerance)), col("_match"))
    return (
        lookback.gather(filled_df)
        .filter("_is_left")
        .select(*left_df.columns, *(match[name].alias(name) for name in value_cols))
    )
