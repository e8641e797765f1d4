"""Deduplicate the two raw tables to one row per observation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, when

from skyledger.functions.times import parse_local_timestamp
from skyledger.operators.columns import with_column_evaluated_once
from skyledger.operators.ranking import max_per_colocated_key, max_per_key
from skyledger.operators.sizing import estimate_workload
from skyledger.schemas import PLACE, RAW_HOURS, SNAPSHOT_PLACE

READING_KEY = (*PLACE, "time_recorded")
SNAPSHOT_KEY = (*SNAPSHOT_PLACE, "last_updated_epoch")

# Keep the latest response. The other columns, in table order, break ties deterministically.
_PRECEDENCE = (
    "localtime_epoch",
    *(name for name in RAW_HOURS.names if name not in (*PLACE, "localtime_epoch")),
)
# Rows are colocated by these keys. Including the coordinates would make Spark shuffle twice.
_DAY_PARTITION_KEYS = ("_day", "name", "tz_id")


def has_place() -> Column:
    """Return a predicate that matches raw rows whose place columns are all non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in PLACE))


def select_valid_hours(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows with a place and a valid time, parsed into ``time_recorded``."""
    parsed_df = with_column_evaluated_once(
        raw_df.filter(has_place()), "time_recorded", parse_local_timestamp("time")
    )
    return parsed_df.filter("time_recorded IS NOT NULL")


def select_invalid_hours(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`select_valid_hours` rejects, with a ``reason``."""
    reason = when(~has_place(), "no_place").when(
        parse_local_timestamp("time").isNull(), "bad_time"
    )
    return raw_df.withColumn("reason", reason).filter(col("reason").isNotNull())


def get_latest_readings(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest reading for each place and time, with the requested columns.

    Columns with lower precedence than all requested ones cannot affect the result and are not read.
    """
    order_by = _PRECEDENCE[: max(_PRECEDENCE.index(name) for name in columns) + 1]
    return _latest_per_reading_key(select_valid_hours(raw_df), order_by).select(
        *READING_KEY, *columns
    )


def deduplicate_hours(hours_df: DataFrame, by_day: bool = False) -> DataFrame:
    """Keep the latest row for each place and time, with the input row count as ``copies``.

    Expects the output of :func:`select_valid_hours`. With ``by_day``, each output partition holds
    a range of days or part of one day.
    """
    latest_df = _latest_per_reading_key(hours_df, _PRECEDENCE, "copies", by_day)
    return latest_df.selectExpr(*RAW_HOURS.names, "time_recorded", "copies")


def snapshots(polls_df: DataFrame, *columns: str) -> DataFrame:
    """Return the last stored version of each live reading, with ``id`` and the requested columns."""
    valid_df = polls_df.dropna(subset=list(SNAPSHOT_KEY))
    return max_per_key(valid_df, SNAPSHOT_KEY, ["id", *columns])


def _latest_per_reading_key(
    hours_df: DataFrame,
    order_by: Sequence[str],
    count_col: str | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Compute :func:`max_per_key` for each place and time, keeping task sizes bounded.

    Map-side deduplication sorts all rows in a task's input files, which take many times their
    on-disk size. To avoid that, rows are first repartitioned based on their estimated count and
    sorted only once, after the shuffle. A hot (place, day) key is split by time and source
    partition, and only its partial results are merged.
    """
    dated_df = hours_df.withColumn("_day", col("time_recorded").cast("date"))
    workload = estimate_workload(dated_df, _DAY_PARTITION_KEYS)
    if workload.fits_one_task and not by_day:
        return max_per_key(hours_df, READING_KEY, order_by, count_col)

    keys = (*READING_KEY, "_day")
    hot_df = dated_df.filter(workload.is_hot)
    non_hot_df = dated_df.filter(~workload.is_hot)
    repartition = non_hot_df.repartitionByRange if by_day else non_hot_df.repartition
    latest_df = max_per_colocated_key(
        repartition(workload.tasks, *_DAY_PARTITION_KEYS), keys, order_by, count_col
    )
    salted_df = hot_df.repartition(workload.tasks, *READING_KEY, spark_partition_id())
    return latest_df.union(max_per_key(salted_df, keys, order_by, count_col)).drop(
        "_day"
    )
