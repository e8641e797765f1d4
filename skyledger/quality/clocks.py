"""Validate live snapshot timestamps and compare snapshots with the hourly history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from skyledger.functions.measures import null_if_implausible
from skyledger.functions.times import (
    HOUR,
    MINUTE,
    epoch_to_local_timestamp,
    floor_to_multiple,
    from_seconds,
    resolve_timezone,
    to_seconds,
)
from skyledger.operators.lookback import join_as_of
from skyledger.operators.readings import get_latest_readings, snapshots
from skyledger.schemas import SNAPSHOT_PLACE
from skyledger.sources.polls import TIME_COLUMNS


def clock_mismatches(stored_polls: DataFrame) -> DataFrame:
    """Return local snapshot timestamps that do not match their epoch in the place's time zone.

    Timestamps that are missing, or cannot be checked because of a missing epoch or unknown time
    zone, are reported with a null drift.
    """
    stack_args = ", ".join(f"'{name}', {name}, {name}_epoch" for name in TIME_COLUMNS)
    timestamps = stored_polls.select(
        "id",
        "tz_id",
        resolve_timezone(stored_polls.sparkSession, "tz_id").alias("zone"),
        expr(
            f"stack({len(TIME_COLUMNS)}, {stack_args}) AS (clock_name, stored_time, epoch)"
        ),
    )
    local_time = epoch_to_local_timestamp(col("epoch"), col("zone"))
    stored = col("stored_time")
    expected = col("expected_time")
    return (
        timestamps.withColumn(
            "expected_time",
            from_seconds(floor_to_multiple(to_seconds(local_time), MINUTE)),
        )
        .filter(coalesce(stored != expected, lit(True)))
        .withColumn("drift_seconds", (stored - expected).cast("bigint"))
        .select("id", "clock_name", "tz_id", stored, expected, "drift_seconds")
    )


def compare_feeds(
    stored_polls: DataFrame, raw: DataFrame, tolerance: int = 3 * HOUR
) -> DataFrame:
    """Compare each snapshot's temperature with its place's hourly history using an as-of join."""
    live = snapshots(stored_polls, "last_updated", "temperature_c")
    history = get_latest_readings(raw, "temp_c").withColumnRenamed(
        "name", "location_name"
    )
    matched = join_as_of(
        live, history, SNAPSHOT_PLACE, "last_updated", "time_recorded", tolerance
    )
    return matched.select(
        "id",
        "location_name",
        "last_updated",
        "temperature_c",
        "time_recorded",
        col("temp_c").alias("history_temp_c"),
        (null_if_implausible("temperature_c") - null_if_implausible("temp_c")).alias(
            "difference_c"
        ),
    )
