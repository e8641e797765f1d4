"""Time series reports over each place's readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    convert_timezone,
    count,
    explode,
    expr,
    hour,
    lag,
    lit,
    minute,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from skyledger.functions.measures import is_plausible, null_if_implausible
from skyledger.functions.times import DAY, HOUR, MINUTE, from_seconds, resolve_timezone
from skyledger.operators.lookback import Lookback
from skyledger.operators.readings import READING_KEY, get_latest_readings
from skyledger.schemas import PLACE


def on_utc_time_line(raw: DataFrame) -> DataFrame:
    """Convert each reading's local time to UTC and flag daylight saving gaps and overlaps.

    ``clock_state`` is ``skipped`` or ``unknown_zone`` if there is no matching UTC instant,
    ``repeated`` if the local time is ambiguous (the earlier instant is used), and ``ok`` otherwise.
    """
    local = col("time_recorded")
    utc = col("time_utc")
    zone = col("zone")

    def to_local_time(instant):
        return convert_timezone(lit("UTC"), zone, instant)

    # A local time is ambiguous if the UTC offset in effect a day later gives a second valid instant.
    next_day_utc = utc + expr("INTERVAL '24' HOUR")
    second_instant = local - (to_local_time(next_day_utc) - next_day_utc)
    clock_state = (
        when(zone.isNull(), "unknown_zone")
        .when(to_local_time(utc) != local, "skipped")
        .when(
            (second_instant > utc) & (to_local_time(second_instant) == local),
            "repeated",
        )
        .otherwise("ok")
    )
    return (
        get_latest_readings(raw, "temp_c")
        .withColumn("zone", resolve_timezone(raw.sparkSession, "tz_id"))
        .withColumn("time_utc", convert_timezone(zone, lit("UTC"), local))
        .withColumn("clock_state", clock_state)
        .withColumn("time_utc", when(col("clock_state") != "skipped", utc))
        .withColumn(
            "offset_minutes", ((local - utc).cast("bigint") / MINUTE).cast("bigint")
        )
        .select(*READING_KEY, "time_utc", "offset_minutes", "clock_state", "temp_c")
    )


def trailing_day(raw: DataFrame) -> DataFrame:
    """Compute trailing 24-hour metrics and the three-hour pressure change for each reading."""
    measures = ("temp_c", "pressure_mb", "precip_mm")
    readings_df = get_latest_readings(raw, *measures).withColumns(
        {name: null_if_implausible(name) for name in measures}
    )
    lookback = Lookback(PLACE, DAY)
    window_24h = lookback.window.rangeBetween(1 - DAY, 0)
    metrics = {
        "readings_24h": count("*").over(window_24h),
        "mean_temp_c_24h": avg("temp_c").over(window_24h),
        "min_temp_c_24h": F.min("temp_c").over(window_24h),
        "max_temp_c_24h": F.max("temp_c").over(window_24h),
        "precip_mm_24h": F.sum("precip_mm").over(window_24h),
        "pressure_change_3h": col("pressure_mb")
        - lookback.earlier("pressure_mb", 3 * HOUR),
    }
    windowed_df = lookback.spread(readings_df, col("time_recorded")).withColumns(
        metrics
    )
    return lookback.gather(windowed_df).select(*READING_KEY, *metrics)


def unusual_temperatures(
    raw: DataFrame, threshold: float = 3, min_readings: int = 12
) -> DataFrame:
    """Find readings whose absolute z-score for their place and hour of day exceeds ``threshold``."""
    hour_window = Window.partitionBy(*PLACE, hour("time_recorded"))
    has_variance = F.min("temp_c").over(hour_window) < F.max("temp_c").over(hour_window)
    baseline_stats = {
        "normal_c": avg("temp_c").over(hour_window),
        "spread_c": stddev_samp("temp_c").over(hour_window),
        "has_normal": has_variance & (count("*").over(hour_window) >= min_readings),
    }
    return (
        get_latest_readings(raw, "temp_c")
        .filter(is_plausible("temp_c"))
        .withColumns(baseline_stats)
        .withColumn("z_score", try_divide(col("temp_c") - col("normal_c"), "spread_c"))
        .filter(col("has_normal") & (F.round(F.abs("z_score"), 6) > threshold))
        .drop("has_normal")
    )


def regular_temperatures(raw: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return on-the-hour temperatures per place, filling short gaps by linear interpolation."""
    observed_df = get_latest_readings(raw, "temp_c").filter(
        is_plausible("temp_c") & (minute("time_recorded") == 0)
    )
    lookback = Lookback(PLACE, (max_gap_hours + 1) * HOUR)
    gap_seconds = col("seconds") - lag("seconds").over(lookback.window)
    fill_seconds = when(gap_seconds <= lookback.reach, gap_seconds).otherwise(HOUR)
    intervals_df = lookback.spread(observed_df, col("time_recorded")).withColumns(
        {
            "hours": (fill_seconds / HOUR).cast("int"),
            "rise": col("temp_c") - lag("temp_c").over(lookback.window),
        }
    )
    hours_back = col("back")
    temp_delta = when(
        hours_back > 0, col("rise") * hours_back / col("hours")
    ).otherwise(0)
    return (
        lookback.gather(intervals_df)
        .withColumn("back", explode(sequence(lit(0), col("hours") - 1)))
        .select(
            *PLACE,
            from_seconds(col("seconds") - hours_back * HOUR).alias("time_recorded"),
            (col("temp_c") - temp_delta).alias("temp_c"),
            (hours_back > 0).alias("interpolated"),
        )
    )
