"""Detect temperature outliers by comparing each place with its nearest neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    explode,
    floor,
    get,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
)

from skyledger.functions.measures import is_plausible
from skyledger.operators.joins import join_lookup
from skyledger.operators.neighbours import find_nearest_neighbours
from skyledger.operators.readings import get_latest_readings
from skyledger.schemas import PLACE
from skyledger.warehouse import checkpoint

_PLACE_DAY_KEY = [*PLACE, "dt"]


def temperature_outliers(
    raw: DataFrame, neighbours: int = 5, radius_km: float = 50, tolerance_c: float = 8
) -> DataFrame:
    """Return readings that are far from the median of at least two neighbours at the same time.

    Only places in the same time zone are compared, so equal local times denote the same instant.
    Temperatures are joined to neighbours as one map per day rather than one row per hour.
    """
    daily_temps = checkpoint(_temperatures_by_day(raw))
    nearest = find_nearest_neighbours(
        daily_temps.select(*PLACE).distinct(), neighbours, radius_km, ["tz_id"]
    )
    neighbour_pairs = checkpoint(
        join_lookup(daily_temps.select(*_PLACE_DAY_KEY), checkpoint(nearest), PLACE)
    )
    neighbour_temps = daily_temps.withColumnsRenamed(
        {name: f"near_{name}" for name in PLACE}
    )
    # Places with the same coordinates share a few neighbours, so these join keys can be skewed.
    grouped_temps = (
        join_lookup(
            neighbour_pairs,
            neighbour_temps,
            [*(f"near_{name}" for name in PLACE), "dt"],
        )
        .groupBy(*_PLACE_DAY_KEY)
        .agg(collect_list("temperatures").alias("around"))
    )
    hourly_temps = daily_temps.join(grouped_temps.hint("merge"), _PLACE_DAY_KEY).select(
        *PLACE,
        explode(transform_values("temperatures", _pair_with_nearby_temperatures)),
    )
    nearby_temps = col("value.nearby")
    count = size(nearby_temps)
    middle_values = [
        get(nearby_temps, floor(index / 2)) for index in (count - 1, count)
    ]
    with_median = hourly_temps.select(
        *PLACE,
        col("key").alias("time_recorded"),
        "value.temp_c",
        count.cast("bigint").alias("neighbours"),
        (sum(middle_values) / 2).alias("median_c"),
    )
    deviation = F.round(F.abs(col("temp_c") - col("median_c")), 2)
    return with_median.filter((col("neighbours") >= 2) & (deviation > tolerance_c))


def _temperatures_by_day(raw: DataFrame) -> DataFrame:
    """Build a time-to-temperature map per place and day, with at most one entry per minute."""
    entries = collect_list(struct("time_recorded", "temp_c"))
    return (
        get_latest_readings(raw, "temp_c")
        .filter(is_plausible("temp_c") & is_plausible("lat") & is_plausible("lon"))
        .groupBy(*PLACE, col("time_recorded").cast("date").alias("dt"))
        .agg(map_from_entries(entries).alias("temperatures"))
    )


def _pair_with_nearby_temperatures(time: Column, temp_c: Column) -> Column:
    nearby_temps = transform("around", lambda temperatures: temperatures[time])
    return struct(
        temp_c.alias("temp_c"), sort_array(array_compact(nearby_temps)).alias("nearby")
    )
