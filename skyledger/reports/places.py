"""Place-level reports: weather summaries, nearest neighbours and near-duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, mode, struct

from skyledger.functions.measures import is_plausible, null_if_implausible, sky
from skyledger.functions.sql_text import collection_literal
from skyledger.functions.text import normalise_name
from skyledger.operators.joins import join_lookup
from skyledger.operators.neighbours import find_nearest_neighbours
from skyledger.operators.proximity import with_proximity_groups
from skyledger.operators.readings import has_place, get_latest_readings
from skyledger.schemas import PLACE
from skyledger.warehouse import checkpoint

# Clockwise from north.
COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()


def summarise_days(raw: DataFrame) -> DataFrame:
    """Aggregate weather per place and local day, ignoring implausible values."""
    readings_df = get_latest_readings(
        raw, "temp_c", "condition_text", "wind_kph", "precip_mm", "humidity"
    )
    return readings_df.groupBy(
        *PLACE, col("time_recorded").cast("date").alias("dt")
    ).agg(
        F.count("*").alias("readings"),
        F.min(null_if_implausible("temp_c")).alias("min_temp_c"),
        F.max(null_if_implausible("temp_c")).alias("max_temp_c"),
        avg(null_if_implausible("temp_c")).alias("mean_temp_c"),
        avg(null_if_implausible("humidity")).alias("mean_humidity"),
        F.max(null_if_implausible("wind_kph")).alias("max_wind_kph"),
        F.sum(null_if_implausible("precip_mm")).alias("total_precip_mm"),
        mode(sky(col("condition_text")), deterministic=True).alias("main_condition"),
    )


def wind_sectors(raw: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per place for each of the 16 compass sectors."""
    wind_df = get_latest_readings(raw, "wind_kph", "wind_degree").filter(
        is_plausible("wind_degree") & is_plausible("wind_kph")
    )
    num_sectors = len(COMPASS_POINTS)
    sector_index = floor(col("wind_degree") * num_sectors / 360 + 0.5) % num_sectors
    sectors_df = wind_df.groupBy(*PLACE, sector_index.cast("int").alias("point")).agg(
        F.count("*").alias("readings"),
        avg("wind_kph").alias("mean_wind_kph"),
        F.max("wind_kph").alias("max_wind_kph"),
    )
    return sectors_df.select(
        *PLACE,
        collection_literal(COMPASS_POINTS, "array<string>")[col("point")].alias(
            "sector"
        ),
        "readings",
        (col("readings") / F.sum("readings").over(Window.partitionBy(*PLACE))).alias(
            "share"
        ),
        "mean_wind_kph",
        "max_wind_kph",
    )


def fallback_places(raw: DataFrame, count: int = 5, radius_km: float = 50) -> DataFrame:
    """Find each place's nearest neighbours to use as fallbacks when its data is missing."""
    return find_nearest_neighbours(
        _filter_valid_coordinates(raw).select(*PLACE).distinct(), count, radius_km
    )


def alias_groups(raw: DataFrame, radius_km: float = 2) -> DataFrame:
    """Map each place to the canonical place in its group of near-duplicates.

    Places are duplicates if their names differ only in case, surrounding spaces or Unicode form
    and they are transitively connected by distances within the radius. The place with the most
    raw rows is canonical.
    """
    places_df = (
        _filter_valid_coordinates(raw)
        .groupBy(*PLACE)
        .agg(F.count("*").alias("raw_rows"))
    )
    normalised_df = places_df.withColumn("spelling", normalise_name(col("name")))
    members_df = with_proximity_groups(normalised_df, radius_km, scope=["spelling"])
    group_keys = ["spelling", "component"]
    groups_df = members_df.groupBy(*group_keys).agg(
        F.count("*").alias("group_size"),
        F.min(struct(-col("raw_rows"), *PLACE)).alias("main"),
    )
    return join_lookup(members_df, checkpoint(groups_df), group_keys).select(
        *PLACE,
        "raw_rows",
        "group_size",
        *(col("main")[name].alias(f"main_{name}") for name in PLACE),
    )


def _filter_valid_coordinates(raw: DataFrame) -> DataFrame:
    return raw.filter(has_place() & is_plausible("lat") & is_plausible("lon"))
