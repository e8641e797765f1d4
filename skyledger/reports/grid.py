"""Temperatures interpolated onto a regular grid, for maps and locations no API query covers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km
from skyledger.functions.measures import is_plausible
from skyledger.operators.readings import get_latest_readings
from skyledger.schemas import PLACE

# Distances are clamped to this minimum to cap the weight of very close places.
_MIN_DISTANCE_KM = 1.0


def gridded_temperatures(
    raw: DataFrame, points_per_degree: int = 4, radius_km: float = 50
) -> DataFrame:
    """Interpolate mean temperature per grid point and local day from places within the radius.

    Each place's daily mean is weighted by inverse squared distance, and the radius is compared in
    whole metres. Places are exploded to their nearby grid points, which avoids a join and allows
    partial aggregation before the shuffle.
    """
    daily_means_df = (
        get_latest_readings(raw, "temp_c")
        .filter(is_plausible("temp_c") & is_plausible("lat") & is_plausible("lon"))
        .groupBy(*PLACE, col("time_recorded").cast("date").alias("dt"))
        .agg(avg("temp_c").alias("temp_c"))
    )
    # Pad the radius so rounding cannot exclude a point on the boundary.
    radius_rad = (radius_km + 0.01) / EARTH_RADIUS_KM
    km = distance_km(col("lat"), col("lon"), col("grid_lat"), col("grid_lon"))
    weight = greatest("km", lit(_MIN_DISTANCE_KM)) ** -2
    antimeridian_index = 180 * points_per_degree
    return (
        daily_means_df.withColumn(
            "row", explode(_grid_rows_in_radius(radius_rad, points_per_degree))
        )
        .withColumn(
            "column", explode(_grid_columns_in_radius(radius_rad, points_per_degree))
        )
        .withColumns(
            {
                "grid_lat": col("row") / points_per_degree,
                "grid_lon": (
                    pmod(col("column") + antimeridian_index, 2 * antimeridian_index)
                    - antimeridian_index
                )
                / points_per_degree,
            }
        )
        .withColumn("km", km)
        .filter(floor(1000 * col("km") + 0.5) <= round(1000 * radius_km))
        .groupBy("grid_lat", "grid_lon", "dt")
        .agg(
            count("*").alias("places"),
            (F.sum(weight * col("temp_c")) / F.sum(weight)).alias("mean_temp_c"),
        )
    )


def _grid_rows_in_radius(radius_rad: float, points_per_degree: int) -> Column:
    south = greatest(col("lat") - math.degrees(radius_rad), lit(-90))
    north = least(col("lat") + math.degrees(radius_rad), lit(90))
    return sequence(floor(south * points_per_degree), ceil(north * points_per_degree))


def _grid_columns_in_radius(radius_rad: float, points_per_degree: int) -> Column:
    """Return the grid columns spanning a place's radius, or all of them if it covers a pole."""
    sin_lon_delta = math.sin(radius_rad) / cos(radians("lat"))
    lon_delta = when(sin_lon_delta < 1, degrees(asin(sin_lon_delta))).otherwise(180)
    west = floor((col("lon") - lon_delta) * points_per_degree)
    east = ceil((col("lon") + lon_delta) * points_per_degree)
    return sequence(west, least(east, west + 360 * points_per_degree - 1))
