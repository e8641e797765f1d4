"""Precipitation reports: wet spells per place and spatiotemporal rain systems."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, minute, pmod, struct

from skyledger.functions.measures import is_plausible
from skyledger.functions.sql_text import collection_literal
from skyledger.functions.times import (
    HOUR,
    WEEK,
    floor_to_multiple,
    from_seconds,
    to_seconds,
)
from skyledger.operators.components import with_components
from skyledger.operators.readings import get_latest_readings
from skyledger.operators.runs import find_runs
from skyledger.schemas import PLACE
from skyledger.warehouse import checkpoint

CELLS_PER_DEGREE = 4
_LONGITUDE_CELLS = 360 * CELLS_PER_DEGREE
_PATCH_KEY = ("hour", "cell_y", "cell_x")
# (hour, row, column) offsets to half of a patch's 26 neighbours, so each edge is generated once.
_FORWARD_OFFSETS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def wet_spells(raw: DataFrame) -> DataFrame:
    """Find runs of consecutive wet hours per place, with duration, total and peak precipitation."""
    wet_hours_df = _wet_readings(raw).filter(minute("time_recorded") == 0)
    seconds = to_seconds(col("time_recorded"))
    aggregations = {
        "wet_hours": (F.sum, lit(1)),
        "total_precip_mm": (F.sum, col("precip_mm")),
        "peak_precip_mm": (F.max, col("precip_mm")),
    }
    spells_df = find_runs(
        wet_hours_df,
        PLACE,
        at=seconds,
        block=floor_to_multiple(seconds, WEEK),
        max_gap=HOUR,
        totals=aggregations,
    )
    return spells_df.select(
        *PLACE,
        from_seconds(col("first")).alias("first_time"),
        from_seconds(col("last")).alias("last_time"),
        *aggregations,
    )


def wet_systems(raw: DataFrame) -> DataFrame:
    """Find precipitation systems as connected components over adjacent cells and hours.

    A patch is a quarter-degree cell with precipitation in a given hour and time zone. A system is
    identified by its first patch. The patch count is bounded by the grid size and time range,
    regardless of the number of places.
    """
    patches_df = checkpoint(_build_rain_patches(raw))
    cells_df = (
        with_components(patches_df, _find_adjacent_patches(patches_df), scope=["tz_id"])
        .groupBy("tz_id", "component", "cell_y", "cell_x")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").alias("patches"),
            F.max("precip_mm").alias("precip_mm"),
        )
    )
    first_patch = F.min(struct("first_hour", "cell_y", "cell_x"))
    systems_df = cells_df.groupBy("tz_id", "component").agg(
        from_seconds(first_patch["first_hour"] * HOUR).alias("first_hour"),
        first_patch["cell_y"].alias("cell_y"),
        first_patch["cell_x"].alias("cell_x"),
        from_seconds(F.max("last_hour") * HOUR).alias("last_hour"),
        F.sum("patches").alias("patches"),
        count("*").alias("cells"),
        F.max("precip_mm").alias("peak_precip_mm"),
    )
    return systems_df.drop("component")


def _build_rain_patches(raw: DataFrame) -> DataFrame:
    return (
        _wet_readings(raw)
        .filter(is_plausible("lat") & is_plausible("lon"))
        .groupBy(
            "tz_id",
            floor(to_seconds(col("time_recorded")) / HOUR).alias("hour"),
            floor(CELLS_PER_DEGREE * col("lat")).alias("cell_y"),
            pmod(floor(CELLS_PER_DEGREE * col("lon")), _LONGITUDE_CELLS).alias(
                "cell_x"
            ),
        )
        .agg(F.max("precip_mm").alias("precip_mm"))
        .withColumn("node", _patch_id(*map(col, _PATCH_KEY)))
    )


def _find_adjacent_patches(patches_df: DataFrame) -> DataFrame:
    """Return one (``source``, ``target``) edge for each pair of adjacent patches."""
    offset = explode(collection_literal(_FORWARD_OFFSETS, "array<array<int>>"))
    neighbour_key = (
        col(name) + col("step")[axis] for axis, name in enumerate(_PATCH_KEY)
    )
    return (
        patches_df.withColumn("step", offset)
        .select(
            "tz_id",
            col("node").alias("source"),
            _patch_id(*neighbour_key).alias("target"),
        )
        .join(
            patches_df.select("tz_id", col("node").alias("target")),
            ["tz_id", "target"],
            "semi",
        )
    )


def _wet_readings(raw: DataFrame) -> DataFrame:
    return get_latest_readings(raw, "precip_mm").filter(col("precip_mm") > 0)


def _patch_id(hour: Column, cell_y: Column, cell_x: Column) -> Column:
    return (hour * _LONGITUDE_CELLS + cell_y) * _LONGITUDE_CELLS + pmod(
        cell_x, _LONGITUDE_CELLS
    )
