"""Geospatial distance and grid index expressions.

Grid cells are cubes in Earth-centred Cartesian space, so the poles and the antimeridian need no
special handling. A chord is never longer than its arc, so the cells within a given radius of a
point contain everything within that great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    explode,
    floor,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")

_RADIUS_METRES = 1000 * EARTH_RADIUS_KM


def distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = sin(radians(other_lat - lat) / 2) ** 2
    lon_term = sin(radians(other_lon - lon) / 2) ** 2
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def chord_length_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * _RADIUS_METRES * math.sin(arc_metres / (2 * _RADIUS_METRES))


def position(lat: Column, lon: Column) -> Column:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` in metres."""
    axis_distance = _RADIUS_METRES * cos(radians(lat))
    return struct(
        (axis_distance * cos(radians(lon))).alias("x"),
        (axis_distance * sin(radians(lon))).alias("y"),
        (_RADIUS_METRES * sin(radians(lat))).alias("z"),
    )


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the grid cell containing a :func:`position`, for cells ``cell_size`` metres wide."""
    return struct(*(floor(point[axis] / cell_size).alias(axis) for axis in AXES))


def explode_nearby_cells(
    point: Column, radius: Column | float, cell_size: Column | float
) -> list[Column]:
    """Explode a point into one ``x``, ``y``, ``z`` row per grid cell within ``radius`` metres."""

    def cell_range(axis: str) -> Column:
        low = point[axis] - radius
        high = point[axis] + radius
        return sequence(floor(low / cell_size), floor(high / cell_size))

    return [explode(cell_range(axis)).alias(axis) for axis in AXES]


def z_order(lat: Column, lon: Column) -> Column:
    """Compute a point's Z-order (Morton) code. Points with close codes are usually nearby."""

    def spread_bits(degrees: Column) -> Column:
        quantised = floor((degrees + 180) / 360 * (2**30 - 1))
        # Parsing binary digits as base 4 puts a zero bit beside each one, ready for interleaving.
        return conv(F.bin(quantised), 4, 10).cast("bigint")

    return 2 * spread_bits(lat) + spread_bits(lon)
