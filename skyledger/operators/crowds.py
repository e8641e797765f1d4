"""Nearest-neighbour candidate search for grid cubes too dense to cross join sites and places.

Distances are compared in whole metres, so in a dense cube most of them tie and the sort order of
the places breaks the tie. Each task therefore scans places in that order, one block at a time. A
site skips a block unless it could contain a place strictly closer than its current k-th nearest.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from skyledger.functions.geo import AXES, EARTH_RADIUS_KM, position

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate per-task limit on sites, and likewise on places. Larger cubes are split into tiles.
TILE_ROWS = 50_000
_PLACES_PER_BLOCK = 64
_EARTH_DIAMETER_METRES = 2000 * EARTH_RADIUS_KM


def find_nearest_candidates(
    queries: DataFrame, targets: DataFrame, cube_cols: Sequence[str], count: int
) -> DataFrame:
    """Pair each query with candidate ``near`` places, including the ``count`` nearest in its cube.

    Both inputs need ``cube_cols`` and the per-cube ``sites`` and ``places`` counts. ``queries`` also
    needs ``lat``, ``lon`` and ``reach``; ``targets`` needs a ``near`` struct, whose fields break ties.
    """
    num_tile_rows, num_tile_cols = (
        ceil(col(name) / TILE_ROWS) for name in ("sites", "places")
    )
    tile_key = struct(*cube_cols, "row", "column").alias("tile")
    query_cols = [*cube_cols, "lat", "lon", "reach"]
    sites = (
        queries.withColumn("row", pmod(xxhash64("lat", "lon"), num_tile_rows))
        .withColumn("column", _explode_range(num_tile_cols))
        .select(tile_key, *query_cols, position(col("lat"), col("lon")).alias("point"))
    )
    places = (
        targets.withColumn("row", _explode_range(num_tile_rows))
        .withColumn("column", pmod(xxhash64("near"), num_tile_cols))
        .select(
            tile_key, "near", position(col("near.lat"), col("near.lon")).alias("point")
        )
    )
    sort_keys = [
        (f"near.{name}", "ascending") for name in places.schema["near"].dataType.names
    ]

    def search_tile(tile_sites: pa.Table, tile_places: pa.Table) -> pa.Table:
        sorted_places = tile_places.take(
            pc.sort_indices(tile_places.flatten(), sort_keys)
        )
        site_idx, place_idx = _find_k_nearest(
            _extract_points(tile_sites), _extract_points(sorted_places), count
        )
        return (
            tile_sites.select(query_cols)
            .take(site_idx)
            .append_column("near", sorted_places["near"].take(place_idx))
        )

    output_schema = sites.select(*query_cols).schema.add(places.schema["near"])
    return (
        sites.groupBy("tile")
        .cogroup(places.groupBy("tile"))
        .applyInArrow(search_tile, output_schema)
    )


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), stop - 1))


def _extract_points(rows: pa.Table) -> np.ndarray:
    return np.column_stack(
        [rows.flatten()[f"point.{axis}"].to_numpy() for axis in AXES]
    )


def _find_k_nearest(
    sites: np.ndarray, places: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (site, place) indexes of each site's ``count`` nearest places, breaking ties by index."""
    # Each candidate is packed into one sortable integer: metres * num_places + place index.
    num_places = max(len(places), 1)
    sentinel = np.iinfo(np.int64).max
    top_k = np.full((len(sites), count), sentinel)
    active_idx = np.arange(len(sites))
    for block_start in range(0, len(places), _PLACES_PER_BLOCK):
        block = places[block_start : block_start + _PLACES_PER_BLOCK]
        active_idx = active_idx[top_k[active_idx, -1] >= num_places]
        bbox_offsets = sites[active_idx] - sites[active_idx].clip(
            block.min(axis=0), block.max(axis=0)
        )
        in_range_idx = active_idx[
            _whole_metres(bbox_offsets) < top_k[active_idx, -1] // num_places
        ]
        candidates = (
            _whole_metres(sites[in_range_idx, None] - block) * num_places
            + block_start
            + np.arange(len(block))
        )
        top_k[in_range_idx] = np.sort(np.hstack([top_k[in_range_idx], candidates]))[
            :, :count
        ]
    return np.nonzero(top_k != sentinel)[0], top_k[top_k != sentinel] % num_places


def _whole_metres(offsets: np.ndarray) -> np.ndarray:
    """Convert Cartesian offsets to great-circle distances, rounded to the nearest metre."""
    chords = np.minimum(np.linalg.norm(offsets, axis=-1) / _EARTH_DIAMETER_METRES, 1)
    return np.floor(_EARTH_DIAMETER_METRES * np.arcsin(chords) + 0.5).astype(np.int64)
