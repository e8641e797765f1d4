"""Single-linkage clustering of points by distance, without enumerating all nearby pairs.

Space is partitioned into cubes small enough that all points in a cube are connected, so only edges
between nearby cubes need checking. One sample point per cube usually confirms an edge, or the
bounding boxes rule it out. The few unresolved pairs of cubes are subdivided until resolved.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    shiftright,
    sqrt,
    struct,
)

from skyledger.functions.geo import (
    AXES,
    chord_length_metres,
    grid_cell,
    explode_nearby_cells,
    position,
)
from skyledger.operators.components import with_components
from skyledger.operators.joins import join_lookup
from skyledger.warehouse import checkpoint

# Cube IDs use 21 bits per axis, which is enough for this radius and above.
_MIN_RADIUS_KM = 0.02
_AXIS_VALUES = 2**21


def with_proximity_groups(
    points_df: DataFrame, radius_km: float, scope: Sequence[str]
) -> DataFrame:
    """Add a connected ``component`` ID to rows with ``lat`` and ``lon``.

    Two rows share an edge if they match on ``scope`` and their distance, in whole metres, is within
    the radius. Component IDs are unique only within a ``scope``.
    """
    if radius_km < _MIN_RADIUS_KM:
        raise ValueError(f"the radius must be at least {_MIN_RADIUS_KM} km")
    max_distance = chord_length_metres(1000 * radius_km + 0.5)
    cube_side = 0.99 * max_distance / math.sqrt(3)
    cube = grid_cell(col("point"), cube_side)
    node_id = (cube["x"] * _AXIS_VALUES + cube["y"]) * _AXIS_VALUES + cube["z"]
    indexed_df = checkpoint(
        points_df.withColumn("point", position(col("lat"), col("lon"))).withColumn(
            "node", node_id
        )
    )
    edges_df = _find_linked_cubes(indexed_df, list(scope), cube_side, max_distance)
    return with_components(indexed_df, edges_df, scope).drop("point", "node")


def _find_linked_cubes(
    points_df: DataFrame, scope: list[str], cube_side: float, max_distance: float
) -> DataFrame:
    """Return all (``source``, ``target``) cube pairs with points closer than ``max_distance``."""
    edge_keys = [*scope, "source", "target"]
    a, b = col("source_box"), col("target_box")
    sample_distance = _euclidean_norm(
        a["sample"][axis] - b["sample"][axis] for axis in AXES
    )
    box_distance = _euclidean_norm(
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in AXES
    )

    edge_dfs = []
    pairs_df = _find_nearby_box_pairs(
        _build_bounding_boxes(points_df, scope, cube_side), scope, max_distance
    )
    for depth in itertools.count(1):
        candidates_df = checkpoint(pairs_df.filter(box_distance < max_distance))
        edge_dfs.append(
            candidates_df.filter(sample_distance < max_distance).select(*edge_keys)
        )
        pairs_df = candidates_df.join(edge_dfs[-1], edge_keys, "left_anti")
        if pairs_df.isEmpty():
            return functools.reduce(DataFrame.unionByName, edge_dfs)
        unresolved_df = pairs_df.select(
            *scope, explode(array("source", "target")).alias("node")
        )
        points_df = checkpoint(
            join_lookup(
                points_df, checkpoint(unresolved_df), unresolved_df.columns, "semi"
            )
        )
        child_boxes_df = _build_bounding_boxes(points_df, scope, cube_side / 2**depth)
        for endpoint in ("source", "target"):
            pairs_df = _subdivide_endpoint(pairs_df, child_boxes_df, scope, endpoint)


def _build_bounding_boxes(
    points_df: DataFrame, scope: list[str], cube_side: float
) -> DataFrame:
    """Compute the bounding ``box`` of the points per node and cube, including one sample point."""

    def build_corner(agg_func: Callable[[Column], Column]) -> Column:
        return struct(*(agg_func(col("point")[axis]).alias(axis) for axis in AXES))

    return (
        points_df.groupBy(
            *scope, "node", grid_cell(col("point"), cube_side).alias("cube")
        )
        .agg(
            build_corner(F.min).alias("low"),
            build_corner(F.max).alias("high"),
            F.min("point").alias("sample"),
        )
        .select(*scope, "node", struct("cube", "low", "high", "sample").alias("box"))
    )


def _find_nearby_box_pairs(
    boxes_df: DataFrame, scope: list[str], max_distance: float
) -> DataFrame:
    """Return candidate box pairs. The pairs per cube are bounded regardless of point density."""
    # Each sample can be up to a cube diagonal away from the points that connect the two cubes.
    search_radius = 3 * max_distance
    sample = col("box.sample")
    queries_df = boxes_df.select(
        "*", *explode_nearby_cells(sample, search_radius, 2 * search_radius)
    )
    indexed_df = boxes_df.withColumn(
        "area", grid_cell(sample, 2 * search_radius)
    ).select(*boxes_df.columns, "area.*")
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, risking a broadcast.
    targets_df = _rename_as_endpoint(indexed_df, "target").hint("merge")
    pairs_df = _rename_as_endpoint(queries_df, "source").join(
        targets_df, [*scope, *AXES]
    )
    return pairs_df.filter(col("source") < col("target")).drop(*AXES)


def _subdivide_endpoint(
    pairs_df: DataFrame, child_boxes_df: DataFrame, scope: list[str], endpoint: str
) -> DataFrame:
    """Replace the box at one endpoint of each pair with each of its child boxes (up to eight)."""
    box = col(f"{endpoint}_box")
    parent_cube = struct(
        *(shiftright(box["cube"][axis], 1).alias(axis) for axis in AXES)
    )
    parents_df = pairs_df.withColumn("outer", box["cube"]).drop(f"{endpoint}_box")
    children_df = _rename_as_endpoint(child_boxes_df, endpoint).withColumn(
        "outer", parent_cube
    )
    return parents_df.join(children_df, [*scope, endpoint, "outer"]).drop("outer")


def _rename_as_endpoint(boxes_df: DataFrame, endpoint: str) -> DataFrame:
    return boxes_df.withColumnsRenamed({"node": endpoint, "box": f"{endpoint}_box"})


def _euclidean_norm(deltas: Iterable[Column]) -> Column:
    return sqrt(sum(delta * delta for delta in deltas))
