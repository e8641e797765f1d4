"""Exact k-nearest-neighbour search on the globe that scales linearly even in dense areas.

A fixed search radius would cross join all the places in a city. Instead each site (a distinct
coordinate pair) gets its own radius, derived from adjacent sites on a space-filling curve and
guaranteed to contain enough places. It then searches a grid whose cube size matches that radius.
The few cubes that remain dense, due to ties within a metre or a distant site's search covering a
city, are pruned to their nearest candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from skyledger.functions.geo import (
    AXES,
    grid_cell,
    explode_nearby_cells,
    distance_km,
    position,
    z_order,
)
from skyledger.operators import crowds
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import top_per_key
from skyledger.warehouse import checkpoint

# Ratio of cube widths between consecutive grid levels.
_GRID_STEP = 4
# Cubes with more (query site, place) pairs than this skip the pairwise join.
CROWDED_PAIRS = 50_000


def find_nearest_neighbours(
    places: DataFrame, count: int, radius_km: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find each place's ``count`` nearest neighbours within the radius, matching on ``group_cols``.

    ``places`` must have distinct rows, no nulls, and ``lat`` and ``lon`` columns. Distances are
    compared in whole metres, and ties are broken by the place columns in order. The result has the
    place columns, ``near_rank``, the neighbour's columns prefixed with ``near_``, and
    ``distance_km``.
    """
    place_cols = places.columns
    site_keys = [*group_cols, "lat", "lon"]
    places = checkpoint(places)

    # A place appears in its own site's results, so fetch one extra neighbour.
    nearest_df = checkpoint(
        _find_nearest_per_site(places, count + 1, radius_km, group_cols)
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["near"] != struct(*place_cols)
    )
    neighbours_df = join_lookup(places, nearest_df, site_keys).select(
        *place_cols, posexplode(F.slice(neighbours, 1, count)).alias("index", "found")
    )
    return neighbours_df.selectExpr(
        *place_cols,
        "bigint(index + 1) AS near_rank",
        *(f"found.near.{name} AS near_{name}" for name in place_cols),
        "found.distance_km",
    )


def _find_nearest_per_site(
    places: DataFrame, count: int, radius_km: float, group_cols: Sequence[str]
) -> DataFrame:
    """Return each site with a sorted ``nearest`` array of its ``count`` nearest places."""
    site_keys = [*group_cols, "lat", "lon"]
    radius_m = round(1000 * radius_km)
    queries_df = checkpoint(
        _searches(places.select(*site_keys).distinct(), count, radius_m, group_cols)
    )
    # Only the first `count` places at a site can appear in any result.
    targets_df = (
        top_per_key(places, site_keys, places.columns, count, "rank")
        .withColumns({"near": struct(*places.columns), "here": _row_position()})
        .withColumn("side", explode(lit(_cube_sides(radius_m))))
        .withColumn("cube", grid_cell(col("here"), col("side")))
        .select(*group_cols, "near", "side", "cube.*")
    )
    distance = distance_km(col("lat"), col("lon"), col("near.lat"), col("near.lon"))
    pairs_df = (
        _join_candidates(queries_df, targets_df, [*group_cols, "side", *AXES], count)
        .withColumn("distance_km", distance)
        .withColumn("metres", _whole_metres(col("distance_km")))
        .filter(col("metres") <= col("reach"))
    )
    ranked_df = top_per_key(pairs_df, site_keys, ["metres", "near"], count, "rank")
    sorted_neighbours = sort_array(collect_list(struct("rank", "near", "distance_km")))
    return ranked_df.groupBy(*site_keys).agg(sorted_neighbours.alias("nearest"))


def _join_candidates(
    queries_df: DataFrame, targets_df: DataFrame, cube_keys: list[str], count: int
) -> DataFrame:
    """Join each query to the places in its cube, or only to the nearest if the cube is dense."""
    dense_cubes_df = checkpoint(
        queries_df.selectExpr(*cube_keys, "true AS is_site")
        .union(targets_df.selectExpr(*cube_keys, "false"))
        .groupBy(*cube_keys)
        .agg(
            count_if("is_site").alias("sites"),
            count_if(~col("is_site")).alias("places"),
        )
        .filter(col("sites") * col("places") > CROWDED_PAIRS)
    )
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, risking a broadcast.
    if dense_cubes_df.isEmpty():
        return queries_df.join(targets_df.hint("merge"), cube_keys)
    sparse_pairs_df = join_lookup(queries_df, dense_cubes_df, cube_keys, "anti").join(
        targets_df.hint("merge"), cube_keys
    )
    dense_dfs = (
        join_lookup(df, dense_cubes_df, cube_keys) for df in (queries_df, targets_df)
    )
    return sparse_pairs_df.unionByName(
        crowds.find_nearest_candidates(*dense_dfs, cube_keys, count)
    )


def _searches(
    sites_df: DataFrame, count: int, radius_m: int, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per site and cube to search, with the search radius in metres as ``reach``."""
    # The margin includes every place that ties after rounding distances to whole metres.
    search_radius = least(_whole_metres(col("enough_km")), lit(radius_m)) + 0.501
    cube_side = coalesce(
        *(when(col("reach") <= width, width) for width in _cube_sides(radius_m))
    )
    cubes = explode_nearby_cells(col("here"), col("reach"), col("side"))
    return (
        _with_distance_bound(sites_df, count, group_cols)
        .withColumns({"reach": search_radius, "here": _row_position()})
        .withColumn("side", cube_side)
        .select(*sites_df.columns, "side", "reach", *cubes)
    )


def _with_distance_bound(
    sites_df: DataFrame, count: int, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``enough_km``, a radius containing at least ``count`` sites, or null if unknown.

    Any subset of sites gives a valid upper bound, so the range partition boundaries along the
    Z-order curve do not affect correctness.
    """
    lat, lon = col("lat"), col("lon")
    partitioned_df = (
        sites_df.withColumn("curve", z_order(lat, lon))
        .repartitionByRange(*group_cols, "curve")
        .withColumn("range", spark_partition_id())
    )
    adjacent_window = (
        Window.partitionBy("range", *group_cols)
        .orderBy("curve")
        .rowsBetween(-count, count)
    )

    def distance_to(other: Column) -> Column:
        return distance_km(lat, lon, other["lat"], other["lon"])

    distances = transform(
        collect_list(struct(lat, lon)).over(adjacent_window), distance_to
    )
    return partitioned_df.withColumn("enough_km", get(sort_array(distances), count - 1))


def _cube_sides(radius_m: int) -> list[int]:
    """Return each grid level's cube width in metres, up to the first that exceeds the radius."""
    sides = [1]
    while sides[-1] <= radius_m:
        sides.append(sides[-1] * _GRID_STEP)
    return sides


def _row_position() -> Column:
    return position(col("lat"), col("lon"))


def _whole_metres(km: Column) -> Column:
    return floor(1000 * km + 0.5)
