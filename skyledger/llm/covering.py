"""Hamming-distance similarity join for 64-bit fingerprints, using covering-code anchor points.

Every point is within the covering radius of some anchor (it is ``resident`` there), so any match
is within that radius plus the distance threshold of the same anchor. Each fingerprint is therefore
replicated to all anchors within this search radius, and each anchor compares its residents with
every fingerprint it receives (Afrati et al., "Fuzzy joins using MapReduce", 2012).

A code over all 64 bits would need thousands of replicas per fingerprint, so the code is applied
to each half instead: fingerprints at most four bits apart differ in at most two bits of the lower
half or at most one of the upper. The anchors are the 2**26 codewords of the perfect Hamming code
of length 31, with covering radius 1. At a four-bit threshold, the average replication factor is
172, there are no false negatives, and about one in 400,000 unrelated pairs is compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from skyledger.functions.sql_text import collection_literal
from skyledger.llm.ragged import lengths_to_bounds, iter_row_slices, concat_ranges
from skyledger.llm.tasks import ship_package
from skyledger.operators.components import find_component_roots
from skyledger.operators.joins import join_lookup
from skyledger.warehouse import checkpoint

_CHECK_BITS = 5
CODE_LENGTH = 2**_CHECK_BITS - 1
COVERING_RADIUS = 1
_PAIRS_PER_BATCH = 2**20
_FINGERPRINTS_PER_TASK = 2**17
# Fingerprints sampled per full tile of residents when estimating an anchor's load.
_SAMPLES_PER_TILE = 16


@dataclass(frozen=True)
class TileSize:
    """Approximate size limits for a comparison group. Larger anchors are split into a tile grid."""

    residents: int = 2**11
    visitors: int = 2**17


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: TileSize
) -> DataFrame:
    """Return edges (``source``, ``target``) spanning each cluster of ``max_distance``-bit matches.

    ``fingerprints`` has a distinct bigint ``fingerprint`` per row and is read several times. Each
    task reduces its pairs to a spanning forest, so a dense cluster gives about one edge per member.
    """
    spark = fingerprints.sparkSession
    ship_package(spark)
    # Spark sizes tasks by their input, which here is a tiny fraction of the replicated output.
    min_partitions = math.ceil(fingerprints.count() / _FINGERPRINTS_PER_TASK)
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    replicas = replicate_to_anchors(
        fingerprints.repartition(num_partitions, "fingerprint"), max_distance
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _reduce_to_spanning_forests(_find_close_pairs(batches, max_distance))

    return (
        _assign_tiles(replicas, _plan_skew_grids(fingerprints, max_distance, tile_size))
        .repartition("group")
        .sortWithinPartitions("group", desc("resident"))
        .mapInArrow(find_partition_edges, "source bigint, target bigint")
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` in range; one per half is ``resident``."""
    lower_threshold = max_distance // 2
    halves = []
    for half, threshold in enumerate(
        (lower_threshold, max_distance - 1 - lower_threshold)
    ):
        if threshold < 0:
            continue
        word = shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(
            2**CODE_LENGTH - 1
        )
        syndrome_table = collection_literal(
            _errors_by_syndrome(COVERING_RADIUS + threshold), "array<array<bigint>>"
        )
        error_patterns = fingerprints.withColumn(
            "error", explode(syndrome_table[_syndrome(word)])
        )
        anchor = word.bitwiseXOR(col("error")) + (half << CODE_LENGTH)
        is_resident = (bit_count("error") <= COVERING_RADIUS).alias("resident")
        halves.append(
            error_patterns.select("fingerprint", anchor.alias("anchor"), is_resident)
        )
    return reduce(DataFrame.union, halves)


def _syndrome(word: Column) -> Column:
    """Compute the syndrome: the XOR of the 1-based positions of set bits, zero for an anchor."""
    syndrome = lit(0)
    for check_bit in range(_CHECK_BITS):
        mask = sum(1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> check_bit & 1)
        syndrome += shiftleft(bit_count(word.bitwiseAND(mask)) % 2, check_bit)
    return syndrome


def _errors_by_syndrome(max_weight: int) -> list[list[int]]:
    """Return all error patterns of at most ``max_weight`` bits, indexed by syndrome."""
    errors: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(max_weight + 1):
        for bits in combinations(range(CODE_LENGTH), weight):
            errors[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return errors


def _plan_skew_grids(
    fingerprints: DataFrame, max_distance: int, tile_size: TileSize
) -> DataFrame:
    """Estimate grid ``rows`` and ``columns`` per skewed anchor. Only load balance is affected."""
    stride = max(1, tile_size.residents // _SAMPLES_PER_TILE)
    sample = fingerprints.filter(pmod(F.hash("fingerprint"), lit(stride)) == 0)
    num_rows = greatest(
        ceil(count_if("resident") * stride / tile_size.residents), lit(1)
    )
    num_cols = ceil(count("*") * stride / tile_size.visitors)
    by_anchor = replicate_to_anchors(sample, max_distance).groupBy("anchor")
    grids = by_anchor.agg(num_rows.alias("rows"), num_cols.alias("columns"))
    return checkpoint(grids.filter(col("rows") * col("columns") > 1))


def _assign_tiles(replicas: DataFrame, grids: DataFrame) -> DataFrame:
    """Assign each replica a ``group``: its anchor, or grid tiles if the anchor is skewed.

    Within a grid, every fingerprint is replicated down one column as a non-resident, and residents
    are also replicated across one row, so each fingerprint is still compared with each resident.
    """
    num_rows = col("rows")
    num_cols = col("columns")
    row = pmod(xxhash64("fingerprint"), num_rows)
    column = pmod(xxhash64("fingerprint", "anchor"), num_cols)

    def assign_to_tile(tile_index: Column, is_resident: Column) -> Column:
        group = col("anchor") + shiftleft(tile_index.cast("bigint"), 32)
        return struct(group.alias("group"), is_resident.alias("resident"))

    last_index = when(col("resident"), num_rows + num_cols).otherwise(num_rows) - 1
    copy_index = col("copy")
    assignment = (
        when(copy_index.isNull(), assign_to_tile(lit(0), col("resident")))
        .when(
            copy_index < num_rows,
            assign_to_tile(copy_index * num_cols + column, lit(False)),
        )
        .otherwise(assign_to_tile(row * num_cols + copy_index - num_rows, lit(True)))
    )
    tile_counts = grids.withColumn("count", num_rows * num_cols)
    return (
        join_lookup(replicas, grids, ["anchor"], "left", key_counts=tile_counts)
        .withColumn("copy", explode_outer(sequence(lit(0), last_index)))
        .select(
            assignment["group"].alias("group"),
            assignment["resident"].alias("resident"),
            "fingerprint",
        )
    )


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each row with the preceding residents in its group. Only residents are buffered."""
    buffered_groups = buffered_residents = np.empty(0, np.int64)
    for batch in batches:
        groups, is_resident, fingerprints = (
            c.to_numpy(zero_copy_only=False) for c in batch.columns
        )
        resident_groups = np.concatenate([buffered_groups, groups[is_resident]])
        residents = np.concatenate([buffered_residents, fingerprints[is_resident]])
        starts = np.searchsorted(resident_groups, groups)
        counts = len(buffered_residents) + np.cumsum(is_resident) - is_resident - starts
        for row_slice in iter_row_slices(lengths_to_bounds(counts), _PAIRS_PER_BATCH):
            left = residents[concat_ranges(starts[row_slice], counts[row_slice])]
            right = np.repeat(fingerprints[row_slice], counts[row_slice])
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            is_close = (distances > 0) & (distances <= max_distance)
            yield np.stack([left[is_close], right[is_close]])
        if len(groups):
            buffered_groups = resident_groups[starts[-1] :]
            buffered_residents = residents[starts[-1] :]


def _reduce_to_spanning_forests(
    pair_batches: Iterator[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Reduce pairs, in bounded batches, to edges from each connected component's minimum node."""
    buffer = [np.empty((2, 0), np.int64)]
    num_pairs = 0
    for batch in pair_batches:
        buffer.append(batch)
        num_pairs += batch.shape[1]
        if num_pairs >= _PAIRS_PER_BATCH:
            yield _build_spanning_forest(np.hstack(buffer))
            buffer, num_pairs = buffer[:1], 0
    yield _build_spanning_forest(np.hstack(buffer))


def _build_spanning_forest(pairs: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(pairs.ravel(), return_inverse=True)
    roots = nodes[find_component_roots(*np.split(node_indices, 2), len(nodes))]
    return pa.record_batch(
        {"source": roots[roots != nodes], "target": nodes[roots != nodes]}
    )
