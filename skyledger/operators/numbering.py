"""Consecutive row numbers, globally or per key, without a single-partition sort."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from skyledger.functions.sql_text import collection_literal
from skyledger.warehouse import checkpoint

# monotonically_increasing_id puts the row position in the lower 33 bits and the partition ID above.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str = "id", after: int = 0
) -> DataFrame:
    """Prepend a row number column starting at ``after + 1``, in ascending ``order_by`` order.

    Nulls sort last. Equivalent to ``row_number`` over an unpartitioned window, but without sorting
    everything in one task. Each task sorts and numbers one range partition, offset by the sizes of
    the preceding partitions. The sorted partitions are checkpointed so that sizes and row numbers
    stay consistent across task retries.
    """
    sort_keys = [asc_nulls_last(column) for column in order_by]
    # Using the source partition ID as the last range key spreads large ties across partitions.
    sorted_df = checkpoint(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*sort_keys, "_source")
        .drop("_source")
        .sortWithinPartitions(*sort_keys)
        .withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _POSITION_BITS).cast("int")
    position = col("_slot").bitwiseAND(2**_POSITION_BITS - 1)

    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = list(itertools.accumulate(ordered_sizes, initial=after + 1))
    offset = collection_literal(offsets, "array<bigint>")[partition_id]
    return sorted_df.select((offset + position).alias(output_col), "*").drop("_slot")


def number_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, block: Column, output_col: str
) -> DataFrame:
    """Add a per-key row number starting at 1, in ascending ``order_by`` order.

    ``block`` must be non-decreasing in that order. Rows are numbered within each block, so only a
    key's block sizes are shuffled to a single task.
    """
    blocked_df = checkpoint(df.withColumn("_block", block))
    block_keys = [*keys, "_block"]
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block"))
    block_sizes_df = blocked_df.groupBy(*block_keys).count()
    offsets_df = block_sizes_df.select(
        *block_keys, (running_count - col("count")).alias("_offset")
    )
    row_number = col("_offset") + F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(order_by)
    )
    return (
        blocked_df.join(offsets_df, block_keys)
        .withColumn(output_col, row_number)
        .drop("_block", "_offset")
    )
