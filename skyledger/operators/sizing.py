"""Choose partition counts from row counts for stages where each task sorts its entire input."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

ROWS_PER_TASK = 250_000
# Number of sampled rows that represent one full task.
_SAMPLES_PER_TASK = 250
# Maximum number of tasks that a full task is split into to use idle cores.
_MAX_SPLITS_PER_TASK = 10


class Workload(NamedTuple):
    """Task sizing for a grouping operation. A key is hot if it alone would fill half a task."""

    fits_one_task: bool
    tasks: int
    is_hot: Column


def estimate_workload(rows: DataFrame, keys: Sequence[str]) -> Workload:
    """Estimate task count and hot keys from a sample. This affects partitioning, never results."""
    key_hash = xxhash64(*keys)
    fraction = _SAMPLES_PER_TASK / ROWS_PER_TASK
    # PySpark ignores a keyword seed unless the fraction is also passed by keyword.
    sample_df = rows.select(key_hash.alias("key")).sample(fraction=fraction, seed=0)
    is_total_or_hot = col("key").isNull() | (col("count") >= _SAMPLES_PER_TASK / 2)
    counts = dict(sample_df.rollup("key").count().filter(is_total_or_hot).collect())
    full_tasks = counts.pop(None, 0) / _SAMPLES_PER_TASK
    return Workload(
        full_tasks <= 1, _task_count(rows, full_tasks), key_hash.isin(list(counts))
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for approximately ``count`` rows."""
    if count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.repartition(_task_count(rows, count / ROWS_PER_TASK), *keys)


def _task_count(rows: DataFrame, full_tasks: float) -> int:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(full_tasks, min(cores, full_tasks * _MAX_SPLITS_PER_TASK), 1))
