"""Two-stage sketch aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id

_SHARDS = 512


def sketch_shard() -> Column:
    """Return an additional grouping key that shards the first aggregation stage.

    Each scan task emits one partial sketch per group. With this key, each first-stage task merges
    only a small fraction of them, and the second stage merges a bounded number.
    """
    return (spark_partition_id() % _SHARDS).alias("shard")
