"""Skew-aware joins of a large DataFrame to a lookup table with few rows per key."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

# A key is hot above this fraction of all rows, which caps the number of hot keys at 1,000.
_HOT_KEY_FRACTION = 0.001


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df``, avoiding skew from hot join keys.

    The lookup table is broadcast if its estimated size is within the session's broadcast threshold.
    Otherwise hot keys are salted across all tasks and their lookup rows are replicated for every
    salt. ``how`` is inner, left, semi or anti. Both sides may be scanned twice, so they should be
    stored, cached or checkpointed. Pass ``key_counts`` (the keys of ``df`` with their ``count``)
    to scan ``df`` only once.
    """
    spark = df.sparkSession
    threshold = _broadcast_threshold(spark)
    if threshold > 0 and _estimate_size_bytes(lookup_df) <= threshold:
        return df.join(broadcast(lookup_df), list(keys), how)

    if key_counts is None:
        key_counts = df.select(*keys, lit(1).alias("count"))
    is_hot = _is_hot_key(key_counts, keys)
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    lookup_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        df.withColumn("_salt", salt)
        .join(
            lookup_df.withColumn("_salt", lookup_salt).hint("merge"),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``existing_df``, using a null-safe anti join."""
    join_conditions = [expr(f"offered.{key} <=> stored.{key}") for key in keys]
    return df.alias("offered").join(
        existing_df.alias("stored"), join_conditions, "left_anti"
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size of the rows as JSON, an overestimate since each row repeats field names."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def _is_hot_key(key_counts: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches the hot keys."""
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    grouped = key_counts.selectExpr(f"{key_hash_sql} AS key", "count").rollup("key")
    counts_df = grouped.agg(F.sum("count").alias("count"))
    top_counts = dict(
        counts_df.orderBy(desc("count"), "key").take(round(1 / _HOT_KEY_FRACTION) + 1)
    )
    threshold = top_counts.pop(None, 0) * _HOT_KEY_FRACTION
    hot_hashes = [
        str(key) for key, count in top_counts.items() if count > max(threshold, 1)
    ]
    return expr(f"{key_hash_sql} IN ({', '.join(hot_hashes) or 'NULL'})")
