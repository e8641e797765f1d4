"""Compare block-partitioned and salted operators with naive reference implementations."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from skyledger.functions.times import floor_to_multiple
from skyledger.operators.joins import join_lookup, exclude_existing_keys
from skyledger.operators.lookback import Lookback, join_as_of
from skyledger.operators.numbering import number_per_key, number_rows
from skyledger.operators.readings import get_latest_readings
from skyledger.operators.runs import find_runs
from skyledger.schemas import RAW_HOURS
from tests.builders import make_df, make_raw_row, values

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
START = datetime(2024, 3, 10)


def largest_task_share(df) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_number_rows_follows_sort_order_and_spreads_duplicates_across_partitions(
    spark, setting
):
    value_expr = (
        "CASE WHEN id % 2 = 0 THEN 500 WHEN id % 7 > 0 THEN id * 37 % 1000 END AS value"
    )
    df = spark.range(0, 4000, 1, 8).selectExpr(value_expr)
    with setting(COALESCE_PARTITIONS_KEY, "false"):
        numbered_df = number_rows(df, ["value"], after=10)
    sorted_values = sorted(values(df), key=lambda value: (value is None, value))
    assert values(numbered_df) == list(enumerate(sorted_values, start=11))
    assert largest_task_share(numbered_df) < 0.25


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0).toDF("value"), ["value"]).isEmpty()


def test_number_per_key_continues_across_blocks(spark):
    df = make_df(
        spark, "key string, at bigint", [("a", 35), ("a", -1), ("b", 2), ("a", 31)]
    )
    numbered_df = number_per_key(
        df, ["key"], "at", floor_to_multiple(col("at"), 10), "n"
    )
    assert values(numbered_df) == [
        ("a", -1, 1),
        ("a", 31, 2),
        ("a", 35, 3),
        ("b", 2, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, setting, how):
    df = spark.range(0, 600, 1, 8).selectExpr(
        "nullif(if(id % 2 = 0, 1, id), 3) AS key", "id"
    )
    lookup_df = make_df(
        spark, "key bigint, text string", [(1, "a"), (1, "b"), (5, "c"), (None, "d")]
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", "16b"):
        joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert values(joined_df) == values(df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, setting):
    skewed_df = spark.range(0, 16_000, 1, 16).selectExpr("if(id % 4 > 0, 1, id) AS key")
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"), setting(
        COALESCE_PARTITIONS_KEY, "false"
    ):
        assert (
            largest_task_share(
                join_lookup(skewed_df, spark.range(16_000).toDF("key"), ["key"])
            )
            < 0.4
        )


def test_exclude_existing_keys_is_null_safe(spark):
    df = make_df(spark, "text string", [(None,), ("",), ("a",)])
    assert values(
        exclude_existing_keys(df, df.filter("text IS NULL OR text = 'a'"), ["text"])
    ) == [""]


def reference_runs(points: list[tuple], max_gap: int) -> list[tuple]:
    runs = []
    for key, series in itertools.groupby(points, key=lambda point: point[0]):
        current = None
        for _, position, state in series:
            if current:
                current["next"] = position
                state = current["state"] if state is None else state
            if (
                not current
                or state != current["state"]
                or position - current["last"] > max_gap
            ):
                current = dict(
                    key=key, first=position, last=position, next=None, state=state, n=0
                )
                runs.append(current)
            current |= {"last": position, "next": None, "n": current["n"] + 1}
    return [tuple(run.values()) for run in runs]


@pytest.mark.parametrize("block", [1, 7, 40])
def test_find_runs_is_independent_of_block_size(spark, block):
    rng = random.Random(block)
    points = [
        (key, position, rng.choice([1, 1, 1, 2, None, None]))
        for key in "abc"
        for position in sorted(rng.sample(range(-100, 300), 250))
    ]
    runs_df = find_runs(
        make_df(spark, "key string, at bigint, level int", points),
        ["key"],
        at=col("at"),
        block=floor_to_multiple(col("at"), block),
        state=col("level"),
        max_gap=3,
        totals={"n": (F.sum, lit(1))},
    )
    assert values(
        runs_df, "key", "first", "last", "next", "state", "n"
    ) == reference_runs(points, 3)


def test_lookback_windows_span_block_boundaries(spark):
    offsets = sorted(random.Random(2).sample(range(2000), 700))
    rows = [("a", START + timedelta(seconds=offset), offset) for offset in offsets]
    lookback = Lookback(["key"], 10)
    expanded_df = lookback.spread(
        make_df(spark, "key string, at timestamp_ntz, n int", rows), col("at")
    )
    summed_df = expanded_df.withColumn(
        "total", F.sum("n").over(lookback.window.rangeBetween(-10, 0))
    )
    expected = [
        (n, sum(other for other in offsets if n - 10 <= other <= n)) for n in offsets
    ]
    assert values(lookback.gather(summed_df), "n", "total") == expected


def test_as_of_join_matches_latest_row_within_tolerance(spark):
    rng = random.Random(3)
    timestamps = [START + timedelta(seconds=second) for second in range(900)]
    right_rows = [(key, ts) for key in "ab" for ts in rng.sample(timestamps, 90)]
    left_rows = [
        (n, rng.choice("abc"), START + timedelta(seconds=n / 2)) for n in range(1800)
    ]
    left_rows.append((1800, "a", None))

    def find_match(key, left_ts):
        lags = [
            left_ts - right_ts
            for right_key, right_ts in right_rows
            if left_ts and right_key == key
        ]
        valid_lags = [
            lag for lag in lags if timedelta(0) <= lag <= timedelta(seconds=8)
        ]
        return left_ts - min(valid_lags) if valid_lags else None

    left_df = make_df(spark, "n int, key string, at timestamp_ntz", left_rows)
    right_df = make_df(spark, "key string, time timestamp_ntz", right_rows)
    joined_df = join_as_of(left_df, right_df, ["key"], "at", "time", 8)
    assert values(joined_df, "n", "time") == [
        (n, find_match(key, ts)) for n, key, ts in left_rows
    ]


def test_latest_readings_keep_whole_row_and_break_ties_by_column_order(spark):
    raw_rows = [
        make_raw_row("2024-04-11 09:00", localtime_epoch=1, temp_c=30.0, humidity=1),
        make_raw_row("2024-04-11 9:00", localtime_epoch=2, temp_c=None, humidity=2),
        make_raw_row("2024-04-11 09:00", localtime_epoch=None, temp_c=40.0),
        make_raw_row("2024-04-11 10:00", region="Uplands", temp_c=1.0),
        make_raw_row("2024-04-11 10:00", temp_c=2.0, humidity=3),
        make_raw_row("2024-04-11 11:00", lat=None),
        make_raw_row("pending"),
    ]
    latest_df = get_latest_readings(
        make_df(spark, RAW_HOURS, raw_rows), "temp_c", "humidity"
    )
    assert values(latest_df, "temp_c", "humidity") == [(None, 2), (1.0, None)]
