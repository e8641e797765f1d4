"""Coverage metrics and gap detection for the raw tables, by place and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from skyledger.functions.times import TICK, WEEK, floor_to_multiple
from skyledger.operators.readings import select_valid_hours
from skyledger.operators.runs import find_runs
from skyledger.operators.sketches import sketch_shard
from skyledger.schemas import PLACE, SNAPSHOT_PLACE

# HLL sketches with 2**14 buckets take 8 kB and have a relative error of about 0.8 percent.
_SKETCH_BITS = 14
# Spread gaps across tasks in buckets of this many days, since a mistyped year creates a long gap.
_DAYS_PER_BUCKET = 64


def incomplete_days(raw: DataFrame) -> DataFrame:
    """Return the days to refetch: those missing hours between each place's first and last day."""
    hour_bit = expr("shiftleft(1, hour(time_recorded))")
    stored_days = (
        select_valid_hours(raw)
        .groupBy(*PLACE, col("time_recorded").cast("date").alias("stored_dt"))
        .agg(bit_or(hour_bit).alias("hour_bits"))
    )
    next_stored_date = lead("stored_dt").over(
        Window.partitionBy(*PLACE).orderBy("stored_dt")
    )
    last_offset = coalesce(datediff(next_stored_date, "stored_dt") - 1, lit(0))
    bucket_end = least(col("first") + _DAYS_PER_BUCKET - 1, col("last"))
    num_partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_days = (
        stored_days.withColumn("last", last_offset)
        .filter((col("last") > 0) | (bit_count("hour_bits") < 24))
        .withColumn("first", explode(sequence(lit(0), "last", lit(_DAYS_PER_BUCKET))))
        .repartition(num_partitions, *PLACE, "stored_dt", "first")
        .withColumn("offset", explode(sequence("first", bucket_end)))
        .withColumn(
            "hour_bits", when(col("offset") == 0, col("hour_bits")).otherwise(0)
        )
    )
    hours = sequence(lit(0), lit(23))
    missing_hours = F.filter(hours, lambda hour: getbit("hour_bits", hour) == 0)
    return all_days.select(
        *PLACE,
        date_add("stored_dt", "offset").alias("dt"),
        bit_count("hour_bits").cast("bigint").alias("hours_present"),
        missing_hours.cast("array<bigint>").alias("missing_hours"),
    ).filter(col("hours_present") < 24)


def missed_ticks(stored_polls: DataFrame) -> DataFrame:
    """Return each run of missing half-hour ticks between two snapshots of the same place."""
    tick = floor_to_multiple(col("localtime_epoch"), TICK).alias("tick")
    observed_ticks = stored_polls.select(*SNAPSHOT_PLACE, tick).dropna().distinct()
    contiguous_runs = find_runs(
        observed_ticks,
        SNAPSHOT_PLACE,
        at=col("tick"),
        block=floor_to_multiple(col("tick"), WEEK),
        max_gap=TICK,
    )
    gaps = contiguous_runs.filter(col("next").isNotNull()).select(
        *SNAPSHOT_PLACE,
        (col("last") + TICK).alias("from_epoch"),
        col("next").alias("to_epoch"),
    )
    return gaps.withColumn(
        "missed_ticks", expr(f"to_epoch DIV {TICK} - from_epoch DIV {TICK}")
    )


def build_daily_sketches(raw: DataFrame) -> DataFrame:
    """Build row counts and bounded-size HLL sketches per local date, mergeable over any range."""
    place_hash = xxhash64(*PLACE)
    place_hour_hash = xxhash64(*PLACE, "time_recorded")
    return (
        select_valid_hours(raw)
        .select("*", sketch_shard())
        .groupBy(col("time_recorded").cast("date").alias("dt"), "shard")
        .agg(
            count("*").alias("raw_rows"),
            hll_sketch_agg(place_hash, _SKETCH_BITS).alias("places"),
            hll_sketch_agg(place_hour_hash, _SKETCH_BITS).alias("place_hours"),
        )
        .groupBy("dt")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            *(hll_union_agg(name).alias(name) for name in ("places", "place_hours")),
        )
    )


def estimate_coverage_counts(sketches: DataFrame) -> DataFrame:
    """Count rows and estimate distinct places and place-hours per day, per month and overall."""
    metrics = [
        coalesce(F.sum("raw_rows"), lit(0)).alias("raw_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(n)).alias(n)
            for n in ("places", "place_hours")
        ),
    ]
    grains = expr(
        "stack(2, 'day', dt, 'month', trunc(dt, 'month')) AS (grain, period_start)"
    )
    periods = (
        sketches.select("*", grains).groupBy("grain", "period_start").agg(*metrics)
    )
    total = sketches.agg(*metrics).withColumn("grain", lit("total"))
    return periods.unionByName(total, allowMissingColumns=True)
