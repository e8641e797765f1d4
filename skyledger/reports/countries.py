"""Country-level reports. Rows are pre-aggregated before any join or window function."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    struct,
    trunc,
    try_divide,
    when,
)

from skyledger.functions.measures import is_plausible, null_if_implausible, sky
from skyledger.functions.sql_text import collection_literal
from skyledger.functions.times import parse_local_timestamp
from skyledger.operators.ranking import top_per_key
from skyledger.operators.readings import has_place, get_latest_readings
from skyledger.operators.sketches import sketch_shard
from skyledger.schemas import PLACE

QUANTILE_MEASURES = ("temp_c", "humidity", "pressure_mb", "wind_kph")
PERCENTILES = (1, 5, 50, 95, 99)
# KLL sketches of this size have a rank error of about 0.1%.
_SKETCH_SIZE = 2048


def monthly_temperatures(raw: DataFrame) -> DataFrame:
    """Roll up star schema fact counts and temperatures to country-month, country and total."""
    temp_c = null_if_implausible("temp_c")
    month_start = trunc(parse_local_timestamp("time").cast("date"), "month").alias(
        "month_start"
    )
    partial_agg_df = _aggregate_per_district(
        raw,
        month_start,
        count("*").alias("facts"),
        count(temp_c).alias("temperatures"),
        F.sum(temp_c).alias("sum_temp_c"),
        F.min(temp_c).alias("min_temp_c"),
        F.max(temp_c).alias("max_temp_c"),
    )
    dated_df = partial_agg_df.dropna(subset="month_start").withColumn(
        "district_country", col("country")
    )
    # Add an all-null row so the rollup emits a grand total even when there are no facts.
    null_row_df = raw.sparkSession.range(0, 1, 1, 1).select()
    district_months_df = dated_df.unionByName(null_row_df, allowMissingColumns=True)
    rollup_df = district_months_df.rollup("country", "month_start").agg(
        when(grouping("country") == 1, "total")
        .when(grouping("month_start") == 1, "country")
        .otherwise("month")
        .alias("grain"),
        coalesce(F.sum("facts"), lit(0)).alias("facts"),
        count_distinct(*PLACE, col("district_country")).alias("districts"),
        try_divide(F.sum("sum_temp_c"), F.sum("temperatures")).alias("mean_temp_c"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
    )
    report_df = rollup_df.filter((col("facts") > 0) | (col("grain") == "total"))
    return report_df.select(
        "grain", *(name for name in rollup_df.columns if name != "grain")
    )


def daily_heat_ranking(raw: DataFrame, top: int = 3) -> DataFrame:
    """Return the ``top`` hottest districts per country and local day."""
    day = parse_local_timestamp("time").cast("date").alias("dt")
    daily_highs_df = (
        _aggregate_per_district(
            raw, day, F.max(null_if_implausible("temp_c")).alias("max_temp_c")
        )
        .dropna(subset=["dt", "max_temp_c"])
        .groupBy(*PLACE, "country", "dt")
        .agg(F.max("max_temp_c").alias("max_temp_c"))
    )
    hottest_first = [desc("max_temp_c"), *PLACE]
    ranked_df = top_per_key(
        daily_highs_df, ["country", "dt"], hottest_first, top, "heat_rank"
    )
    return ranked_df.selectExpr(
        "country",
        "dt",
        "heat_rank",
        "name AS district",
        "lat",
        "lon",
        "tz_id",
        "max_temp_c",
    )


def weekly_skies(raw: DataFrame) -> DataFrame:
    """Compute the frequency of each sky condition per country and week. Weeks start on Monday."""
    counts_df = (
        get_latest_readings(raw, "country", "condition_text")
        .select(
            "country",
            trunc(col("time_recorded").cast("date"), "week").alias("week_start"),
            sky(col("condition_text")).alias("sky"),
        )
        .filter(col("sky").isNotNull())
        .groupBy("country", "week_start", "sky")
        .agg(count("*").alias("readings"))
    )
    week_window = Window.partitionBy("country", "week_start")
    return counts_df.withColumn(
        "share", col("readings") / F.sum("readings").over(week_window)
    )


def rain_chance_scores(raw: DataFrame) -> DataFrame:
    """Score the API's chance of rain against its precipitation per country and probability band."""
    readings_df = get_latest_readings(
        raw, "country", "precip_mm", "chance_of_rain"
    ).filter(is_plausible("chance_of_rain") & is_plausible("precip_mm"))
    band = least(floor(col("chance_of_rain") / 10) * 10, lit(90))
    probability = col("chance_of_rain") / 100
    is_wet = col("precip_mm") > 0
    return readings_df.groupBy("country", band.alias("chance_band")).agg(
        count("*").alias("readings"),
        count_if(is_wet).alias("wet_readings"),
        avg(probability).alias("mean_chance"),
        avg((probability - is_wet.cast("double")) ** 2).alias("brier_score"),
    )


def measure_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of plausible values per country using mergeable KLL sketches."""
    ranks = [percentile / 100 for percentile in percentiles]

    def build_summary(name: str) -> Column:
        value = null_if_implausible(name).cast("double")
        return struct(
            lit(name).alias("measure_name"),
            count(value).alias("value_count"),
            kll_sketch_agg_double(value, _SKETCH_SIZE).alias("sketch"),
        )

    percentile = collection_literal(list(percentiles), "array<bigint>")[col("index")]
    estimates = kll_sketch_get_quantile_double("sketch", lit(ranks))
    return (
        raw.select("*", sketch_shard())
        .groupBy("country", "shard")
        .agg(array(*map(build_summary, QUANTILE_MEASURES)).alias("summaries"))
        .select("country", inline("summaries"))
        .filter(col("value_count") > 0)
        .groupBy("country", "measure_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .select("*", posexplode(estimates).alias("index", "estimate"))
        .withColumn("percentile", percentile)
        .select("country", "measure_name", "percentile", "value_count", "estimate")
    )


def _aggregate_per_district(
    raw: DataFrame, period: Column, *aggregations: Column
) -> DataFrame:
    """Pre-aggregate by place and period, repeating each row for all of the place's countries.

    As in the star schema, a place counts towards every country it was recorded under. Rows with a
    null period are retained so one scan yields both the aggregates and the countries. The window
    processes one row per place, period and country, regardless of the number of hourly readings.
    """
    partial_agg_df = (
        raw.filter(has_place()).groupBy(*PLACE, "country", period).agg(*aggregations)
    )
    countries = collect_set("country").over(Window.partitionBy(*PLACE))
    return partial_agg_df.withColumn("country", countries).withColumn(
        "country", explode("country")
    )
