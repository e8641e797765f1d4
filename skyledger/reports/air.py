"""Air quality reports from stored polls. Readings are deduplicated across polls."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from skyledger.functions.measures import null_if_implausible
from skyledger.functions.times import DAY, HOUR, floor_to_multiple
from skyledger.operators.readings import snapshots
from skyledger.operators.runs import find_runs
from skyledger.schemas import POLLUTANTS, SNAPSHOT_PLACE

AIR_INDEXES = ("us_epa_index", "gb_defra_index")
WEATHER_FIELDS = ("temperature_c", "humidity", "wind_kph", "precip_mm")


def summarise_air(stored_polls: DataFrame) -> DataFrame:
    """Compute mean pollutant levels and worst air quality indexes per place and local day."""
    return (
        snapshots(stored_polls, "last_updated", *POLLUTANTS, *AIR_INDEXES)
        .filter(col("last_updated").isNotNull())
        .groupBy(*SNAPSHOT_PLACE, col("last_updated").cast("date").alias("dt"))
        .agg(
            count("*").alias("snapshots"),
            count(null_if_implausible("pm2_5")).alias("pm2_5_values"),
            *(
                avg(null_if_implausible(name)).alias(f"mean_{name}")
                for name in POLLUTANTS
            ),
            *(F.max(name).alias(f"worst_{name}") for name in AIR_INDEXES),
        )
    )


def unhealthy_episodes(
    stored_polls: DataFrame,
    unhealthy_index: int = 3,
    min_duration: int = 3 * HOUR,
    max_silence: int = 2 * HOUR,
) -> DataFrame:
    """Find episodes of unhealthy air lasting at least ``min_duration`` seconds at each place.

    An episode ends when the US EPA index drops below ``unhealthy_index`` or the gap between
    readings exceeds ``max_silence`` seconds.
    """
    rated_df = snapshots(stored_polls, "us_epa_index", "pm2_5").dropna(
        subset="us_epa_index"
    )
    aggregations = {
        "snapshots": (F.sum, lit(1)),
        "worst_us_epa_index": (F.max, col("us_epa_index")),
        "peak_pm2_5": (F.max, null_if_implausible("pm2_5")),
    }
    epoch = col("last_updated_epoch")
    runs_df = find_runs(
        rated_df,
        SNAPSHOT_PLACE,
        at=epoch,
        block=floor_to_multiple(epoch, DAY),
        state=col("us_epa_index") >= unhealthy_index,
        max_gap=max_silence,
        totals=aggregations,
    )
    episodes_df = runs_df.filter(
        col("state") & (col("last") - col("first") >= min_duration)
    )
    return episodes_df.selectExpr(
        *SNAPSHOT_PLACE, "first AS from_epoch", "last AS to_epoch", *aggregations
    )


def weather_correlations(stored_polls: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pollutant with each weather field, per country."""
    measures = (*POLLUTANTS, *WEATHER_FIELDS)
    values_df = snapshots(stored_polls, "country", *measures).select(
        "country",
        *(null_if_implausible(name).cast("double").alias(name) for name in measures),
    )
    combinations = list(itertools.product(POLLUTANTS, WEATHER_FIELDS))
    stack_args = ", ".join(
        f"'{x}', '{y}', nvl2({y}, {x}, NULL), nvl2({x}, {y}, NULL)"
        for x, y in combinations
    )
    pairs_df = values_df.selectExpr(
        "country",
        f"stack({len(combinations)}, {stack_args}) AS (pollutant, weather_field, x, y)",
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # Spark's corr fails the job with a divide-by-zero error when either column is constant.
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return pairs_df.groupBy("country", "pollutant", "weather_field").agg(
        count("x").alias("pairs"), when(both_vary, pearson).alias("correlation")
    )
