"""Daily anomaly scores for stuck, spiking or drifting sensor readings.

Three fault metrics are computed for each feed, location, day and measure:

- stuck: the fraction of readings equal to both of the previous two readings;
- spike: the largest deviation of a single reading from both adjacent readings;
- drift: the mean offset of the day's readings from the same hours of the previous two weeks.

Baselines differ by feed and measure, so they are learned: a metric scores 0 at its median over
all days and 1 at its 95th percentile. Each day is scored on its available readings; a metric
that cannot be computed from them is null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    greatest,
    hour,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
    xxhash64,
)

from skyledger.functions.measures import null_if_implausible
from skyledger.functions.sql_text import collection_literal
from skyledger.functions.times import DAY, HOUR, from_seconds
from skyledger.learning.fitting import load_model_metadata, save_model_metadata
from skyledger.operators.lookback import Lookback
from skyledger.operators.readings import get_latest_readings, snapshots
from skyledger.operators.sizing import repartition_by_row_count
from skyledger.schemas import PLACE, SNAPSHOT_PLACE

MEASURES = ("temp_c", "pressure_mb", "humidity")
ANOMALY_THRESHOLD = 3

# Minimum change in each metric per score point, for feeds with almost no daily variance.
_MIN_SPREAD = {"stuck": 0.05, "spike": 1.0, "drift": 1.0}
_SERIES_KEYS = ("feed", *PLACE)
_BASELINE_DAYS = 14


def compute_daily_fault_metrics(raw: DataFrame, stored_polls: DataFrame) -> DataFrame:
    """Compute the three fault metrics for each feed, location, local day and measure.

    Measures stay in wide format until after the daily aggregation. A single shuffle into blocks
    of days is reused for the hourly aggregation, the baselines and the daily aggregation.
    """
    flagged = _flag_readings(_union_feeds(raw, stored_polls))
    # Partition by a hash: partitioning by the raw coordinates makes Spark reshuffle at each step.
    hashed = flagged.withColumn("_series", xxhash64(*_SERIES_KEYS))
    lookback = Lookback(("_series", *_SERIES_KEYS), _BASELINE_DAYS * DAY)
    day_keys = (*lookback.keys, "_block", "dt")
    blocks = lookback.spread(hashed, col("dt").cast("timestamp_ntz"))
    hourly = (
        repartition_by_row_count(
            blocks, ("_series", "_block"), raw.count() + stored_polls.count()
        )
        .groupBy(*day_keys, "seconds", "hour")
        .agg(*_fault_aggregations(), *(avg(name).alias(name) for name in MEASURES))
    )
    baseline_window = lookback.window_by(col("hour")).rangeBetween(
        -lookback.reach, -DAY
    )
    offsets = {name: col(name) - avg(name).over(baseline_window) for name in MEASURES}
    # Scale by sample size: the mean of a few hours is noisier than that of a full day.
    drift_cols = (
        (F.abs(avg(name)) * sqrt(count(name) / 24)).alias(f"{name}_drift")
        for name in MEASURES
    )
    daily = (
        hourly.withColumns(offsets)
        .filter(lookback.is_own)
        .groupBy(*day_keys)
        .agg(*_fault_aggregations(), *drift_cols)
    )

    def build_metrics_struct(name: str) -> Column:
        metric_cols = (col(f"{name}_{metric}").alias(metric) for metric in _MIN_SPREAD)
        return struct(lit(name).alias("measure"), "readings", *metric_cols)

    return daily.select(
        *_SERIES_KEYS, "dt", inline(array(*map(build_metrics_struct, MEASURES)))
    )


def train(metrics: DataFrame, model_dir: str) -> None:
    """Compute and save the median and 95th percentile of each metric, per feed and measure."""
    percentiles = (
        metrics.unpivot(["feed", "measure"], list(_MIN_SPREAD), "symptom", "value")
        .filter(col("value").isNotNull())
        .groupBy(concat_ws("/", "feed", "measure", "symptom"))
        .agg(percentile_approx("value", [0.5, 0.95], 1000))
    )
    save_model_metadata(metrics.sparkSession, model_dir, dict(percentiles.collect()))


def score(metrics: DataFrame, model_dir: str) -> DataFrame:
    """Score each feed, location and day, and report the top measure and metric for anomalies."""
    baselines = collection_literal(
        load_model_metadata(metrics.sparkSession, model_dir),
        "map<string, array<double>>",
    )

    def score_metric(metric: str) -> Column:
        percentiles = baselines[concat_ws("/", "feed", "measure", lit(metric))]
        spread = greatest(percentiles[1] - percentiles[0], lit(_MIN_SPREAD[metric]))
        raw_score = (col(metric) - percentiles[0]) / spread
        return when(raw_score < 0, 0.0).otherwise(raw_score)

    score_structs = (
        struct(col(metric).alias("score"), "measure", lit(metric).alias("symptom"))
        for metric in _MIN_SPREAD
    )
    top_fault = F.max(greatest(*score_structs))
    is_anomaly = top_fault["score"] >= ANOMALY_THRESHOLD
    return (
        metrics.withColumns({metric: score_metric(metric) for metric in _MIN_SPREAD})
        .groupBy(*_SERIES_KEYS, "dt")
        .agg(
            F.max("readings").alias("readings"),
            *(F.max(metric).alias(f"{metric}_score") for metric in _MIN_SPREAD),
            top_fault["score"].alias("fault_score"),
            when(is_anomaly, top_fault["measure"]).alias("suspect_measure"),
            when(is_anomaly, top_fault["symptom"]).alias("suspect_symptom"),
        )
    )


def _union_feeds(raw: DataFrame, stored_polls: DataFrame) -> DataFrame:
    measure_cols = [
        null_if_implausible(name).cast("double").alias(name) for name in MEASURES
    ]
    history = get_latest_readings(raw, *MEASURES).select(
        lit("history").alias("feed"),
        *PLACE,
        col("time_recorded").alias("clock"),
        col("time_recorded").cast("date").alias("dt"),
        *measure_cols,
    )
    renamed = stored_polls.withColumnRenamed("temperature_c", "temp_c")
    current = snapshots(renamed, "last_updated", *MEASURES).select(
        lit("current"),
        *SNAPSHOT_PLACE,
        from_seconds(col("last_updated_epoch")),
        col("last_updated").cast("date"),
        *measure_cols,
    )
    return history.union(current).dropna(subset=["clock", "dt"])


def _flag_readings(readings: DataFrame) -> DataFrame:
    """Return each reading's ``dt`` and ``hour``, with a stuck flag and spike size per measure.

    The last reading in a block is only adjacent to its successor where it is replicated into the
    next block. Replicated rows are therefore kept, but used only for spike detection.
    """
    lookback = Lookback(_SERIES_KEYS, 3 * HOUR)

    def lag(name: str, offset: int) -> Column:
        return F.lag(name, offset).over(lookback.window)

    def lead(name: str) -> Column:
        return F.lead(name).over(lookback.window)

    has_two_previous = lookback.is_own & (
        col("seconds") - lag("seconds", 2) <= lookback.reach
    )
    has_neighbours = lead("seconds") - lag("seconds", 1) <= lookback.reach
    output_cols = [lookback.is_own.cast("int").alias("readings")]
    for name in MEASURES:
        value = col(name)
        prev_diff = value - lag(name, 1)
        next_diff = value - lead(name)
        spike = when(
            prev_diff * next_diff > 0, least(F.abs(prev_diff), F.abs(next_diff))
        ).when(prev_diff * next_diff <= 0, 0.0)
        stuck = (F.abs(lag(name, 1) - lag(name, 2)) + F.abs(prev_diff) == 0).cast("int")
        if name == "humidity":
            # Humidity can legitimately stay at 100% for hours.
            stuck *= (value < 100).cast("int")
        output_cols += [
            when(lookback.is_own, value).alias(name),
            when(has_two_previous, stuck).alias(f"{name}_stuck"),
            when(has_neighbours, spike).alias(f"{name}_spike"),
        ]
    blocks = lookback.spread(readings, col("clock"))
    return blocks.select(*_SERIES_KEYS, "dt", hour("clock").alias("hour"), *output_cols)


def _fault_aggregations() -> list[Column]:
    """Return the aggregations that roll fault metrics up from readings to hours, then to days."""
    return [
        F.sum("readings").alias("readings"),
        *(avg(f"{name}_stuck").alias(f"{name}_stuck") for name in MEASURES),
        *(F.max(f"{name}_spike").alias(f"{name}_spike") for name in MEASURES),
    ]
