"""Queries that train and save each model, then run inference from the saved model."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning import (
    climates,
    fine_dust,
    rain,
    sensor_faults,
    skies,
    temperature,
)
from skyledger.queries.dates import HELD_OUT_FROM, HELD_OUT_FROM_EPOCH
from skyledger.sources.dataset import read_table
from skyledger.warehouse import checkpoint, scratch_folder


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each held-out temperature one day ahead.

    ``day_before_c`` is the naive baseline that the model should outperform.
    """
    raw = read_table(spark, data_dir, "weather_daily")
    model_path = scratch_folder(spark)
    # End training a day early to avoid leaking future readings into the first prediction.
    temperature.train(raw, HELD_OUT_FROM - timedelta(days=1), model_path)
    return temperature.predict(raw, HELD_OUT_FROM, model_path)


def rain_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of precipitation for each held-out hour.

    ``wet`` is the ground truth label for evaluating the predictions.
    """
    raw = read_table(spark, data_dir, "weather_daily")
    model_path = scratch_folder(spark)
    rain.train(raw, HELD_OUT_FROM, model_path)
    return rain.predict(raw, HELD_OUT_FROM, model_path)


def pm25_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 for held-out snapshots and snapshots where it is missing.

    The model uses only gas and weather features, so it also independently checks reported values.
    """
    features = checkpoint(
        fine_dust.prepare(read_table(spark, data_dir, "weather_data"))
    )
    model_path = scratch_folder(spark)
    fine_dust.train(features, HELD_OUT_FROM_EPOCH, model_path)
    return fine_dust.estimate(features, HELD_OUT_FROM_EPOCH, model_path)


def condition_text_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sky condition for held-out hours and hours where it is missing.

    Rows with a known ``sky`` label can be used to measure accuracy.
    """
    features = checkpoint(skies.prepare(read_table(spark, data_dir, "weather_daily")))
    model_path = scratch_folder(spark)
    skies.train(features, HELD_OUT_FROM, model_path)
    return skies.label(features, HELD_OUT_FROM, model_path)


def climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each place to one of six climate clusters.

    Clusters are numbered from coldest to warmest.
    """
    features = checkpoint(
        climates.aggregate_location_climates(
            read_table(spark, data_dir, "weather_daily")
        )
    )
    model_path = scratch_folder(spark)
    climates.train(features, model_path)
    return climates.assign(features, model_path)


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each place and day in both feeds for stuck, spiking and drifting readings.

    Rows with a score of 3 or more identify the suspect measure and fault type.
    """
    raw, snapshots = (
        read_table(spark, data_dir, n) for n in ("weather_daily", "weather_data")
    )
    fault_metrics = checkpoint(
        sensor_faults.compute_daily_fault_metrics(raw, snapshots)
    )
    model_path = scratch_folder(spark)
    sensor_faults.train(fault_metrics, model_path)
    return sensor_faults.score(fault_metrics, model_path)
