"""Forecast next-day temperature as a learned correction to a persistence baseline."""

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, first, lit, pmod

from skyledger.functions.measures import is_plausible
from skyledger.functions.times import DAY, HOUR, start_of_day
from skyledger.learning.fitting import (
    clip,
    feature_vector,
    fit_and_save,
    build_linear_regression,
)
from skyledger.operators.lookback import Lookback
from skyledger.operators.readings import READING_KEY, get_latest_readings
from skyledger.schemas import PLACE

_LOOKBACK_DAYS = 7
_MAX_CHANGE_C = 10
_LAG_FEATURES = (
    "hour_earlier",
    "two_days_before",
    "last_day_mean",
    "same_hour_mean",
    "week_mean",
)


def train(raw: DataFrame, cutoff_date: date, model_dir: str) -> None:
    """Fit and save one linear model for all locations, using readings before the cutoff."""
    examples = _with_features(
        _get_valid_temperatures(raw).filter(
            col("time_recorded") < start_of_day(cutoff_date)
        )
    )
    temp_change = clip(
        col("temp_c") - col("day_before_c"), -_MAX_CHANGE_C, _MAX_CHANGE_C
    )
    fit_and_save(
        build_linear_regression(),
        examples.withColumn("label", temp_change),
        len(_LAG_FEATURES),
        model_dir,
    )


def predict(raw: DataFrame, start_date: date, model_dir: str) -> DataFrame:
    """Predict each temperature from ``start_date`` on, using readings at least 24 hours older."""
    lookback_start = start_of_day(start_date - timedelta(days=_LOOKBACK_DAYS + 1))
    examples = _with_features(
        _get_valid_temperatures(raw).filter(col("time_recorded") >= lookback_start)
    )
    predictions = LinearRegressionModel.load(model_dir).transform(
        examples.filter(col("time_recorded") >= start_of_day(start_date))
    )
    predicted_c = col("day_before_c") + col("prediction")
    return predictions.select(
        *READING_KEY, "temp_c", "day_before_c", predicted_c.alias("predicted_c")
    )


def _get_valid_temperatures(raw: DataFrame) -> DataFrame:
    return get_latest_readings(raw, "temp_c").filter(is_plausible("temp_c"))


def _with_features(temperatures: DataFrame) -> DataFrame:
    """Add lag features relative to the reading 24 hours earlier, dropping rows without one."""
    lookback = Lookback(PLACE, (_LOOKBACK_DAYS + 1) * DAY)
    same_hour_window = lookback.window_by(pmod("seconds", lit(DAY)))
    past_days_window = same_hour_window.rangeBetween(-_LOOKBACK_DAYS * DAY, -DAY)
    day_mean = avg("temp_c").over(lookback.window.rangeBetween(1 - DAY, 0))

    def lag_by_days(name: str, days: int) -> Column:
        return first(name).over(same_hour_window.rangeBetween(-days * DAY, -days * DAY))

    history = (
        lookback.spread(temperatures, col("time_recorded"))
        .withColumns(
            {
                "day_mean": day_mean,
                "hour_earlier": lookback.earlier("temp_c", DAY + HOUR),
            }
        )
        .withColumns(
            {
                "day_before_c": lag_by_days("temp_c", 1),
                "two_days_before": lag_by_days("temp_c", 2),
                "last_day_mean": lag_by_days("day_mean", 1),
                "same_hour_mean": avg("temp_c").over(past_days_window),
                "week_mean": avg("day_mean").over(past_days_window),
            }
        )
    )
    differences = [
        clip(col(name) - col("day_before_c"), -_MAX_CHANGE_C, _MAX_CHANGE_C)
        for name in _LAG_FEATURES
    ]
    with_baseline = lookback.gather(history).filter(col("day_before_c").isNotNull())
    return with_baseline.withColumn("features", feature_vector(differences))
