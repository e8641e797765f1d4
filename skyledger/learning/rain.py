"""Predict hourly precipitation probability from the previous two hours of readings."""

from datetime import date, timedelta

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from skyledger.functions.measures import null_if_implausible
from skyledger.functions.times import HOUR, start_of_day
from skyledger.learning.fitting import feature_vector, fit_and_save
from skyledger.operators.lookback import Lookback
from skyledger.operators.readings import READING_KEY, get_latest_readings
from skyledger.schemas import PLACE

_MEASURES = ("pressure_mb", "precip_mm", "humidity", "cloud")


def train(raw_df: DataFrame, cutoff_date: date, model_dir: str) -> None:
    """Fit a decision tree on the readings before ``cutoff_date`` and save it.

    Each leaf predicts the fraction of its hours with precipitation, which minimises the Brier score.
    """
    training_df = _with_features(
        _clean_hourly_readings(raw_df).filter(
            col("time_recorded") < start_of_day(cutoff_date)
        )
    )
    estimator = DecisionTreeRegressor(maxDepth=5, minInstancesPerNode=50, seed=0)
    fit_and_save(
        estimator,
        training_df.withColumn("label", col("wet")),
        len(_build_features()),
        model_dir,
    )


def predict(raw_df: DataFrame, start_date: date, model_dir: str) -> DataFrame:
    """Score readings from ``start_date`` onward, using only earlier readings as features.

    Rows with no reading one hour earlier are skipped.
    """
    readings = _clean_hourly_readings(raw_df).filter(
        col("time_recorded") >= start_of_day(start_date - timedelta(days=1))
    )
    scoring_df = _with_features(readings).filter(
        col("time_recorded") >= start_of_day(start_date)
    )
    predictions = DecisionTreeRegressionModel.load(model_dir).transform(scoring_df)
    return predictions.select(
        *READING_KEY, "wet", col("prediction").alias("probability")
    )


def _clean_hourly_readings(raw_df: DataFrame) -> DataFrame:
    return get_latest_readings(raw_df, *_MEASURES).withColumns(
        {name: null_if_implausible(name) for name in _MEASURES}
    )


def _build_features() -> list[Column]:
    lag_1h = col("last_hour")
    lag_2h = col("hour_before")
    # Use -1 as a sentinel to distinguish missing values from a true zero.
    lag_features = [coalesce(lag_1h[name], lit(-1)) for name in _MEASURES]
    delta_features = [lag_1h[name] - lag_2h[name] for name in _MEASURES]
    return [*lag_features, *delta_features]


def _with_features(readings: DataFrame) -> DataFrame:
    lookback = Lookback(PLACE, 2 * HOUR)
    measures = struct(*_MEASURES)
    lagged_df = lookback.spread(readings, col("time_recorded")).withColumns(
        {
            "last_hour": lookback.earlier(measures, HOUR),
            "hour_before": lookback.earlier(measures, 2 * HOUR),
        }
    )
    return (
        lookback.gather(lagged_df)
        .filter(col("precip_mm").isNotNull() & col("last_hour").isNotNull())
        .withColumns(
            {"wet": col("precip_mm") > 0, "features": feature_vector(_build_features())}
        )
    )
