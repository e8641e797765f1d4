"""Estimate PM2.5 from gases and weather, to impute missing values and cross-check reported ones."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expm1, log1p

from skyledger.functions.measures import null_if_implausible
from skyledger.learning.fitting import (
    clip,
    feature_vector,
    fit_and_save,
    build_linear_regression,
)
from skyledger.operators.readings import snapshots

GASES = ("co", "no2", "o3", "so2")

_FEATURE_COLUMNS = (*GASES, "wind_kph", "precip_mm", "humidity")
# Log-scale prediction cap: far above any real concentration, but low enough to avoid overflow.
_MAX_LOG_PM2_5 = 12


def prepare(polls_df: DataFrame) -> DataFrame:
    """Select each snapshot's gas, weather and PM2.5 measurements, nulling out-of-range values."""
    measures = (*_FEATURE_COLUMNS, "pm2_5")
    return snapshots(polls_df, *measures).select(
        "id",
        "last_updated_epoch",
        *(null_if_implausible(name).alias(name) for name in measures)
    )


def train(air_quality_df: DataFrame, cutoff_epoch: int, model_dir: str) -> None:
    """Fit on the snapshots before ``cutoff_epoch`` that report PM2.5, and save the model.

    Pollutants are related multiplicatively, so the model is linear in log space.
    """
    training_df = _with_features(air_quality_df).filter(_is_training(cutoff_epoch))
    labelled_df = training_df.withColumn("label", log1p("pm2_5"))
    fit_and_save(
        build_linear_regression(), labelled_df, len(_build_features()), model_dir
    )


def estimate(air_quality_df: DataFrame, cutoff_epoch: int, model_dir: str) -> DataFrame:
    """Estimate PM2.5 for snapshots outside the training set that have at least one gas reading."""
    has_gas = coalesce(*GASES).isNotNull()
    scoring_df = _with_features(air_quality_df).filter(
        has_gas & ~_is_training(cutoff_epoch)
    )
    estimated_pm2_5 = expm1(clip(col("prediction"), 0, _MAX_LOG_PM2_5))
    predictions = LinearRegressionModel.load(model_dir).transform(scoring_df)
    return predictions.select("id", "pm2_5", estimated_pm2_5.alias("estimated_pm2_5"))


def _is_training(cutoff_epoch: int) -> Column:
    return col("pm2_5").isNotNull() & (col("last_updated_epoch") < cutoff_epoch)


def _build_features() -> list[Column]:
    """Build a log-transformed feature and a missing-value indicator for each input.

    The indicator's coefficient compensates for the input when it is missing.
    """
    return [
        value
        for name in _FEATURE_COLUMNS
        for value in (log1p(name), col(name).isNull())
    ]


def _with_features(air_quality_df: DataFrame) -> DataFrame:
    return air_quality_df.withColumn("features", feature_vector(_build_features()))
