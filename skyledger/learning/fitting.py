"""Feature engineering, training and persistence helpers shared by the models."""

import json
import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, cos, hour, lit, sin, when

from skyledger.warehouse import cached
from skyledger.warehouse.folders import FileSystem

_METADATA_FILE = "figures.json"


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range so outliers cannot dominate the fit. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def encode_cyclical_hour(timestamp: Column) -> list[Column]:
    """Encode the hour as sine and cosine features to avoid a discontinuity at midnight."""
    angle = hour(timestamp) * (2 * math.pi / 24)
    return [sin(angle), cos(angle)]


def feature_vector(values: Sequence[Column]) -> Column:
    """Assemble a feature vector, filling nulls with zero so rows with missing inputs are kept."""
    return array_to_vector(
        array(*(coalesce(v.cast("double"), lit(0.0)) for v in values))
    )


def build_linear_regression() -> LinearRegression:
    """Build a single-pass linear regression, lightly regularised to handle collinear features."""
    return LinearRegression(solver="normal", regParam=1e-4)


def fit_and_save(
    estimator: Estimator, examples: DataFrame, num_features: int, model_dir: str
) -> None:
    """Fit on the ``label`` and ``features`` columns and save the model to a new directory.

    If there are no examples, fit on a zero vector of length ``num_features`` so the model predicts
    zero.
    """
    label = (
        col("label")
        .cast("double")
        .alias("label", metadata=examples.schema["label"].metadata)
    )
    with cached(examples.select(label, "features")) as training_df:
        if training_df.isEmpty():
            zero_cols = {
                "label": lit(0.0),
                "features": feature_vector([lit(0)] * num_features),
            }
            training_df = training_df.sparkSession.range(0, 1, 1, 1).withColumns(
                zero_cols
            )
        estimator.fit(training_df).save(model_dir)


def save_model_metadata(spark: SparkSession, model_dir: str, metadata: dict) -> None:
    """Save a model's small set of learned parameters or labels as JSON."""
    FileSystem(spark, model_dir).write_text(
        f"{model_dir}/{_METADATA_FILE}", json.dumps(metadata)
    )


def load_model_metadata(spark: SparkSession, model_dir: str) -> dict:
    """Load the metadata written by :func:`save_model_metadata`."""
    return json.loads(
        FileSystem(spark, model_dir).read_text(f"{model_dir}/{_METADATA_FILE}")
    )
