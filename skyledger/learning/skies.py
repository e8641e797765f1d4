"""Classify sky conditions from hourly measurements, to label readings with no condition text."""

import math
from datetime import date

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit

from skyledger.functions.measures import sky
from skyledger.functions.sql_text import collection_literal
from skyledger.functions.times import start_of_day
from skyledger.learning.fitting import (
    feature_vector,
    fit_and_save,
    load_model_metadata,
    save_model_metadata,
    encode_cyclical_hour,
)
from skyledger.operators.readings import READING_KEY, get_latest_readings

# Cap on the counters (classes x bins) that a tree node keeps for each feature.
_COUNTERS_PER_MEASURE = 2**20
_MEASURES = (
    "temp_c",
    "wind_kph",
    "precip_mm",
    "snow_cm",
    "humidity",
    "cloud",
    "vis_km",
    "uv",
)
# Lower than any valid value, so the tree can split on missing values.
_MISSING_SENTINEL = -1000.0


def prepare(raw: DataFrame) -> DataFrame:
    """Return each reading with its nullable ``sky`` label and the model's input measurements."""
    readings = get_latest_readings(raw, "condition_text", *_MEASURES)
    return readings.withColumn("sky", sky(col("condition_text"))).drop("condition_text")


def train(readings: DataFrame, cutoff_date: date, model_dir: str) -> None:
    """Fit a decision tree on labelled readings before the cutoff and save it with its labels.

    Tree depth and bin count scale with the number of classes.
    """
    labelled = readings.filter(_is_training(cutoff_date))
    class_labels = []
    examples = labelled.withColumn("label", lit(0.0))
    if not labelled.isEmpty():
        indexer = StringIndexer(inputCol="sky", outputCol="label").fit(labelled)
        class_labels = indexer.labelsArray[0]
        examples = indexer.transform(labelled)
    examples = examples.withColumn("features", feature_vector(_build_features()))
    num_classes = max(len(class_labels), 2)
    estimator = DecisionTreeClassifier(
        impurity="entropy",
        maxDepth=min(math.ceil(math.log2(num_classes)) + 4, 30),
        maxBins=max(min(4 * num_classes, _COUNTERS_PER_MEASURE // num_classes), 64),
        minInstancesPerNode=2,
        seed=0,
    )
    fit_and_save(estimator, examples, len(_build_features()), f"{model_dir}/tree")
    save_model_metadata(readings.sparkSession, model_dir, {"skies": class_labels})


def label(readings: DataFrame, cutoff_date: date, model_dir: str) -> DataFrame:
    """Predict the sky condition for every reading outside the training set."""
    class_labels = load_model_metadata(readings.sparkSession, model_dir)["skies"]
    examples = readings.filter(~_is_training(cutoff_date))
    tree = DecisionTreeClassificationModel.load(f"{model_dir}/tree")
    predictions = tree.transform(
        examples.withColumn("features", feature_vector(_build_features()))
    )
    predicted_label = get(
        collection_literal(class_labels, "array<string>"), col("prediction").cast("int")
    )
    return predictions.select(
        *READING_KEY, "sky", predicted_label.alias("predicted_sky")
    )


def _is_training(cutoff_date: date) -> Column:
    return col("sky").isNotNull() & (col("time_recorded") < start_of_day(cutoff_date))


def _build_features() -> list[Column]:
    measure_cols = [coalesce(col(name), lit(_MISSING_SENTINEL)) for name in _MEASURES]
    return [*measure_cols, *encode_cyclical_hour(col("time_recorded"))]
