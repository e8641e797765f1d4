"""K-means clustering of locations with similar weather."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    transform,
    when,
    zip_with,
)

from skyledger.functions.measures import null_if_implausible
from skyledger.functions.sql_text import collection_literal
from skyledger.learning.fitting import load_model_metadata, save_model_metadata
from skyledger.operators.readings import get_latest_readings
from skyledger.schemas import PLACE

_log = logging.getLogger(__name__)

NUM_CLUSTERS = 6

_MAX_FIT_ATTEMPTS = 4
_MEASURES = ("temp_c", "humidity", "wind_kph", "precip_mm")
_MEAN_COLUMNS = tuple(f"mean_{name}" for name in _MEASURES)


def aggregate_location_climates(raw_df: DataFrame) -> DataFrame:
    """Compute mean temperature, humidity, wind and precipitation for locations with all four."""
    means = (
        avg(null_if_implausible(name)).alias(mean_col)
        for name, mean_col in zip(_MEASURES, _MEAN_COLUMNS)
    )
    return get_latest_readings(raw_df, *_MEASURES).groupBy(*PLACE).agg(*means).dropna()


def train(
    climates: DataFrame, model_dir: str, num_clusters: int = NUM_CLUSTERS
) -> None:
    """Cluster the standardised climate features and save the centroids and scaling parameters."""
    stddevs = (
        when(F.min(c) < F.max(c), stddev_pop(c)).otherwise(0.0) for c in _MEAN_COLUMNS
    )
    summary = climates.agg(
        count("*").alias("places"),
        array(*map(avg, _MEAN_COLUMNS)).alias("centres"),
        array(*stddevs).alias("spreads"),
    ).first()
    metadata = {"centres": summary.centres, "spreads": summary.spreads, "centroids": []}
    if summary.places:
        features_df = climates.select(
            array_to_vector(array(*_standardise_features(metadata))).alias("features")
        )
        total_variance = summary.places * sum(stddev > 0 for stddev in summary.spreads)
        model = _fit_kmeans(features_df, num_clusters, good_cost=total_variance / 2)
        metadata["centroids"] = sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )
    save_model_metadata(climates.sparkSession, model_dir, metadata)


def assign(climates: DataFrame, model_dir: str) -> DataFrame:
    """Add ``climate_group``, each location's nearest saved centroid, numbered from 1 (coldest)."""
    metadata = load_model_metadata(climates.sparkSession, model_dir)
    centroids = collection_literal(metadata["centroids"], "array<array<double>>")

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda x, y: (x - y) ** 2)
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return (
        climates.withColumn("point", array(*_standardise_features(metadata)))
        .withColumn("distances", transform(centroids, squared_distance))
        .withColumn(
            "climate_group", array_position("distances", array_min("distances"))
        )
        .drop("point", "distances")
    )


def _fit_kmeans(
    features_df: DataFrame, num_clusters: int, good_cost: float
) -> KMeansModel:
    """Fit k-means, retrying with a new seed if the cost is too high or a cluster is empty."""
    models = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters, initSteps=num_clusters - 1, maxIter=100, tol=1e-3, seed=seed
        ).fit(features_df)
        cost = model.summary.trainingCost
        if cost == 0 or (cost <= good_cost and all(model.summary.clusterSizes)):
            return model
        models.append(model)
    _log.warning(
        "no start of k-means filled %d groups and halved the variance", num_clusters
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _standardise_features(metadata: dict) -> list[Column]:
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(
            _MEAN_COLUMNS, metadata["centres"], metadata["spreads"]
        )
    ]
