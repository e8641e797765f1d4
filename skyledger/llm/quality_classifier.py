"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., "Ad click prediction: a view from the trenches",
2013) is an online algorithm whose L1 penalty leaves most weights exactly zero. Only non-zero
weights are broadcast, and scoring is a sparse dot product per text, without a shuffle.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm.ngrams import NgramFeatures
from skyledger.llm.tasks import apply_text_udf, iter_text_slices
from skyledger.llm.training import (
    MAX_LOG_ODDS,
    SampleLimit,
    draw_labelled_sample,
    sigmoid,
)


@dataclass(frozen=True)
class FtrlSettings:
    """A weight's learning rate is ``alpha / (beta + sqrt(sum of its squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.001
    epochs: int = 4


class Ftrl:
    """FTRL-Proximal optimiser. Weights are derived from its state in closed form, not stored."""

    def __init__(self, size: int, settings: FtrlSettings):
        self._settings = settings
        self._adjusted_gradients = np.zeros(size)
        self._squared_gradients = np.zeros(size)

    def weights(self, indexes: np.ndarray | slice) -> np.ndarray:
        settings = self._settings
        z = self._adjusted_gradients[indexes]
        inverse_rate = (
            settings.beta + np.sqrt(self._squared_gradients[indexes])
        ) / settings.alpha
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -soft_thresholded / (inverse_rate + settings.l2)

    def update(
        self, indexes: np.ndarray, values: np.ndarray, label: bool, weight: float
    ) -> None:
        """Run one update step on a single example. Its feature indexes must be distinct."""
        current_weights = self.weights(indexes)
        gradient = weight * (sigmoid(current_weights @ values) - label) * values
        old_sum_sq = self._squared_gradients[indexes]
        new_sum_sq = old_sum_sq + gradient**2
        inverse_rate_delta = (
            np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)
        ) / self._settings.alpha
        self._adjusted_gradients[indexes] += (
            gradient - inverse_rate_delta * current_weights
        )
        self._squared_gradients[indexes] = new_sum_sq


@dataclass(frozen=True)
class QualityClassifier:
    """A sparse model that stores only non-zero weights, at most one per feature bucket."""

    features: NgramFeatures
    indexes: np.ndarray
    weights: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.features(texts).dot(self._by_bucket) + self.bias))

    @cached_property
    def _by_bucket(self) -> np.ndarray:
        dense_weights = np.zeros(2**self.features.bits, np.float32)
        dense_weights[self.indexes] = self.weights
        return dense_weights


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limit: SampleLimit = SampleLimit(),
    features: NgramFeatures = NgramFeatures(word_orders=(1, 2)),
    settings: FtrlSettings = FtrlSettings(),
) -> QualityClassifier:
    """Train on a 0/1 ``label_col`` keyed by ``doc_id``, sampling up to ``sample_limit`` per class.

    Null labels are ignored. With no negative examples, the model predicts every text as good.
    """
    sample = draw_labelled_sample(
        docs, labels, col(label_col).cast("int") == 1, sample_limit
    )
    if sample.labels.all():
        return QualityClassifier(
            features, np.empty(0, np.int64), np.empty(0), MAX_LOG_ODDS
        )

    bias_index = 2**features.bits
    examples = [
        (
            np.append(matrix.indexes[row_slice], bias_index),
            np.append(matrix.values[row_slice], 1),
        )
        for matrix in map(features, iter_text_slices(sample.texts))
        for row_slice in map(slice, matrix.bounds[:-1], matrix.bounds[1:])
    ]
    optimiser = Ftrl(bias_index + 1, settings)
    for _ in range(settings.epochs):
        for (indexes, values), label, weight in zip(
            examples, sample.labels, sample.weights
        ):
            optimiser.update(indexes, values, label, weight)
    weights = optimiser.weights(slice(None))
    nonzero = np.flatnonzero(weights[:bias_index])
    return QualityClassifier(
        features, nonzero, weights[nonzero], float(weights[bias_index])
    )


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is of good quality.

    Null or empty text is scored from the bias alone. Rows are scored independently, including
    duplicates. An existing ``score`` column is overwritten; other columns pass through.
    """
    return docs.withColumn("score", apply_text_udf(docs.sparkSession, model, "double"))


def filter_by_quality(
    docs: DataFrame, model: QualityClassifier, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(apply_text_udf(docs.sparkSession, model, "double") >= threshold)
