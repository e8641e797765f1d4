"""Quality rules: fixed thresholds on text statistics and on a calibrated model probability.

The probability comes from a logistic regression on hashed word and character n-grams. Statistics
and probability are computed together on Arrow batches, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm.ngrams import NgramFeatures
from skyledger.llm.ragged import struct_array
from skyledger.llm.tasks import apply_text_udf, iter_text_slices, expand_struct
from skyledger.llm.text_statistics import compute_text_statistics
from skyledger.llm.training import (
    MAX_LOG_ODDS,
    AdaGrad,
    Calibration,
    Sample,
    SampleLimit,
    draw_labelled_sample,
    sigmoid,
)

_EPOCHS = 5
_BATCH_ROWS = 16
# Every nth example of each class is held out from training and used for calibration.
_CALIBRATION_STRIDE = 4
_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, probability double"
)


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class RuleModel:
    """A linear model with one weight per feature bucket and a calibration of its margin."""

    features: NgramFeatures
    weights: np.ndarray
    calibration: Calibration

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        probability = self.calibration(self.features(texts).dot(self.weights))
        return struct_array(**compute_text_statistics(texts), probability=probability)


def fit_rule_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limit: SampleLimit = SampleLimit(),
    features: NgramFeatures = NgramFeatures(
        word_orders=(1, 2), character_orders=(2, 3), bits=18
    ),
) -> RuleModel:
    """Train on a 0/1 ``label_col`` keyed by ``doc_id``, sampling up to ``sample_limit`` per class.

    Three quarters of the sample are used for training and the rest for calibration, which is
    skipped if either class has fewer than four examples. Null labels are ignored.
    With no negative examples, the model predicts every text as good.
    """
    sample = draw_labelled_sample(
        docs, labels, col(label_col).cast("int") == 1, sample_limit
    )
    if sample.labels.all():
        return RuleModel(
            features, np.zeros(2**features.bits), Calibration(0.0, MAX_LOG_ODDS)
        )

    rank_in_class = np.where(
        sample.labels, np.cumsum(sample.labels), np.cumsum(~sample.labels)
    )
    is_holdout = rank_in_class % _CALIBRATION_STRIDE == 0
    weights, bias = _fit_logistic_regression(
        sample.take(np.flatnonzero(~is_holdout)), features
    )
    holdout = sample.take(np.flatnonzero(is_holdout))
    if len(set(holdout.labels)) < 2:
        return RuleModel(features, weights, Calibration(1.0, bias))
    margins = np.concatenate(
        [features(texts).dot(weights) for texts in iter_text_slices(holdout.texts)]
    )
    return RuleModel(
        features, weights, Calibration.fit(margins, holdout.labels, holdout.weights)
    )


def apply_quality_rules(
    docs: DataFrame, model: RuleModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add text statistics, the quality probability and pass/fail flags for each full ``text``.

    Words are separated by ASCII whitespace. The added columns are:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: characters among ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a trigram that occurs more than once;
    - ``probability``: the probability that the text is of good quality;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``kept``: whether it passes the base rules and meets the probability threshold.

    Null or empty text has zero counts, so it fails. Rows are evaluated independently, including
    duplicates. Existing columns with these names are overwritten; other columns pass through.
    """
    word_count = col("n_words")
    too_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * word_count
    )
    is_likely_good = col("probability") >= thresholds.min_probability
    return (
        expand_struct(docs, apply_text_udf(docs.sparkSession, model, _RESULT_SCHEMA))
        .withColumn("base_failed", (word_count < thresholds.min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & is_likely_good)
    )


def _fit_logistic_regression(
    sample: Sample, features: NgramFeatures
) -> tuple[np.ndarray, float]:
    """Minimise the logistic loss with mini-batch AdaGrad and return the weights and bias."""
    batches = [
        slice(row, row + _BATCH_ROWS)
        for row in range(0, len(sample.texts), _BATCH_ROWS)
    ]
    matrices = [features(sample.texts[batch]) for batch in batches]
    coefficients = AdaGrad(2**features.bits, rate=1.0, damping=0.1)
    bias = AdaGrad(1, rate=0.5, damping=1.0)
    for _ in range(_EPOCHS):
        for batch, matrix in zip(batches, matrices):
            predicted = sigmoid(matrix.dot(coefficients.weights) + bias.weights[0])
            errors = sample.weights[batch] * (predicted - sample.labels[batch])
            gradient_terms = matrix.values * np.repeat(errors, np.diff(matrix.bounds))
            gradient = np.bincount(matrix.indexes, gradient_terms)
            nonzero = np.flatnonzero(gradient != 0)
            coefficients.step(nonzero, gradient[nonzero])
            bias.step(np.array([0]), errors.sum(keepdims=True))
    return coefficients.weights, float(bias.weights[0])
