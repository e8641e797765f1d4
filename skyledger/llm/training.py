"""Shared classifier training utilities: bounded sampling, an optimiser and calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, xxhash64

from skyledger.llm.tasks import sanitise_text
from skyledger.warehouse import cached

# Log-odds magnitude beyond which a probability is effectively 0 or 1.
MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class SampleLimit:
    """Maximum training sample size for each of the two classes, regardless of corpus size."""

    rows: int = 3_000
    text_bytes: int = 5 * 2**20


@dataclass(frozen=True)
class Sample:
    """Labelled texts in a deterministic pseudo-random order.

    ``weights`` have a mean of 1 and restore the class proportions of the full labelled dataset.
    """

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray
    annotations: pa.Array

    def take(self, indexes: np.ndarray) -> "Sample":
        texts = self.texts.take(indexes)
        annotations = self.annotations.take(indexes)
        return Sample(texts, self.labels[indexes], self.weights[indexes], annotations)


def draw_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    limit: SampleLimit,
    annotation: Column | None = None,
) -> Sample:
    """Draw a stratified sample of whole texts by ``doc_id`` hash, up to ``limit`` per class.

    ``label`` is a boolean column of ``labels``. Rows with a null label or ``doc_id`` are ignored,
    and true takes precedence when a document has conflicting labels. Duplicate texts count once.
    Texts larger than a quarter of the byte limit are skipped. Only the sampled texts are shuffled.
    """
    annotation = lit(False) if annotation is None else annotation
    label_struct = struct(label.alias("label"), annotation.alias("annotation"))
    labelled_df = (
        labels.filter(label.isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_struct).alias("verdict"))
        .join(docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
        .select("doc_id", "verdict.*", xxhash64("doc_id").alias("rank"))
    )
    with cached(labelled_df):
        class_sizes = dict(labelled_df.groupBy("label").count().collect())
        positives, negatives = (
            labelled_df.filter(col("label") == value).orderBy("rank").limit(limit.rows)
            for value in (True, False)
        )
        sampled_df = (
            docs.join(broadcast(positives.union(negatives)).alias("drawn"), "doc_id")
            .select(sanitise_text().alias("text"), "drawn.label", "drawn.annotation")
            .filter(octet_length("text") <= limit.text_bytes // 4)
            .groupBy("text", "label")
            .agg(F.max("annotation").alias("annotation"))
            .withColumn("rank", xxhash64("text", "label"))
        )
        with cached(sampled_df):
            table = (
                sampled_df.filter(_is_within_limit(sampled_df, limit))
                .toArrow()
                .sort_by("rank")
            )

    sample_labels = table["label"].to_numpy().astype(bool)
    weights = np.ones(len(sample_labels))
    for value in np.unique(sample_labels):
        class_prior = class_sizes[value] / sum(class_sizes.values())
        weights[sample_labels == value] = class_prior / np.mean(sample_labels == value)
    texts, annotations = (
        table[name].combine_chunks() for name in ("text", "annotation")
    )
    return Sample(texts, sample_labels, weights, annotations)


def _is_within_limit(sampled_df: DataFrame, limit: SampleLimit) -> Column:
    """Build a filter for the first texts of each class, by rank, that together fit ``limit``."""
    predicate = lit(False)
    for value in (True, False):
        in_class = col("label") == value
        sizes_df = (
            sampled_df.filter(in_class)
            .select("rank", octet_length("text"))
            .orderBy("rank")
        )
        ranks, lengths = np.array(sizes_df.take(limit.rows), np.int64).reshape(-1, 2).T
        if len(selected_ranks := ranks[np.cumsum(lengths) <= limit.text_bytes]):
            predicate |= in_class & (col("rank") <= int(selected_ranks[-1]))
    return predicate


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)))


class AdaGrad:
    """Gradient descent with a per-weight learning rate (Duchi, Hazan and Singer, 2011)."""

    def __init__(self, size: int, rate: float, damping: float):
        self.weights = np.zeros(size, np.float32)
        self._squares = np.full(size, damping, np.float32)
        self._rate = rate

    def step(self, indexes: np.ndarray, gradient: np.ndarray) -> None:
        """Apply a gradient descent update to the weights at ``indexes``, which must be unique."""
        self._squares[indexes] += gradient**2
        self.weights[indexes] -= self._rate * gradient / np.sqrt(self._squares[indexes])


@dataclass(frozen=True)
class Calibration:
    """Converts raw model scores to probabilities with Platt scaling (Platt, 1999)."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit with damped Newton steps, smoothing the labels so separable data still converges."""
        num_positive = labels.sum()
        num_negative = (~labels).sum()
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])

        def loss(params: np.ndarray) -> float:
            log_odds = inputs @ params
            return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

        params = np.zeros(2)
        for _ in range(50):
            predicted = sigmoid(inputs @ params)
            hessian = inputs.T * (weights * predicted * (1 - predicted)) @ inputs
            step = np.linalg.pinv(hessian) @ (
                inputs.T @ (weights * (predicted - targets))
            )
            previous_loss = loss(params)
            while (new_loss := loss(params - step)) > previous_loss:
                step /= 2
            params -= step
            if previous_loss - new_loss < 1e-9:
                break
        return cls(*map(float, params))
