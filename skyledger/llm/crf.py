"""A linear-chain conditional random field (CRF) for binary inside/outside span tagging.

With tags y in {0, 1}, a tag sequence has the log potential ``sum(y[t] * score[t]) + cohesion *
sum(y[t - 1] * y[t])``. One transition weight is enough for two tags, because the others can be
absorbed into the emission scores (Lafferty, McCallum and Pereira, 2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from skyledger.llm.training import MAX_LOG_ODDS, AdaGrad


@dataclass(frozen=True)
class SequenceBatch:
    """Token sequences as feature indices, with one row per feature type and a column per token."""

    features: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    weights: np.ndarray
    bias: float
    cohesion: float

    def marginals(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute in-span probabilities for tokens and adjacent pairs using forward-backward."""
        scores = (
            self.weights.take(batch.features).sum(axis=0, dtype=np.float64) + self.bias
        )
        odds = np.exp(np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS))
        has_transition = np.ones(len(odds) + 1, bool)
        has_transition[batch.bounds] = False
        transitions = np.where(has_transition, np.exp(self.cohesion), 1.0)

        forward = _forward_odds(odds, transitions[:-1])
        backward = _forward_odds(odds[::-1], transitions[:0:-1])[::-1]
        marginal_odds = forward * backward / odds
        left, right = forward[:-1], backward[1:]
        pair_odds = transitions[1:-1] * left * right
        return marginal_odds / (1 + marginal_odds), has_transition[1:-1] * pair_odds / (
            1 + left + right + pair_odds
        )


def fit_crf(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]], size: int, epochs: int
) -> ChainCrf:
    """Maximise the conditional likelihood of boolean tags, with one gradient step per batch."""
    num_positive = sum(int(tags.sum()) for _, tags in batches)
    if not num_positive:
        return ChainCrf(np.zeros(size, np.float32), -MAX_LOG_ODDS, 0.0)
    bias = float(
        np.log(
            num_positive / (sum(len(tags) for _, tags in batches) - num_positive + 1)
        )
    )
    emissions = AdaGrad(size, rate=1.0, damping=0.1)
    transition = AdaGrad(1, rate=0.3, damping=1.0)

    def build_model() -> ChainCrf:
        return ChainCrf(emissions.weights, bias, float(transition.weights[0]))

    for _ in range(epochs):
        for batch, tags in batches:
            expected_tags, expected_pairs = build_model().marginals(batch)
            active_features, inverse = np.unique(
                batch.features.ravel(), return_inverse=True
            )
            errors = np.tile(expected_tags - tags, len(batch.features))
            emissions.step(
                active_features, np.bincount(inverse, errors, len(active_features))
            )
            pair_ends = np.flatnonzero(tags[1:] & tags[:-1]) + 1
            observed_pairs = np.isin(pair_ends, batch.bounds, invert=True).sum()
            transition.step(
                np.array([0]), np.array([expected_pairs.sum() - observed_pairs])
            )
    return build_model()


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Run the forward pass: ``r[t] = odds[t] * (transitions[t] * r[t-1] + 1) / (r[t-1] + 1)``."""
    return _solve_recurrence(odds * transitions, odds, np.ones(len(odds)))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``r[t] = (a[t] * r[t-1] + b[t]) / (c[t] * r[t-1] + 1)`` for all t, starting from zero.

    Two consecutive steps compose into one of the same form, so pairing them halves the problem.
    The number of array operations is therefore logarithmic in the sequence length.
    """
    if len(a) <= 1:
        return b.copy()
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    result = np.empty(len(a))
    result[0] = b[0]
    result[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = result[1:-1:2]
    result[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return result
