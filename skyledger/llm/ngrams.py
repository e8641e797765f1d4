"""Convert texts to sparse vectors of hashed word and character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.ragged import Ragged, bounds_to_row_indexes
from skyledger.llm.texts import (
    WORD,
    SubstringHashes,
    hashes_to_buckets,
    classify_characters,
    code_points,
    find_runs,
    window_start_mask,
    window_hashes,
)

# Any word repeated within this many words is replaced by a single shared marker.
_REPEAT_MAX_DISTANCE = 3
_REPEAT_MARKER = 1
# Added to each text's n-gram count to down-weight very short texts.
_SMOOTHING = 100


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with unique, sorted column indexes in each row."""

    indexes: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return Ragged(weights.take(self.indexes) * self.values, self.bounds).sums()


@dataclass(frozen=True)
class NgramFeatures:
    """A hashing vectoriser with configurable n-gram orders and bucket count.

    Words are case-sensitive runs of alphanumeric characters or of other visible characters. Each
    bucket's value is the square root of its smoothed relative frequency in the text, so the L2 norm
    is at most one, and lower for very short texts. An empty text has no features.
    """

    word_orders: tuple[int, ...] = (1, 2)
    character_orders: tuple[int, ...] = ()
    bits: int = 20

    def __call__(self, texts: pa.Array) -> SparseRows:
        characters = code_points(texts)
        words = _hash_words(characters)
        ngram_specs = [(words, order) for order in self.word_orders]
        ngram_specs += [(characters, order) for order in self.character_orders]
        flat_indexes = []
        for spec_index, (items, order) in enumerate(ngram_specs):
            ngram_hashes = window_hashes(items, order)
            columns = hashes_to_buckets(ngram_hashes.values, self.bits, spec_index)
            flat_indexes.append(
                bounds_to_row_indexes(ngram_hashes.bounds) << self.bits | columns
            )

        flat_indexes, counts = np.unique(
            np.concatenate(flat_indexes), return_counts=True
        )
        bounds = np.searchsorted(flat_indexes, np.arange(len(texts) + 1) << self.bits)
        frequencies = counts / np.repeat(
            Ragged(counts, bounds).sums() + _SMOOTHING, np.diff(bounds)
        )
        indexes = (flat_indexes & (2**self.bits - 1)).astype(np.int32)
        return SparseRows(indexes, np.sqrt(frequencies, dtype=np.float32), bounds)


def _hash_words(characters: Ragged) -> Ragged:
    char_classes = classify_characters(characters.values)
    words = find_runs(char_classes, characters.bounds)
    hashes = SubstringHashes(characters.values).between(words.starts, words.ends)
    is_repeat = np.zeros(len(hashes), bool)
    for lag in range(1, _REPEAT_MAX_DISTANCE + 1):
        same_text = window_start_mask(words.bounds, lag + 1)[:-lag]
        is_repeat[lag:] |= same_text & (hashes[lag:] == hashes[:-lag])
    hashes[is_repeat & (char_classes[words.starts] == WORD)] = _REPEAT_MARKER
    return Ragged(hashes, words.bounds)
