"""Word segmentation and hashing for a batch of texts."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.ragged import Ragged, lengths_to_bounds

SPACE, WORD, SYMBOL = 0, 1, 2

# Fibonacci hashing multiplier (odd, with well-mixed bits): 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**64)
# Powers are products from two small lookup tables, indexed by the exponent's high and low bits.
_LOW_EXPONENT_BITS = 10
# There are no cased characters above the first two Unicode planes.
_CASED_CODE_POINTS = 0x20000


@dataclass(frozen=True)
class Spans:
    """Start and end offsets in a batch; spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def code_points(texts: pa.Array) -> Ragged:
    joined = str(Ragged.from_arrow(texts).values.data, "utf-8")
    values = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return Ragged(values, lengths_to_bounds(pc.utf8_length(texts).to_numpy()))


def classify_characters(characters: np.ndarray) -> np.ndarray:
    """Return ``WORD`` for Unicode letters and digits, ``SPACE`` for whitespace, else ``SYMBOL``."""
    return _kind_table().take(characters)


def lower_case(characters: np.ndarray) -> np.ndarray:
    """Lowercase each code point to a single code point, so that offsets stay valid."""
    return _lower_case_table().take(characters)


def find_runs(char_classes: np.ndarray, bounds: np.ndarray) -> Spans:
    """Find maximal runs of the same non-zero character class, without crossing text boundaries."""
    is_boundary = np.ones(len(char_classes) + 1, bool)
    np.not_equal(char_classes[1:], char_classes[:-1], out=is_boundary[1:-1])
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(char_classes[run_bounds[:-1]] != 0)
    starts = run_bounds[nonzero_runs]
    return Spans(starts, run_bounds[nonzero_runs + 1], np.searchsorted(starts, bounds))


class SubstringHashes:
    """Prefix sums that give the 64-bit polynomial hash of any subarray in constant time."""

    def __init__(self, values: np.ndarray):
        high, low = _power_tables(_HASH_MULTIPLIER, len(values))
        self._sums = np.outer(high, low).ravel()[: len(values) + 1]
        self._sums[1:] *= values
        np.cumsum(self._sums, out=self._sums)
        self._high, self._low = _power_tables(_HASH_MULTIPLIER_INVERSE, len(values))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = (
            self._high[starts >> _LOW_EXPONENT_BITS]
            * self._low[starts & (len(self._low) - 1)]
        )
        return mix_hashes((self._sums[ends] - self._sums[starts]) * shift)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix every input bit into the upper bits. ``mix_hashes(a) + b`` hashes a pair."""
    mixed = hashes * np.uint64(_HASH_MULTIPLIER)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(_HASH_MULTIPLIER)
    return mixed


def hashes_to_buckets(hashes: np.ndarray, bits: int, salt: int = 0) -> np.ndarray:
    """Map hashes to ``2**bits`` buckets. A ``salt`` per feature family decorrelates the indexes."""
    return (mix_hashes(hashes + np.uint64(salt)) >> np.uint64(64 - bits)).view(np.int64)


def window_hashes(items: Ragged, size: int) -> Ragged:
    """Hash every sliding window of ``size`` items within each row."""
    count = max(len(items.values) - size + 1, 0)
    hashes = items.values[:count].astype(np.uint64)
    for offset in range(1, size):
        hashes = mix_hashes(hashes) + items.values[offset : offset + count]
    within_row = window_start_mask(items.bounds, size)[:count]
    return Ragged(
        hashes[within_row], lengths_to_bounds(np.maximum(items.lengths - size + 1, 0))
    )


def window_start_mask(bounds: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``size`` items fits within its row."""
    mask = np.ones(bounds[-1], bool)
    for offset in range(1, size):
        mask[bounds[bounds >= offset] - offset] = False
    return mask


def _power_tables(base: int, max_exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Build power lookup tables for the high and low bits of exponents up to ``max_exponent``."""
    step = 2**_LOW_EXPONENT_BITS
    high = np.uint64(pow(base, step, 2**64)) ** np.arange(
        max_exponent // step + 1, dtype=np.uint64
    )
    return high, np.uint64(base) ** np.arange(step, dtype=np.uint64)


@cache
def _kind_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    conditions = [np.char.isalnum(characters), np.char.isspace(characters)]
    return np.select(conditions, [WORD, SPACE], SYMBOL).astype(np.uint8)


@cache
def _lower_case_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:_CASED_CODE_POINTS] = [
        ord(chr(code).lower()[0]) for code in range(_CASED_CODE_POINTS)
    ]
    return table
