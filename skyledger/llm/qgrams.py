"""Approximate passage matching within a maximum edit distance: q-gram filter, then banded alignment.

By the q-gram lemma, a match of a window of m characters with at most k edits shares at least
``m + 1 - q * (k + 1)`` of its q-grams, and they lie on at most ``k + 1`` adjacent diagonals.
Shared q-grams are counted in diagonal bands that overlap by half, so one band contains all of
them: first per passage, then per window. Only candidates that reach this threshold are aligned,
and the filter has no false negatives (Rasmussen, Stoye and Myers, "Efficient q-gram filters for
finding all epsilon-matches over a given length", 2006).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from skyledger.llm.ragged import lengths_to_bounds, iter_row_slices, concat_ranges

# Delimits concatenated texts and never matches a passage character.
SEPARATOR = 0
_END_SENTINEL = 1
# Fibonacci hashing multiplier (odd, with well-mixed bits): 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 2**20
_BANDS_AT_ONCE = 2**9


@dataclass(frozen=True)
class Matches:
    """The passage index, window offset, edit distance and end position in the text of each match."""

    passages: np.ndarray
    offsets: np.ndarray
    edits: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _Postings:
    """Inverted index of passage q-grams by hash bucket. Collisions only add false positives."""

    bits: int
    is_used: np.ndarray
    bounds: np.ndarray
    # Adding a text position gives the passage in the upper 32 bits and the diagonal in the lower.
    origins: np.ndarray
    offsets: np.ndarray


class PassageIndex:
    """A q-gram index of passages (code point arrays), each with a maximum edit distance per window.

    Windows of ``window`` characters have a stride of ``max_edits + 1``, and the last is aligned to
    the end of the passage. A shorter passage is a single window. Each q-gram is indexed once,
    however many windows contain it.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        max_edits: Sequence[int],
        q: int,
        window: int,
    ):
        self._q = q
        self._lengths = np.array([len(passage) for passage in passages])
        self._budgets = np.array(max_edits)
        self._windows = np.minimum(self._lengths, window)
        self._least_shared = self._windows + 1 - q * (self._budgets + 1)
        if (self._least_shared < 1).any():
            raise ValueError(
                "a copy within the edit budget must keep at least one q-gram"
            )
        self._characters = np.full(
            (len(passages), self._lengths.max()), _END_SENTINEL, np.uint32
        )
        for row, passage in zip(self._characters, passages):
            row[: len(passage)] = passage
        # The half-band width is a power of two greater than every maximum edit distance.
        self._half_band_bits = int(self._budgets.max()).bit_length()
        self._band = 2 << self._half_band_bits
        self._diagonal_shift = int(self._lengths.max()) + self._band
        self._offset_bits = int(self._lengths.max()).bit_length()

    @property
    def gap(self) -> int:
        """The number of separators needed between texts so that no band has matches from two."""
        return 2 * self._band

    def search(self, text: np.ndarray) -> Iterator[Matches]:
        """Yield the best match per window and band, if it is within the maximum edit distance."""
        for hits in self._hits(text):
            candidates = self._bands_over_bound(hits >> self._offset_bits)
            for i in range(0, len(candidates), _BANDS_AT_ONCE):
                bands, offsets = self._windows_over_bound(
                    hits, candidates[i:][:_BANDS_AT_ONCE]
                )
                if len(bands):
                    origins = bands << self._half_band_bits
                    starts = (origins & 0xFFFFFFFF) - self._diagonal_shift + offsets
                    yield self._align(text, origins >> 32, offsets, starts)

    @cached_property
    def _postings(self) -> _Postings:
        counts = self._lengths - self._q + 1
        passages = np.repeat(np.arange(len(counts)), counts)
        offsets = concat_ranges(np.zeros_like(counts), counts)
        bits = min(len(offsets).bit_length() + 4, 24)
        all_buckets = _qgram_buckets(self._characters.ravel(), self._q, bits)
        buckets = all_buckets[passages * self._characters.shape[1] + offsets]
        sizes = np.bincount(buckets, minlength=2**bits)
        origins = (passages << 32) + self._diagonal_shift - offsets
        bounds = lengths_to_bounds(sizes).astype(np.int32)
        order = np.argsort(buckets)
        return _Postings(
            bits, sizes > 0, bounds, origins[order], offsets[order].astype(np.int32)
        )

    def _hits(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield q-gram hits in bounded batches, over text ranges that overlap by a full match.

        Hits are sorted integers that bit-pack the passage, the half band and the q-gram offset.
        """
        postings = self._postings
        buckets = _qgram_buckets(text, self._q, postings.bits)
        positions = np.flatnonzero(postings.is_used.take(buckets))
        buckets = buckets[positions]
        starts = postings.bounds.take(buckets)
        counts = postings.bounds.take(buckets + 1) - starts
        for batch in iter_row_slices(lengths_to_bounds(counts), _HITS_AT_ONCE):
            overlap_end = positions[batch.stop - 1] + self._diagonal_shift
            extended = slice(batch.start, np.searchsorted(positions, overlap_end))
            entries = concat_ranges(starts[extended], counts[extended])
            diagonals = postings.origins[entries] + np.repeat(
                positions[extended], counts[extended]
            )
            half_bands = diagonals >> self._half_band_bits
            yield np.sort(half_bands << self._offset_bits | postings.offsets[entries])

    def _bands_over_bound(self, half_bands: np.ndarray) -> np.ndarray:
        """Return bands that reach the threshold. Band ``b`` spans half bands ``b`` and ``b + 1``."""
        # If a band reaches its threshold, one of its halves has at least half the lowest threshold.
        min_hits = (int(self._least_shared.min()) + 1) // 2
        shifted = half_bands[min_hits - 1 :]
        dense_halves = np.unique(shifted[shifted == half_bands[: len(shifted)]])
        bands = np.union1d(dense_halves - 1, dense_halves)
        hit_counts = np.searchsorted(half_bands, bands + 2) - np.searchsorted(
            half_bands, bands
        )
        return bands[
            hit_counts >= self._least_shared[bands >> (32 - self._half_band_bits)]
        ]

    def _windows_over_bound(
        self, hits: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the band and offset of each window whose hits reach the threshold in that band."""
        passages = bands >> (32 - self._half_band_bits)
        last = self._lengths[passages] - self._windows[passages]
        stride = self._budgets[passages] + 1
        counts = (last + stride - 1) // stride + 1
        bands, passages, last, stride = np.repeat(
            [bands, passages, last, stride], counts, axis=1
        )
        offsets = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride, last
        )

        starts = (np.array([bands, bands + 1]) << self._offset_bits) + offsets
        ends = starts + self._windows[passages] - self._q + 1
        hit_counts = (np.searchsorted(hits, ends) - np.searchsorted(hits, starts)).sum(
            axis=0
        )
        is_candidate = hit_counts >= self._least_shared[passages]
        return bands[is_candidate], offsets[is_candidate]

    def _align(
        self,
        text: np.ndarray,
        passages: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
    ) -> Matches:
        """Verify candidates by banded semi-global edit distance, vectorised across windows."""
        lengths = self._windows[passages]
        pattern_starts = passages * self._characters.shape[1] + offsets
        patterns = self._characters.take(
            pattern_starts + np.arange(lengths.max())[:, None]
        )
        positions = starts + np.arange(len(patterns) + self._band)[:, None]
        in_bounds = (positions >= 0) & (positions < len(text))
        text_chars = np.where(in_bounds, text.take(positions, mode="clip"), SEPARATOR)

        gap_costs = np.arange(self._band, dtype=np.int32)[:, None]
        costs = np.zeros((self._band, len(passages)), np.int32)
        final_costs = np.empty_like(costs)
        for row in range(lengths.max()):
            best = costs + (text_chars[row : row + self._band] != patterns[row])
            np.minimum(best[:-1], costs[1:] + 1, out=best[:-1])
            costs = np.minimum.accumulate(best - gap_costs, axis=0) + gap_costs
            np.copyto(final_costs, costs, where=lengths == row + 1)

        edits = final_costs.min(axis=0)
        ends = starts + final_costs.argmin(axis=0) + lengths
        is_match = edits <= self._budgets[passages]
        return Matches(
            passages[is_match], offsets[is_match], edits[is_match], ends[is_match]
        )


def _qgram_buckets(text: np.ndarray, q: int, bits: int) -> np.ndarray:
    count = max(len(text) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for offset in range(q):
        hashes += text[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes >> np.uint32(32 - bits)
