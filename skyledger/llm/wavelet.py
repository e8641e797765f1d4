"""Wavelet matrix: a self-indexing integer sequence stored as bit-planes.

Plane 0 holds the most significant bit of every value. The values are then stably sorted by that
bit, plane 1 holds their next bit in the new order, and so on ("The wavelet matrix", Information
Systems 47, 2015). Reading a position, counting a value and finding its occurrences each take one
rank or select query per plane. The rank directories add a space overhead of 1/16.
"""

from dataclasses import dataclass

import numpy as np

from skyledger.llm.ragged import lengths_to_bounds

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BITS = np.array([2**count - 1 for count in range(65)], np.uint64)
# Planes are reordered in chunks small enough to fit in the CPU cache.
_STEP = 2**15


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks, with the set-bit count before each block and in total."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def from_bits(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        blocks = np.zeros((len(bits) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        blocks.reshape(-1).view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(blocks).sum(axis=1, dtype=np.int64)
        return cls(blocks, lengths_to_bounds(popcounts).astype("<u4"))

    @classmethod
    def from_bytes(cls, blocks: bytes, ones_before: bytes) -> "BitPlane":
        words = np.frombuffer(blocks, "<u8")
        return cls(words.reshape(-1, _BLOCK_WORDS), np.frombuffer(ones_before, "<u4"))

    @property
    def ones(self) -> int:
        return int(self.ones_before[-1])

    def bits(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self.blocks.view(np.uint8).take(positions // 8) >> positions % 8) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BITS.take(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), mode="clip"
        )
        ones_in_block = np.bitwise_count(self.blocks[block_idx] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.ones_before[block_idx] + ones_in_block

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block_idx, return_inverse=True)
        bits = np.unpackbits(
            self.blocks[unique_blocks].view(np.uint8), bitorder="little"
        )
        match_bounds = lengths_to_bounds(
            block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        )
        matches = np.flatnonzero(bits == bit)[
            match_bounds[inverse] + ranks - block_ranks[block_idx]
        ]
        return block_idx * _BLOCK_BITS + matches % _BLOCK_BITS


@dataclass(frozen=True)
class WaveletMatrix:
    planes: list[BitPlane]
    length: int

    @classmethod
    def from_values(cls, values: np.ndarray) -> "WaveletMatrix":
        """Index fewer than 2**32 unsigned integers, with one plane per bit of the largest value."""
        planes = []
        for shift in reversed(range(int(values.max(initial=1)).bit_length())):
            values = _downcast_to_bits(values, shift + 1)
            bits = (values & (1 << shift)) != 0
            planes.append(BitPlane.from_bits(bits))
            if shift:
                values = _partition_by_bit(values, bits)
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort."""
        *higher_planes, lowest_plane = self.planes
        values = lowest_plane.bits(self.length)
        for shift, plane in enumerate(reversed(higher_planes), 1):
            values = _downcast_to_bits(values, shift + 1)
            num_zeros = self.length - plane.ones
            values[num_zeros:] |= 1 << shift
            values = _unpartition_by_bit(values, num_zeros, plane.bits(self.length))
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            values = values << 1 | bits
            positions = self._descend(plane, bits, positions)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``value`` in ``[start, end)``."""
        lower, upper = self._sorted_range(
            value, start, self.length if end is None else end
        )
        return upper - lower

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        positions = np.arange(*self._sorted_range(value, 0, self.length))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * (self.length - plane.ones))
        return positions

    def _sorted_range(self, value: int, start: int, end: int) -> list[int]:
        """Map occurrences of ``value`` in ``[start, end)`` to their range after the final plane."""
        if value >> len(self.planes):
            return [0, 0]
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = self._descend(plane, value >> shift & 1, bounds)
        return bounds.tolist()

    def _descend(
        self, plane: BitPlane, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self.length - plane.ones + ranks, positions - ranks)


def _downcast_to_bits(values: np.ndarray, num_bits: int) -> np.ndarray:
    """Cast values to the narrowest dtype that preserves their lowest ``num_bits`` bits."""
    return values.astype(np.min_scalar_type(2**num_bits - 1), copy=False)


def _partition_by_bit(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Stably partition values so that those with an unset bit come first."""
    chunks = [slice(start, start + _STEP) for start in range(0, len(values) + 1, _STEP)]
    parts = [
        values[chunk].compress(mask[chunk])
        for mask in (~bits, bits)
        for chunk in chunks
    ]
    return np.concatenate(parts)


def _unpartition_by_bit(
    values: np.ndarray, num_zeros: int, bits: np.ndarray
) -> np.ndarray:
    """Invert ``_partition_by_bit``, restoring the original order."""
    result = np.empty_like(values)
    for mask, offset in ((~bits, 0), (bits, num_zeros)):
        for start in range(0, len(values), _STEP):
            positions = np.flatnonzero(mask[start : start + _STEP])
            result[start : start + _STEP][positions] = values[
                offset : offset + len(positions)
            ]
            offset += len(positions)
    return result
