"""Ragged arrays: variable-length rows in one flat array, for vectorised processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Rows stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array, dtype: np.dtype | type = np.uint8) -> "Ragged":
        """Create a view over the bytes of a string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row."""
        sums = np.zeros(
            len(self), np.float64 if self.values.dtype.kind == "f" else np.int64
        )
        nonempty = self.lengths > 0
        sums[nonempty] = np.add.reduceat(
            self.values, self.bounds[:-1][nonempty], dtype=sums.dtype
        )
        return sums

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        return Ragged(
            self.values[concat_ranges(self.bounds[rows], lengths)],
            lengths_to_bounds(lengths),
        )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at zero."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_row_indexes(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def iter_row_slices(bounds: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(
    items: np.ndarray | pa.Array, bounds: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)
