"""Ragged arrays: variable-length sequences stored as flat NumPy arrays of values and offsets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's offset from the most recent position where ``is_run_start`` is true."""
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(indices * is_run_start)


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> RaggedArray:
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype), lengths_to_bounds(lengths)
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Create a zero-copy byte view of an Arrow string or binary array that has no nulls."""
        if not len(strings):
            return cls.of_lists([], np.uint8)
        _, offset_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets.astype(np.int64) - offsets[0])

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_bounds(lengths),
        )

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Merge the rows between each pair of consecutive ``group_offsets`` into one row."""
        return RaggedArray(self.values, self.bounds[group_offsets])

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.bounds, other.bounds[1:] + self.bounds[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def mingled(self, other: RaggedArray, mask: np.ndarray) -> RaggedArray:
        """Interleave rows, taking from ``self`` where ``mask`` is true and ``other`` elsewhere."""
        indices = np.where(mask, np.cumsum(mask), self.rows + np.cumsum(~mask)) - 1
        return self.followed_by(other).take(indices)

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_bounds(self.values)[self.bounds])

    def to_arrow(self, arrow_type: pa.DataType = pa.binary()) -> pa.Array:
        """Convert each row's raw bytes to an Arrow binary or string value."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(arrow_type, self.rows, buffers)
