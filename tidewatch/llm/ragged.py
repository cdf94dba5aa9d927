"""Ragged arrays: variable-length sequences in one flat numpy array, for vectorized operations."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open intervals. Adjacent intervals are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= max_ends[:-1]
    return starts[is_gap[:-1]], max_ends[is_gap[1:]]


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions inside any half-open interval."""
    is_nonempty = starts < ends
    starts, ends = merge_overlaps(starts[is_nonempty], ends[is_nonempty])
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8).view(bool)


@dataclass(frozen=True)
class Ragged:
    """Ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Every value belongs to a row.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> "Ragged":
        return cls(values, lengths_to_offsets(np.asarray(lengths, np.int64)))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Create a zero-copy byte view of an Arrow string or binary array that has no nulls."""
        if not len(texts):
            return cls.of_lengths(np.empty(0, np.uint8), [])
        _, offsets, data = texts.buffers()
        offset_dtype = (
            np.int64
            if texts.type in (pa.large_string(), pa.large_binary())
            else np.int32
        )
        offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
            texts.offset :
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets.astype(np.int64) - offsets[0])

    @classmethod
    def of_code_points(cls, texts: list[str]) -> "Ragged":
        values = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls.of_lengths(values, list(map(len, texts)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def as_sets(self) -> "Ragged":
        """Sort and deduplicate the values in each row. Values must be in ``[0, 2**32)``."""
        pairs = Ragged(np.sort(self.row_numbers() << 32 | self.values), self.offsets)
        pairs = pairs.where(np.diff(pairs.values, prepend=-1) != 0)
        return Ragged(pairs.values & 0xFFFFFFFF, pairs.offsets)

    def join_rows(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate each group of consecutive rows into a single row."""
        return Ragged(self.values, self.offsets[group_offsets])

    def reduce(self, ufunc: np.ufunc, default: float = 0) -> np.ndarray:
        """Reduce each row with ``ufunc``. Empty rows get ``default``, which also sets the dtype."""
        result = np.full(len(self), default)
        nonempty_rows = np.flatnonzero(self.lengths)
        result[nonempty_rows] = ufunc.reduceat(
            self.values, self.offsets[nonempty_rows], dtype=result.dtype
        )
        return result

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binaries(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


class RaggedBuffer:
    """Growable ragged array that over-allocates to avoid copying existing rows on every append."""

    def __init__(self, dtype: np.dtype):
        self._values = np.empty(0, dtype)
        self._offsets = np.zeros(1, np.int64)
        self.rows = Ragged(self._values, self._offsets)

    def extend(self, new_rows: Ragged) -> None:
        n_values = len(self.rows.values)
        n_offsets = len(self.rows.offsets)
        self._values = _write_with_resize(self._values, n_values, new_rows.values)
        self._offsets = _write_with_resize(
            self._offsets, n_offsets, new_rows.offsets[1:] + n_values
        )
        offsets = self._offsets[: n_offsets + len(new_rows)]
        self.rows = Ragged(self._values[: offsets[-1]], offsets)


def _write_with_resize(
    buffer: np.ndarray, start: int, values: np.ndarray
) -> np.ndarray:
    end = start + len(values)
    if end > len(buffer):
        existing = buffer[:start]
        buffer = np.empty(2 * end, buffer.dtype)
        buffer[:start] = existing
    buffer[start:end] = values
    return buffer
