"""NumPy utilities for ragged and sparse arrays, with conversions to and from Arrow."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices covered by the (start, length) spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = pc.fill_null(strings.cast(pa.large_binary()), b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. The inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class CsrMatrix:
    """A compressed sparse row (CSR) matrix. Row `i` holds the entries in the slice `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    SPARK_TYPE = "array<struct<column: int, value: float>>"

    @classmethod
    def counting(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> CsrMatrix:
        """Build a matrix of the occurrence counts of each (row, column) pair."""
        packed_keys, counts = np.unique(
            rows.astype(np.int64) << 32 | columns.astype(np.int64), return_counts=True
        )
        return cls(
            np.searchsorted(packed_keys >> 32, np.arange(n_rows + 1)),
            packed_keys.astype(np.int32),
            counts,
        )

    @classmethod
    def from_arrow(cls, rows: pa.ListArray) -> CsrMatrix:
        columns, values = rows.flatten().flatten()
        return cls(
            lengths_to_offsets(rows.value_lengths().to_numpy()),
            columns.to_numpy(),
            values.to_numpy(),
        )

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(
            self.bounds,
            to_struct_array(column=self.columns, value=self.values.astype(np.float32)),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return offsets_to_segment_ids(self.bounds)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entry_values, len(self)).astype(float)

    def take(self, rows: np.ndarray) -> CsrMatrix:
        lengths = np.diff(self.bounds)[rows]
        entry_indices = expand_spans(self.bounds[rows], lengths)
        return CsrMatrix(
            lengths_to_offsets(lengths),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def where(self, mask: np.ndarray) -> CsrMatrix:
        """Filter the entries by a boolean mask, preserving the number of rows."""
        return CsrMatrix(
            lengths_to_offsets(mask)[self.bounds], self.columns[mask], self.values[mask]
        )
