"""Helpers for converting between Arrow batches and NumPy arrays in a task, with bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null string or binary column."""
    binary = column.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_eight_grams(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each offset, including the end, into a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def to_padded_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding each row to `width`."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `np.arange(n)` for each `n` in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def split_by_size(sizes: pa.Array, target_size: int) -> list[slice]:
    """Split rows into contiguous slices whose sizes each sum to roughly `target_size`."""
    starts = find_run_starts(
        np.cumsum(sizes.fill_null(0), dtype=np.int64) // target_size
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream so that consecutive rows with the same `key_col` value share a batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if last_group_start := find_run_starts(batch[key_col].to_numpy()).max(
            initial=0
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending, batch = [], batch.slice(last_group_start)
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
