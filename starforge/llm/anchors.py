"""Anchors (minimizers), used to route identical substrings across a corpus to the same shard.

A window is a fixed-length substring. Its anchor is the shorter substring within it that has the
lowest hash, so identical windows have the same anchor at the same offset. Adjacent windows usually
share an anchor, so a text can be represented compactly as runs of windows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.arrays import pack_eight_grams, flatten_bytes, find_run_starts

_WINDOWS_PER_BATCH = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def count_anchor_offsets(window_size: int) -> int:
    """Count the possible anchor offsets in a window. An anchor is one third of the window size."""
    return window_size - max(1, window_size // 3) + 1


def split_into_anchor_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Group the windows of each document's binary `text` into runs that share an anchor.

    Each output row has the document key, the `anchor` hash, the `start` of the run's first window,
    the number of `windows`, and `lead`, the anchor's offset within the first window.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            for block_start in range(
                0, len(data) - window_size + 1, _WINDOWS_PER_BATCH
            ):
                block = data[
                    block_start : block_start + _WINDOWS_PER_BATCH + window_size - 1
                ]
                row_idx, runs = _find_runs(block, offsets - block_start, window_size)
                keys = {
                    name: batch[name].take(row_idx) for name in ("owner", "variant")
                }
                yield pa.record_batch(keys | runs)

    schema = "owner long, variant long, anchor long, start int, windows int, lead int"
    return texts.mapInArrow(process_batches, schema)


def _find_runs(
    block: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, dict]:
    """Find anchor runs in a block of concatenated texts. Returns (source row indices, runs)."""
    num_offsets = count_anchor_offsets(window_size)
    anchor_length = window_size - num_offsets + 1
    gram_length = min(8, anchor_length)
    hashes = (
        pack_eight_grams(block) & np.uint64(256**gram_length - 1)
    ) * _HASH_MULTIPLIER
    anchor_pos = _sliding_argmin(hashes[: len(block) - anchor_length + 1], num_offsets)

    bounds = np.concatenate([offsets, offsets - window_size + 1])
    starts = np.union1d(
        find_run_starts(anchor_pos), bounds[(bounds >= 0) & (bounds < len(anchor_pos))]
    )
    run_lengths = np.diff(starts, append=len(anchor_pos))
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    within_text = starts + window_size <= offsets[row_idx + 1]
    starts = starts[within_text]
    run_lengths = run_lengths[within_text]
    row_idx = row_idx[within_text]

    anchor = np.zeros(len(starts), np.uint64)
    for offset in range(0, anchor_length - gram_length + 1, gram_length):
        anchor = (anchor ^ anchor >> np.uint64(29)) * _HASH_MULTIPLIER + hashes[
            anchor_pos[starts] + offset
        ]
    return row_idx, {
        "anchor": anchor.view(np.int64),
        "start": (starts - offsets[row_idx]).astype(np.int32),
        "windows": run_lengths.astype(np.int32),
        "lead": (anchor_pos[starts] - starts).astype(np.int32),
    }


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `span` hashes."""
    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _LOW_32_MASK).view(np.int64)
