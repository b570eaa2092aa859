"""Exact substring deduplication using suffix arrays over shards of the corpus.

1. Mark exact duplicates of earlier documents as fully repeated and exclude them from the search.
2. Split the other documents into runs of windows that share an anchor. A window can only be
   repeated if its anchor is, so runs with a unique anchor are filtered out before shuffling text.
3. Extract the remaining runs as text segments. Deduplicate them before the shuffle, keeping the
   earliest, and partition them so that identical windows always land in the same shard.
4. Use each shard's suffix array to group identical windows and find their first occurrence.
5. Remove every candidate window that is not a first occurrence.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.anchors import count_anchor_offsets, split_into_anchor_runs
from starforge.llm.arrays import flatten_bytes, find_run_starts, rebatch_by_group
from starforge.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    materialize_and_cleanup,
    materialize_temporarily,
    whole_row,
    text_or_empty,
)
from starforge.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from starforge.operators.joins import prepare_skew_join

MIN_REPEAT_BYTES = 100
SHARD_BYTES = 2 << 20
_SEGMENTS_PER_BATCH = 1 << 14


def find_repeats(
    documents: DataFrame,
    window_size: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find all bytes covered by a window of `window_size` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start offset. For each input row, returns that
    `row`, the maximal removed `spans` (byte offsets, end exclusive) and the `kept` bytes. With
    `whole_characters`, characters only partially covered by a span are kept.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts sharing an id are ordered deterministically.
    """
    texts = select_with_document_key(
        documents, text_or_empty().cast("binary").alias("text")
    )
    exact_duplicates = materialize_and_cleanup(
        _find_exact_duplicates(texts, window_size)
    )
    candidates = _runs_with_repeated_anchors(
        texts.join(exact_duplicates, DOCUMENT_KEY, "left_anti"), window_size
    )
    segments = _extract_segments(texts.join(candidates, DOCUMENT_KEY), window_size)
    segments = _assign_shard_keys(segments, window_size, shard_bytes)
    first_occurrences = materialize_and_cleanup(
        _find_first_occurrences(segments, window_size, shard_bytes)
    )

    @F.arrow_udf("struct<spans array<struct<start int, end int>>, kept binary>")
    def remove_repeats_udf(
        text: pa.Array, candidate_runs: pa.Array, first_runs: pa.Array
    ) -> pa.Array:
        return _remove_repeats_in_batch(
            text, candidate_runs, first_runs, window_size, whole_characters
        )

    rows = select_with_document_key(documents, whole_row()).join(
        candidates.union(exact_duplicates), DOCUMENT_KEY, "left"
    )
    rows = rows.join(first_occurrences, DOCUMENT_KEY, "left")
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return rows.select(
        "row", remove_repeats_udf(text, "runs", "firsts").alias("cut")
    ).select("row", "cut.*")


def remove_repeats(
    documents: DataFrame, window_size: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, preserving all rows and columns.

    Characters are never split. Text may become empty, and null text stays null.
    """
    repeats = find_repeats(documents, window_size, whole_characters=True)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept").cast("string"))
    return repeats.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_exact_duplicates(texts: DataFrame, window_size: int) -> DataFrame:
    """Return exact duplicates of earlier documents, each as a single run of windows."""
    digest = F.unhex(F.sha2("text", 256))
    num_windows = F.length("text") - window_size + 1
    digests = texts.select(
        *DOCUMENT_KEY, digest.alias("digest"), num_windows.alias("windows")
    )
    digests = materialize_and_cleanup(digests.filter("windows > 0"))
    key = F.struct(*DOCUMENT_KEY)
    earliest = digests.groupBy("digest").agg(F.min(key).alias("earliest"))
    run = F.struct(F.lit(0).alias("start"), "windows", F.lit(0).alias("lead"))
    return (
        digests.join(prepare_skew_join(earliest, ["digest"]), "digest")
        .filter(key != F.col("earliest"))
        .select(*DOCUMENT_KEY, F.array(run).alias("runs"))
        .distinct()
    )


def _runs_with_repeated_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    with materialize_temporarily(split_into_anchor_runs(texts, window_size)) as runs:
        repeated_anchors = materialize_and_cleanup(
            runs.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        by_document = runs.join(repeated_anchors, "anchor", "left_semi").groupBy(
            DOCUMENT_KEY
        )
        run = F.struct("start", "windows", "lead")
        return materialize_and_cleanup(
            by_document.agg(F.collect_set(run).alias("runs"))
        )


def _extract_segments(texts_with_runs: DataFrame, window_size: int) -> DataFrame:
    """Extract the byte segment covered by each run of windows."""

    def extract_from_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            all_runs = batch["runs"].flatten()
            all_rows = batch["runs"].value_parent_indices()
            for i in range(0, len(all_runs), _SEGMENTS_PER_BATCH):
                runs, rows = all_runs.slice(i, _SEGMENTS_PER_BATCH), all_rows.slice(
                    i, _SEGMENTS_PER_BATCH
                )
                starts = offsets[rows.to_numpy()] + runs.field("start").to_numpy()
                ends = starts + runs.field("windows").to_numpy() + window_size - 1
                segments = [
                    data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())
                ]
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in DOCUMENT_KEY}
                    | {
                        "start": runs.field("start"),
                        "lead": runs.field("lead"),
                        "piece": segments,
                    }
                )

    schema = "owner long, variant long, start int, lead int, piece binary"
    return texts_with_runs.mapInArrow(extract_from_batches, schema)


def _assign_shard_keys(
    segments: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Deduplicate segments and add a skew-resistant shard key, `core`, shared by identical windows.

    The initial key is the anchor hash. Boilerplate creates hot keys by repeating one anchor in many
    contexts. Those segments are split into narrower bands of windows, which share more bytes, until
    the context distinguishes them. A single-window band is keyed by the whole window, so the loop
    always terminates.
    """
    assigned = []
    band_width = count_anchor_offsets(window_size)
    while True:
        segments = materialize_and_cleanup(
            _deduplicate_segments(segments).withColumn(
                "core", _band_hash(window_size, band_width)
            )
        )
        bytes_per_key = segments.groupBy("core").agg(
            F.sum(F.length("piece")).alias("load")
        )
        hot_keys = materialize_and_cleanup(
            bytes_per_key.filter(F.col("load") > shard_bytes // 4).select("core")
        )
        if band_width == 1 or hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, assigned, segments)
        assigned.append(segments.join(hot_keys, "core", "left_anti"))
        band_width = max(1, band_width // 4)
        segments = _split_into_bands(
            segments.join(hot_keys, "core", "left_semi"), window_size, band_width
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(F.struct(*DOCUMENT_KEY, "start")).alias("earliest")
    return (
        segments.groupBy("piece", "lead")
        .agg(earliest)
        .select("earliest.*", "lead", "piece")
    )


def _band_hash(window_size: int, band_width: int) -> Column:
    """Hash the bytes shared by all windows whose anchor offsets fall in the segment's band."""
    anchor_offset = F.col("lead")
    band_min = anchor_offset - anchor_offset % band_width
    band_max = (
        F.least(band_min + band_width, F.lit(count_anchor_offsets(window_size))) - 1
    )
    return F.xxhash64(
        F.substring(
            "piece", anchor_offset - band_min + 1, window_size - (band_max - band_min)
        )
    )


def _split_into_bands(
    segments: DataFrame, window_size: int, band_width: int
) -> DataFrame:
    """Split segments wherever their windows' anchor offset crosses a multiple of `band_width`."""
    anchor_offset = F.col("lead")
    band_min = F.col("lowest")
    last_offset = anchor_offset - (F.length("piece") - window_size)
    bands = F.sequence(
        last_offset - last_offset % band_width, anchor_offset, F.lit(band_width)
    )
    new_offset = F.least(anchor_offset, band_min + band_width - 1)
    skipped = anchor_offset - new_offset
    size = window_size + new_offset - F.greatest(last_offset, band_min)
    return segments.withColumn("lowest", F.explode(bands)).select(
        *DOCUMENT_KEY,
        (F.col("start") + skipped).alias("start"),
        new_offset.alias("lead"),
        F.substring("piece", skipped + 1, size).alias("piece"),
    )


def _find_first_occurrences(
    segments: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return each document's runs of first-occurrence windows in the `firsts` column.

    Each task streams its sorted segments into shards, never splitting a `core` key across shards.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "core"):
            key_starts = find_run_starts(batch["core"].to_numpy())
            shard_starts = key_starts[
                find_run_starts(
                    flatten_bytes(batch["piece"])[1][key_starts] // shard_bytes
                )
            ]
            for start, end in pairwise([*shard_starts, len(batch)]):
                yield _find_first_occurrences_in_shard(batch[start:end], window_size)

    return (
        segments.drop("lead")
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(
            search_partition, "owner long, variant long, start int, windows int"
        )
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("start", "windows")).alias("firsts"))
    )


def _find_first_occurrences_in_shard(
    shard: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(shard["piece"])
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < window_size,
        dtype=np.int32,
    )
    segment_ids = np.repeat(np.arange(len(shard), dtype=np.int32), np.diff(offsets))[
        suffix_array
    ]
    is_window = suffix_array + window_size <= offsets[1:][segment_ids]
    suffix_array = suffix_array[is_window]
    group_ids = group_ids[is_window]
    segment_ids = segment_ids[is_window]

    keys = np.column_stack([shard[name].to_numpy() for name in DOCUMENT_KEY])
    keys, doc_indices = np.unique(keys, axis=0, return_inverse=True)
    shift = (doc_indices << 32) + shard["start"].to_numpy() - offsets[:-1]
    first_positions = np.sort(
        np.minimum.reduceat(
            shift[segment_ids] + suffix_array, find_run_starts(group_ids)
        )
    )
    run_starts = find_run_starts(first_positions - np.arange(len(first_positions)))
    owner, variant = keys[first_positions[run_starts] >> 32].T
    return pa.record_batch(
        {
            "owner": owner,
            "variant": variant,
            "start": (first_positions[run_starts] & 0xFFFFFFFF).astype(np.int32),
            "windows": np.diff(run_starts, append=len(first_positions)).astype(
                np.int32
            ),
        }
    )


def _remove_repeats_in_batch(
    texts: pa.Array,
    candidate_runs: pa.Array,
    first_runs: pa.Array,
    window_size: int,
    whole_characters: bool,
) -> pa.Array:
    """Return the removed spans and remaining bytes for each text in a batch."""
    data, offsets = flatten_bytes(texts)
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    for row, start, end in _find_duplicate_spans(
        candidate_runs, first_runs, window_size
    ):
        if whole_characters:
            start, end = _align_to_utf8_boundaries(
                data[offsets[row] : offsets[row + 1]], start, end
            )
        if start < end:
            spans[row].append((start, end))
    deduplicated = (
        _remove_spans(text.as_py(), removed) for text, removed in zip(texts, spans)
    )
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return pa.StructArray.from_arrays(
        [pa.array(spans, span_type), pa.array(deduplicated, pa.binary())],
        ["spans", "kept"],
    )


def _find_duplicate_spans(
    candidate_runs: pa.Array, first_runs: pa.Array, window_size: int
) -> list[list[int]]:
    """Merge candidate windows that are not first occurrences into maximal (row, start, end) spans."""
    candidate_bounds = _run_boundaries(candidate_runs)
    first_bounds = _run_boundaries(first_runs)
    bounds = np.unique(np.concatenate([*candidate_bounds, *first_bounds]))
    repeated = np.flatnonzero(
        _is_in_run(bounds, *candidate_bounds) & ~_is_in_run(bounds, *first_bounds)
    )
    if not len(repeated):
        return []
    starts = bounds[repeated]
    ends = bounds[repeated + 1] + window_size - 1
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    return np.column_stack(
        [starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
    ).tolist()


def _run_boundaries(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted run starts and sorted run ends, with the row index in the high 32 bits."""
    flat_runs = runs.flatten()
    starts = (runs.value_parent_indices().to_numpy() << 32) + flat_runs.field(
        "start"
    ).to_numpy()
    return np.sort(starts), np.sort(starts + flat_runs.field("windows").to_numpy())


def _is_in_run(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return starts.searchsorted(positions, "right") > ends.searchsorted(
        positions, "right"
    )


def _align_to_utf8_boundaries(
    text: np.ndarray, start: int, end: int
) -> tuple[int, int]:
    """Shrink a span until neither end falls on a UTF-8 continuation byte."""
    while start < end and text[start] >> 6 == 0b10:
        start += 1
    while start < end < len(text) and text[end] >> 6 == 0b10:
        end -= 1
    return start, end


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
