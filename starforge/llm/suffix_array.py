"""Per-shard suffix array (SA-IS) and permuted longest common prefix (PLCP) array construction.

Based on Nong, Zhang and Chan (2009) and Kärkkäinen, Manzini and Puglisi (2009). Their sequential
scans are vectorized with NumPy: each step processes all the slots that are already filled.
"""

import numpy as np

from starforge.llm.arrays import pack_eight_grams

_PENDING = -1
# Position 0 has no predecessor, so a slot that holds it induces nothing.
_IDLE = 0
_MAX_STEP = 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the bytes in `data`, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = data.astype(np.int32) + 1
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, in text order.

    Only irreducible values, where the two suffixes are preceded by different bytes, are computed
    by comparison. Every other value is one less than the value at the previous text position.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    predecessor = np.full(size, size, np.int32)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    prev_byte = np.append(np.int16(-1), data)
    prev_byte[size] = -2
    active = np.flatnonzero(prev_byte[:size] != prev_byte[predecessor])
    grams = pack_eight_grams(data)
    match_end = positions.copy()
    matched = 0
    while len(active):
        suffix_pos = active + matched
        predecessor_pos = predecessor[active] + matched
        difference = grams[suffix_pos] ^ grams[predecessor_pos]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        equal_bytes = np.minimum(
            equal_bytes, size - np.maximum(suffix_pos, predecessor_pos)
        )
        match_end[active] = suffix_pos + equal_bytes
        active = active[equal_bytes == 8]
        matched = matched + 8
    return np.maximum.accumulate(match_end) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a sequence terminated by a unique zero sentinel."""
    bucket_sizes = np.bincount(symbols)
    if bucket_sizes.max() == 1:
        return np.argsort(symbols).astype(np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    order = _induced_sort(
        symbols,
        bucket_sizes,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions])],
    )
    lms_indices = np.cumsum(is_lms, dtype=np.int32) - 1
    ranks = _rank_lms_substrings(
        symbols, lms_positions, lms_indices[order[is_lms[order]]]
    )
    return _induced_sort(
        symbols, bucket_sizes, is_s_type, lms_positions[_sort_suffixes(ranks)]
    )


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run takes the type of its last position."""
    ends = np.flatnonzero(symbols[1:] != symbols[:-1])
    return np.append(
        np.repeat(symbols[ends] < symbols[ends + 1], np.diff(ends, prepend=-1)), True
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the leftmost S-type (LMS) substrings, giving equal substrings the same rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order]
    differs = np.append(False, lengths[1:] != lengths[:-1])
    tied, offset = np.flatnonzero(~differs)[1:], 0
    while len(tied):
        mismatch = symbols[starts[tied] + offset] != symbols[starts[tied - 1] + offset]
        differs[tied[mismatch]] = True
        tied = tied[~mismatch & (lengths[tied] > offset)]
        offset = offset + 1
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(differs)
    return ranks


def _induced_sort(
    symbols: np.ndarray,
    bucket_sizes: np.ndarray,
    is_s_type: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Induce the order of L-type suffixes, then S-type suffixes, from the sorted LMS positions."""
    bucket_ends = np.cumsum(bucket_sizes)
    l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [l_type_counts, bucket_sizes - l_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)
    order = np.where(is_s_slot, np.int32(_IDLE), np.int32(_PENDING))

    buckets = symbols[sorted_lms]
    cumulative_lms_counts = np.cumsum(np.bincount(buckets, minlength=len(bucket_sizes)))
    order[
        (bucket_ends - cumulative_lms_counts)[buckets] + np.arange(len(sorted_lms))
    ] = sorted_lms
    _run_induction_pass(
        order, bucket_ends - bucket_sizes, np.where(is_s_type, -1, symbols)
    )

    order[1:][is_s_slot[1:]] = _PENDING
    _run_induction_pass(
        order[::-1], len(symbols) - bucket_ends, np.where(is_s_type, symbols, -1)
    )
    return order


def _run_induction_pass(
    order: np.ndarray, bucket_heads: np.ndarray, bucket_ids: np.ndarray
) -> None:
    """Scan `order` and, for each suffix i, insert suffix i - 1 in the next free slot of its bucket.

    Suffixes with a bucket id of -1 are not inserted in this pass.
    """
    prev_bucket_ids = np.append(np.int32(-1), bucket_ids[:-1])
    offsets = np.arange(min(len(order), _MAX_STEP))
    cursor, batch_size = 0, 64
    while cursor < len(order):
        batch = order[cursor : cursor + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _PENDING:
            batch = batch[:min_index]
        cursor = cursor + len(batch)
        batch_size = min(2 * len(batch) + 64, _MAX_STEP)

        buckets = prev_bucket_ids.take(batch)
        (selected,) = (buckets >= 0).nonzero()
        if len(selected):
            sort_keys = buckets[selected].astype(np.int64) << 32 | selected
            sort_keys.sort()
            buckets = sort_keys >> 32
            slots = (
                bucket_heads[buckets]
                + offsets[: len(selected)]
                - buckets.searchsorted(buckets)
            )
            order[slots] = batch[sort_keys & 0xFFFFFFFF] - 1
            np.add.at(bucket_heads, buckets, 1)
