"""Bloom and range filters that prune rows irrelevant to a batch before a shuffle.

Both filters use bounded space regardless of batch size. They may return a few false positives,
always with all rows for that key, but never false negatives.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import (
    TINY_BYTES,
    prepare_skew_join,
    is_broadcastable,
    get_source_bytes,
)

# Maximum 64-bit words per Bloom filter. The false positive rate is 1% at 20 million values.
BLOOM_WORDS = 1 << 22
_BITS_PER_VALUE = 3
# Each broadcast row has several words of overhead, so pack the words into at most this many rows.
BLOOM_FILTER_ROWS = 1 << 16
# Number of values per additional word in each filter row.
_VALUES_PER_WIDTH = 4 * BLOOM_FILTER_ROWS
# Approximate minimum size of a batch row in a shuffle.
_SHUFFLED_ROW_BYTES = 16

# Maximum ranges per scan, and the approximate number of id prefix groups they are chosen from.
# With more ranges, Spark's generated code for the scan becomes too large for the JVM to compile.
SCAN_RANGES = 8
_PREFIX_GROUPS = 1024
_PREFIX_LENGTHS = (*range(1, 13), 14, 16, 20, 24, 32)

RowFilter = Callable[[DataFrame], DataFrame]


def batch_size(batch: DataFrame) -> int:
    """Return the row count used to size filters, or 0 if the smallest filter is sufficient."""
    return 0 if get_source_bytes(batch) <= TINY_BYTES else batch.count()


def bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], size: int | None = None
) -> DataFrame:
    """Return the rows that pass a Bloom filter built from `keys_df`. Key types must match.

    The filter is a table with one row per populated block of words. Blocks widen with the batch
    `size`, so a small batch gives a small broadcast and a large one uses about two bytes per value.
    """
    return split_by_bloom_filter(df, keys_df, on, size)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], size: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that pass `bloom_filter` and rows that don't."""
    size = batch_size(keys_df) if size is None else size
    words_per_block = min(
        size // _VALUES_PER_WIDTH + 1, BLOOM_WORDS // BLOOM_FILTER_ROWS
    )
    hash_expr = f"xxhash64({', '.join(on)})"
    block_index = f"pmod(shiftright({hash_expr}, 48), {BLOOM_FILTER_ROWS})"
    word_index = f"CAST(shiftright({hash_expr}, 24) & {(1 << 24) - 1} AS INT) % {words_per_block}"
    bit_positions = (
        f"CAST(shiftright({hash_expr}, {6 * n}) & 63 AS INT)"
        for n in range(_BITS_PER_VALUE)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    hashed_df = keys_df.selectExpr(
        f"{block_index} AS _block", f"{word_index} AS _word", f"{bitmask} AS _bits"
    )
    word_exprs = ", ".join(
        f"bit_or(if(_word = {i}, _bits, 0L))" for i in range(words_per_block)
    )
    bloom_df = F.broadcast(
        hashed_df.groupBy("_block").agg(F.expr(f"array({word_exprs}) AS _words"))
    )
    might_contain = F.expr(
        f"{block_index} = _block AND ({bitmask}) & ~_words[{word_index}] = 0"
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join `df` to `keys_df`, shuffling at most the matching rows and a few false positives."""
    join_keys_df = prepare_skew_join(keys_df.select(*on), on)
    size = batch_size(keys_df)
    if size <= BLOOM_FILTER_ROWS and is_broadcastable(join_keys_df):
        return df.join(F.broadcast(join_keys_df), list(on), "left_semi")
    # Use a sort-merge join: a hash table would have to hold any number of duplicate keys.
    return bloom_filter(df, join_keys_df, on, size).join(
        join_keys_df.hint("merge"), list(on), "left_semi"
    )


def for_batch(
    members_df: DataFrame, batch: DataFrame, on: Sequence[str], size: int | None = None
) -> DataFrame:
    """Bloom-filter `members_df` by the batch's keys, unless broadcastable or no larger than `batch`.

    Callers that know the `batch_size`, or a bound on it, can pass it as `size` to avoid a count.
    """
    if is_broadcastable(members_df):
        return members_df
    size = batch_size(batch) if size is None else size
    is_batch_larger = get_source_bytes(members_df) <= size * _SHUFFLED_ROW_BYTES
    return members_df if is_batch_larger else bloom_filter(members_df, batch, on, size)


def build_id_filter(
    keys_df: DataFrame, id_col: str, with_null: bool = False
) -> RowFilter:
    """Build a filter for the string ids in `keys_df`: a scan range predicate, then `bloom_filter`.

    Nulls are matched like any other id only if `with_null` is set.
    """
    in_range, size = build_id_range_predicate(keys_df, id_col), 0
    if get_source_bytes(keys_df) > TINY_BYTES:
        size = keys_df.agg(F.approx_count_distinct(id_col, 0.1)).first()[0]
    if with_null:
        in_range |= F.isnull(id_col)
    return lambda df: bloom_filter(df.filter(in_range), keys_df, [id_col], size)


def build_id_range_predicate(keys_df: DataFrame, id_col: str) -> Column:
    """Build a range predicate that covers the string ids in `keys_df`, excluding the widest gaps.

    If ids increase over time, a scan skips the files in those gaps, even if one id is years old.
    """
    ids_df = keys_df.select(id_col).dropna()
    # Estimate prefix cardinality by hashing into one bucket per target group and sampling 64
    # buckets. At the target cardinality about 40 are filled. Several times faster than a sketch.
    bucket_exprs = (
        f"pmod(hash(left({id_col}, {n})), {_PREFIX_GROUPS}) AS _{n}"
        for n in _PREFIX_LENGTHS
    )
    occupancy_exprs = (
        f"bit_count(bit_or(if(_{n} < 64, shiftleft(1L, _{n}), 0L)))"
        for n in _PREFIX_LENGTHS
    )
    occupancy_by_length = zip(
        _PREFIX_LENGTHS,
        ids_df.selectExpr(*bucket_exprs).selectExpr(*occupancy_exprs).first(),
        strict=True,
    )
    prefix_length = max(
        (n for n, count in occupancy_by_length if (count or 0) <= 40), default=0
    )
    bounds_df = ids_df.groupBy(F.substring(id_col, 1, prefix_length)).agg(
        F.min(id_col), F.max(id_col)
    )
    bounds = sorted((low, high) for _, low, high in bounds_df.collect())
    if not bounds:
        return F.lit(False)
    gaps = {
        i: _lexicographic_position(bounds[i][0])
        - _lexicographic_position(bounds[i - 1][1])
        for i in range(1, len(bounds))
    }
    split_points = sorted(sorted(gaps, key=gaps.get, reverse=True)[: SCAN_RANGES - 1])
    ranges = (
        (bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise([0, *split_points, len(bounds)])
    )
    return F.expr(
        " OR ".join(
            f"{id_col} >= {_sql_string_literal(low)} AND {id_col} <= {_sql_string_literal(high)}"
            for low, high in ranges
        )
    )


def _lexicographic_position(text: str) -> int:
    """Map a string's leading bytes to an integer that preserves lexicographic order."""
    width = _PREFIX_LENGTHS[-1]
    return int.from_bytes(text.encode()[:width].ljust(width, b"\0"))


def _sql_string_literal(value: str) -> str:
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
