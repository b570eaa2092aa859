"""Hot key selection for dimensions that are too large to broadcast in full.

A few products account for most line items. Broadcasting just those products means only the
remaining lines need a shuffle join. The selection affects a row's join strategy, never its result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import (
    MAX_BROADCAST_KEYS,
    get_broadcast_threshold,
    is_broadcastable,
)
from starforge.operators.sieves import batch_size
from starforge.session import Materializer, materialize

# Approximate size of a broadcast row, excluding its strings.
_ROW_BYTES = 64
# Per row of broadcast capacity: the input rows needed to justify it, and the rows to sample.
_MIN_ROWS = 4
_SAMPLED_ROWS = 16


def select_hot_members(
    members_df: DataFrame,
    df: DataFrame,
    on: Sequence[str],
    materializer: Materializer = materialize,
) -> DataFrame | None:
    """Return the members most referenced in a sample of `df`, up to Spark's broadcast threshold.

    A key's members are either all included or all excluded. Returns None if there is no benefit:
    the whole table can be broadcast, nothing can be broadcast, or `df` has too few rows.
    """
    max_rows = min(
        get_broadcast_threshold(members_df.sparkSession) // _ROW_BYTES,
        MAX_BROADCAST_KEYS,
    )
    if (
        max_rows <= 0
        or is_broadcastable(members_df)
        or (row_count := batch_size(df)) < _MIN_ROWS * max_rows
    ):
        return None
    order_by = [F.desc("_uses"), *on]
    sample_df = df.select(*on).sample(
        min(_SAMPLED_ROWS * max_rows / row_count, 1.0), seed=0
    )
    key_counts_df = (
        sample_df.groupBy(*on)
        .agg(F.count("*").alias("_uses"))
        .orderBy(*order_by)
        .limit(max_rows)
    )
    # Take one row more than fits, so a key truncated by the limit is filtered out below.
    ranked_df = (
        members_df.join(F.broadcast(key_counts_df), list(on))
        .orderBy(*order_by)
        .limit(max_rows + 1)
    )
    string_cols = (
        name for name, data_type in members_df.dtypes if data_type == "string"
    )
    cumulative_bytes = F.sum(
        F.octet_length(F.concat_ws("", *string_cols)) + _ROW_BYTES
    ).over(Window.orderBy(*order_by))
    hot_members_df = ranked_df.withColumn("_taken", cumulative_bytes).filter(
        F.col("_taken") <= max_rows * _ROW_BYTES
    )
    return materializer(hot_members_df.select(*members_df.columns))


def split_by_hot_keys(
    df: DataFrame, hot_members_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that match `hot_members_df` and rows that don't, without a shuffle."""
    hot_keys_df = F.broadcast(hot_members_df.select(*on))
    return df.join(hot_keys_df, list(on), "left_semi"), df.join(
        hot_keys_df, list(on), "left_anti"
    )
