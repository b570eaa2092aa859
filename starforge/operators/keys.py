"""Surrogate key and row number assignment without moving a table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialize

# Maximum parallelism of key assignment. Do not tune this: the generated keys depend on it.
KEY_BUCKETS = 8192


def assign_surrogate_keys(
    members_df: DataFrame,
    key_col: str,
    identity_cols: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Assign each row a positive surrogate key above all keys in `existing_df`, in one shuffle.

    Rows are bucketed by a hash of `identity_cols`, which must be unique, and each bucket's keys
    increase by the number of buckets. Keys are deterministic regardless of row order, partitioning
    or task retries. They may have gaps.
    """
    bucket_window = Window.partitionBy("_lane").orderBy(*identity_cols)
    row_index = F.row_number().over(bucket_window).cast("bigint") - 1
    return (
        members_df.withColumn(
            "_lane", F.pmod(F.xxhash64(*identity_cols), F.lit(KEY_BUCKETS))
        )
        .withColumn(
            key_col,
            row_index * KEY_BUCKETS
            + F.col("_lane")
            + 1
            + get_max_key(existing_df, key_col),
        )
        .drop("_lane")
    )


def assign_consecutive_keys(
    members_df: DataFrame,
    key_col: str,
    identity_cols: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Like `assign_surrogate_keys`, but gapless and ordered by `identity_cols`. Requires a sort."""
    numbered_df = number_rows(members_df, key_col, identity_cols)
    return numbered_df.withColumn(
        key_col, F.col(key_col) + get_max_key(existing_df, key_col)
    )


def get_max_key(existing_df: DataFrame | None, key_col: str) -> int:
    """Return the highest key assigned so far, or 0 if there is none."""
    return 0 if existing_df is None else existing_df.agg(F.max(key_col)).first()[0] or 0


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign global row numbers from 1, sorted by `order_by`, which must have no ties.

    Rows are range-partitioned, sorted and materialized with consecutive ids in each partition.
    The per-partition row counts then determine the offset to add to each partition's ids.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    rows_before = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = rows_before + 1 - first_id
        rows_before += row_count
    offset = F.lit(offsets).cast("array<bigint>")[F.col("_part")]
    return sorted_df.withColumn(output_col, F.col("_id") + offset).drop("_part", "_id")
