"""Constraint checks. Parquet enforces no constraints, so each check queries for violating rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.errors import ValidationError
from starforge.functions.logic import any_of
from starforge.operators.mutations import union_all
from starforge.operators.versions import CURRENT

MAX_ERROR_EXAMPLES = 5


def assert_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Run the named checks as one query and raise `ValidationError` with examples if any fail."""
    labelled_df = union_all(
        df.select(
            F.concat(F.lit(f"{rule}: "), F.to_json(F.struct("*"))).alias("problem")
        )
        for rule, df in violations.items()
    )
    examples = labelled_df.orderBy("problem").take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ValidationError("; ".join(row.problem for row in examples))


def find_primary_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return primary key values that are duplicated or contain a null, with their `row_count`."""
    has_null = any_of(F.col(name).isNull() for name in key_cols)
    counts_df = df.groupBy(*key_cols).agg(F.count("*").alias("row_count"))
    return counts_df.filter((F.col("row_count") > 1) | has_null)


def find_orphan_keys(
    child_df: DataFrame, key_col: str, parent_df: DataFrame
) -> DataFrame:
    """Return non-null foreign keys missing from the parent, with their `orphan_rows` count.

    The child is aggregated by key first, so a hot key reaches the join as one row.
    """
    counts_df = child_df.filter(F.col(key_col).isNotNull()).groupBy(key_col).count()
    orphans_df = counts_df.join(parent_df.select(key_col), key_col, "left_anti")
    return orphans_df.withColumnRenamed("count", "orphan_rows")


def find_row_differences(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return rows whose counts differ between two tables, with `left_rows` and `right_rows`."""
    counts_df = (
        _union_with_side(left_df, right_df)
        .groupBy(*left_df.columns)
        .agg(
            F.count_if(F.col("_side") > 0).alias("left_rows"),
            F.count_if(F.col("_side") < 0).alias("right_rows"),
        )
    )
    return counts_df.filter(F.col("left_rows") != F.col("right_rows"))


def find_checksum_mismatch(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return one row if two tables differ in row count or checksum, otherwise no rows.

    Unlike `find_row_differences`, it can't identify the rows, but it scans without shuffling them.
    """
    hashed_df = _union_with_side(left_df, right_df).select(
        "_side", F.xxhash64(*left_df.columns).alias("_hash")
    )
    # Duplicate rows cancel out in the XOR. The sum catches them, using 16 bits to avoid overflow.
    checksum_df = hashed_df.selectExpr(
        "sum(_side) AS surplus_rows",
        "bit_xor(_hash) AS hash_xor",
        "sum(_side * shiftright(_hash, 48)) AS hash_sum",
    )
    return checksum_df.filter("surplus_rows <> 0 OR hash_xor <> 0 OR hash_sum <> 0")


def audit_history(versions_df: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Count each member's versions, current versions, overlapping versions and gap days.

    `is_sound` is true for a history with one current version, no overlaps and no gaps. A range
    that ends before it starts covers no days. Versions are grouped by range first, and each range
    is then compared with its neighbours in date order rather than with every other range.
    """
    ranges_df = (
        versions_df.groupBy(*natural_key, "valid_from", "valid_until")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("status") == CURRENT).alias("current"),
        )
        .withColumn("covers", F.col("valid_from") <= F.col("valid_until"))
    )
    window = Window.partitionBy(*natural_key, "covers").orderBy(
        "valid_from", "valid_until"
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    days_since_prev_end = F.datediff(
        "valid_from", F.max("valid_until").over(preceding_window)
    )
    has_overlap = (
        (F.col("copies") > 1)
        | (days_since_prev_end <= 0)
        | (F.lead("valid_from").over(window) <= F.col("valid_until"))
    )
    audit_exprs = {
        "overlapping": _if_covering(has_overlap, F.col("copies")),
        "gap": _if_covering(days_since_prev_end > 1, days_since_prev_end - 1),
    }
    is_valid = (
        (F.col("current_versions") == 1)
        & (F.col("overlapping_versions") == 0)
        & (F.col("gap_days") == 0)
    )
    return (
        ranges_df.withColumns(audit_exprs)
        .groupBy(*natural_key)
        .agg(
            F.sum("copies").alias("versions"),
            F.sum("current").alias("current_versions"),
            F.sum("overlapping").alias("overlapping_versions"),
            F.sum("gap").alias("gap_days"),
        )
        .withColumn("is_sound", is_valid)
    )


def find_invalid_histories(
    versions_df: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Return the `audit_history` results for members that fail the audit."""
    return audit_history(versions_df, natural_key).filter("NOT is_sound")


def _if_covering(condition: Column, amount: Column) -> Column:
    return F.when(F.col("covers") & condition, amount).otherwise(0)


def _union_with_side(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.withColumn("_side", F.lit(1)).unionByName(
        right_df.withColumn("_side", F.lit(-1))
    )
