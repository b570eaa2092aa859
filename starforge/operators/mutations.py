"""DataFrame equivalents of SQL ALTER, UPDATE and REPLACE statements."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starforge.errors import SchemaMismatch
from starforge.operators.joins import shuffle_if_many_keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns by name to match `schema`.

    Missing or extra columns raise `SchemaMismatch` immediately. A failed cast, or a null in a
    NOT NULL column, fails the job that evaluates the result.
    """
    if sorted(df.columns) != sorted(schema.names):
        raise SchemaMismatch(f"Expected the columns {schema.names}, got {df.columns}")
    return df.selectExpr(
        *(_build_cast_expr(df.schema[field.name], field) for field in schema)
    )


def _build_cast_expr(actual: StructField, expected: StructField) -> str:
    name = expected.name
    data_type = expected.dataType.simpleString()
    expr = f"`{name}`"
    if actual.dataType != expected.dataType:
        error_expr = f"raise_error('{name} does not fit {data_type}')"
        expr = f"coalesce(try_cast({expr} AS {data_type}), if({expr} IS NULL, NULL, {error_expr}))"
    if actual.nullable and not expected.nullable:
        expr = f"coalesce({expr}, raise_error('{name} must not be null'))"
    return f"{expr} AS `{name}`"


def add_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns, backfilled from `defaults`. Existing columns keep their values."""
    return df.select(
        "*",
        *(
            value.alias(name)
            for name, value in defaults.items()
            if name not in df.columns
        ),
    )


def rename_and_cast_columns(
    df: DataFrame, renames: Mapping[str, str], types: Mapping[str, str]
) -> DataFrame:
    """Rename any columns that still have an old name, then cast the columns listed in `types`."""
    return df.withColumnsRenamed(dict(renames)).withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in types.items()}
    )


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Apply `updates` to rows matching `condition`. All expressions read the original values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def update_from(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Update matching target rows with the non-key columns of `source_df`, including nulls.

    `source_df` must have one row per key. No target rows are inserted or deleted.
    """
    update_cols = [name for name in source_df.columns if name not in key_cols]
    joined_df = target_df.join(
        source_df.select(*key_cols, F.struct(*update_cols).alias("_new")),
        list(key_cols),
        "left",
    )
    updates = {name: F.col("_new")[name] for name in update_cols}
    return update_where(joined_df, F.col("_new").isNotNull(), updates).select(
        *target_df.columns
    )


def upsert(
    target_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Replace the target rows whose key is in `changes_df` and insert the other changes."""
    unchanged_df = target_df.join(
        shuffle_if_many_keys(changes_df.select(*key_cols)), list(key_cols), "left_anti"
    )
    return unchanged_df.select(*target_df.columns).unionByName(
        changes_df.select(*target_df.columns)
    )


def sum_by(df: DataFrame, grain: Sequence[Column | str], *measures: str) -> DataFrame:
    """Sum `measures` at the given grain, keeping their column names."""
    return df.groupBy(*grain).agg(*(F.sum(name).alias(name) for name in measures))


def upsert_increments(
    target_df: DataFrame, increments_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add the non-key values of `increments_df` to matching target rows and insert new keys."""
    measures = [name for name in increments_df.columns if name not in key_cols]
    return sum_by(
        target_df.select(*increments_df.columns).union(increments_df),
        key_cols,
        *measures,
    )


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to `order_by`. Nulls sort first.

    This uses an aggregate rather than a window, so hot keys are partially aggregated in each
    task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_last.*")
        .select(*df.columns)
    )
