"""SCD Type 2 history: every change to a member's tracked columns starts a new version.

A version is valid from `valid_from` through `valid_until`, inclusive. The latest version of a
member is current and ends on `OPEN_END`. Comparisons are exact and null-safe.

Windows in this module process at most one row per member and day or date range, so their size is
bounded by the number of dates rather than by the number of updates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starforge.functions.logic import any_of
from starforge.operators.joins import prepare_skew_join
from starforge.operators.mutations import update_where

# Start date of initial versions, end date of current versions, and the two `status` values.
FIRST_DAY = date(2013, 1, 1)
OPEN_END = date(2030, 1, 1)
CURRENT = "C"
CLOSED = "N"
VALIDITY_COLUMNS = ("valid_from", "valid_until", "status")


def create_initial_versions(
    members_df: DataFrame, valid_from: date = FIRST_DAY
) -> DataFrame:
    """Initialize each row as the first and current version of its member."""
    return members_df.withColumns(
        {
            "version_no": F.lit(1),
            "valid_from": F.lit(valid_from),
            "valid_until": F.lit(OPEN_END),
            "status": F.lit(CURRENT),
        }
    )


def build_history(
    states_df: DataFrame, natural_key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build the full version history from each member's historical states.

    `states_df` has one row per member and `since` date, which is null for the initial state.
    """
    window = Window.partitionBy(*natural_key).orderBy("since")
    version_exprs = {
        "version_no": F.row_number().over(window),
        "valid_from": F.coalesce("since", F.lit(FIRST_DAY)),
        **_expiry_columns(F.lead("since").over(window)),
    }
    return (
        _drop_unchanged_states(states_df, tracked_cols, window)
        .withColumns(version_exprs)
        .drop("since", "until")
    )


def join_current_version(
    states_df: DataFrame, dimension_df: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Join each state to its member's `current` version as a struct, null for a new member."""
    current_df = dimension_df.filter(f"status = '{CURRENT}'").selectExpr(
        *natural_key, "struct(*) AS current"
    )
    return states_df.join(current_df, list(natural_key), "left")


def differs_from_current(tracked_cols: Sequence[str]) -> Column:
    """Build a predicate matching new or changed members in the output of `join_current_version`."""
    is_unchanged = " AND ".join(f"{name} <=> current.{name}" for name in tracked_cols)
    return F.expr(f"current IS NULL OR NOT ({is_unchanged})")


def extend_history(
    states_df: DataFrame, natural_key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Convert state spans from `join_current_version` into the versions after the current one.

    A state that differs from the previous one becomes a version. Earlier history is not rewritten,
    so a state takes effect no earlier than the start of its member's current version. A member's
    first new version holds the version it expires in the `closed` column.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(natural_key)} ORDER BY since)"
    new_values = f"struct({', '.join(tracked_cols)})"
    current_values = f"if(current IS NULL, NULL, struct({', '.join(f'current.{name}' for name in tracked_cols)}))"
    changes_df = (
        states_df.filter("(until <= current.valid_from) IS NOT TRUE")
        .selectExpr(
            "*",
            f"{new_values} <=> coalesce(lag({new_values}) {over_clause}, {current_values}) AS _same",
        )
        .filter("NOT _same")
    )
    valid_from = F.expr(
        f"coalesce(greatest(since, current.valid_from), DATE '{FIRST_DAY}')"
    )
    row_number = F.expr(f"row_number() {over_clause}")
    closed_version = F.col("current")
    for name, value in _expiry_columns(valid_from).items():
        closed_version = closed_version.withField(name, value)
    version_exprs = {
        "version_no": F.expr("coalesce(current.version_no, 0)") + row_number,
        "valid_from": valid_from,
        **_expiry_columns(F.expr(f"lead(since) {over_clause}")),
        "closed": F.when(row_number == 1, closed_version),
    }
    return changes_df.withColumns(version_exprs).drop(
        "_same", "current", "since", "until"
    )


def include_closed_versions(
    versions_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert: the new versions, plus each `closed` version as a separate row."""
    new_fields, closed_fields = (
        ", ".join(prefix + name for name in columns) for prefix in ("", "closed.")
    )
    versions_array = f"array(struct({new_fields}), if(closed IS NULL, NULL, struct({closed_fields})))"
    return versions_df.selectExpr(f"inline(array_compact({versions_array}))")


def expire_superseded(
    versions_df: DataFrame, natural_key: Sequence[str], key_col: str
) -> DataFrame:
    """Expire every current version that has a successor. Closed versions are unchanged.

    Among versions with the same start date, the one with the highest `key_col` is the latest; the
    others get an empty range, with `valid_until` before `valid_from`.
    """
    window = Window.partitionBy(*natural_key).orderBy("valid_from")
    start_dates_df = (
        versions_df.groupBy(*natural_key, "valid_from")
        .agg(F.max(key_col).alias("_last_key"))
        .withColumn("_next_day", F.lead("valid_from").over(window))
    )
    is_last_of_day = F.col(key_col) == F.col("_last_key")
    successor_start = F.when(is_last_of_day, F.col("_next_day")).otherwise(
        F.col("valid_from")
    )
    is_superseded = successor_start.isNotNull() & (F.col("status") == CURRENT)
    joined_df = versions_df.join(start_dates_df, [*natural_key, "valid_from"], "left")
    return update_where(
        joined_df, is_superseded, _expiry_columns(successor_start)
    ).select(*versions_df.columns)


def validity_to_spans(dimension_df: DataFrame) -> DataFrame:
    """Replace the validity columns with the span of business dates that each version covers.

    The first version also covers all earlier dates and the current version all later dates,
    so every date matches exactly one version.
    """
    span_exprs = {
        "since": F.when(F.col("version_no") > 1, F.col("valid_from")),
        "until": F.when(F.col("status") == CLOSED, F.date_add("valid_until", 1)),
    }
    return dimension_df.withColumns(span_exprs).drop(*VALIDITY_COLUMNS)


def compare_members(
    old_df: DataFrame,
    new_df: DataFrame,
    natural_key: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """List the members that are `new`, `missing` or `changed`, with old and new tracked values."""
    before_df = old_df.select(*natural_key, F.struct(*tracked_cols).alias("old"))
    after_df = new_df.select(*natural_key, F.struct(*tracked_cols).alias("new"))
    change_type = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "missing")
        .otherwise("changed")
    )
    value_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in tracked_cols
        for side in ("old", "new")
    )
    return (
        before_df.join(after_df, list(natural_key), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(*natural_key, change_type.alias("change_type"), *value_cols)
    )


def find_unseen_values(
    df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows with a value that is missing from the same column of `reference_df`.

    Each column gets a `<column>_unseen` flag. Nulls are never flagged, and unlike SQL's NOT IN, a
    null in `reference_df` doesn't suppress results.
    """
    flagged_df = df
    for name in columns:
        seen_df = reference_df.select(name).distinct().withColumn("_seen", F.lit(True))
        is_unseen = F.col(name).isNotNull() & F.col("_seen").isNull()
        joined_df = flagged_df.join(prepare_skew_join(seen_df, [name]), name, "left")
        flagged_df = joined_df.withColumn(f"{name}_unseen", is_unseen).drop("_seen")
    flags = [F.col(f"{name}_unseen") for name in columns]
    return flagged_df.filter(any_of(flags)).select(*df.columns, *flags)


def _drop_unchanged_states(
    df: DataFrame, tracked_cols: Sequence[str], window: WindowSpec
) -> DataFrame:
    values = F.struct(*tracked_cols)
    is_unchanged = values.eqNullSafe(F.lag(values).over(window))
    return df.withColumn("_same", is_unchanged).filter(~F.col("_same")).drop("_same")


def _expiry_columns(successor_start: Column) -> dict[str, Column]:
    return {
        "valid_until": F.coalesce(F.date_sub(successor_start, 1), F.lit(OPEN_END)),
        "status": F.when(successor_start.isNull(), CURRENT).otherwise(CLOSED),
    }
