"""Date validity intervals (spans) and temporal joins over them.

A span runs from `since` (inclusive) to `until` (exclusive). A null leaves that end unbounded. The
spans of one key never overlap, so a key has at most one row per day, however often it is updated.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.favourites import split_by_hot_keys
from starforge.operators.joins import (
    broadcast_if_small,
    prepare_skew_join,
    shuffle_if_large,
)

# Members with more spans than this are split into time buckets for point-in-time joins.
SPAN_SPLIT_THRESHOLD = 8


def states_to_spans(states_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Convert states to spans by setting `until` to the `since` of the key's next state."""
    window = Window.partitionBy(*key_cols).orderBy("since")
    return states_df.withColumn("until", F.lead("since").over(window))


def unbound_first_span(spans_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Set `since` to null on each key's first span so that it covers all earlier dates."""
    is_after_first = (
        F.row_number().over(Window.partitionBy(*key_cols).orderBy("since")) > 1
    )
    return spans_df.withColumn("since", F.when(is_after_first, F.col("since")))


def intersect_spans(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join two tables and intersect their spans. A table without spans is always valid."""
    right_df = prepare_skew_join(right_df, on)
    if "since" not in left_df.columns or "since" not in right_df.columns:
        return left_df.join(right_df, list(on))
    renamed_df = right_df.withColumnsRenamed({"since": "_since", "until": "_until"})
    intersection = {
        "since": F.greatest("since", "_since"),
        "until": F.least("until", "_until"),
    }
    return (
        left_df.join(renamed_df, list(on))
        .withColumns(intersection)
        .filter("(since < until) IS NOT FALSE")
        .drop("_since", "_until")
    )


def prune_spans_before(spans_df: DataFrame, cutoff: date) -> DataFrame:
    """Drop spans entirely before `cutoff`. The span that covers it gets an unbounded start."""
    new_since = F.expr(f"CASE WHEN since > DATE '{cutoff}' THEN since END")
    return spans_df.filter(f"(until > DATE '{cutoff}') IS NOT FALSE").withColumn(
        "since", new_since
    )


def point_in_time_join(
    df: DataFrame,
    members_df: DataFrame,
    on: Sequence[str],
    date_col: str,
    split_busy: bool = True,
    hot_members_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join each row to its member, as of `date_col` if the members have spans.

    A row with a null date matches the member's earliest span.

    This is an equi-join with the span as a residual condition. A hot key that changes daily would
    compare each of its rows with hundreds of spans, all in one partition, so members with many
    spans are also joined on a time bucket. Callers with few spans or few rows per member can skip
    that work by disabling `split_busy`.

    Rows that match `hot_members_df`, a subset of the members, use a broadcast join with no shuffle.
    """
    if hot_members_df is None:
        return _point_in_time_join(
            df, members_df, on, date_col, split_busy, shuffle_if_large
        )
    hot_df, cold_df = split_by_hot_keys(df, hot_members_df, on)
    hot_joined_df = _point_in_time_join(
        hot_df, hot_members_df, on, date_col, split_busy, F.broadcast
    )
    return hot_joined_df.unionByName(
        point_in_time_join(cold_df, members_df, on, date_col, split_busy)
    )


def _point_in_time_join(
    df: DataFrame,
    members_df: DataFrame,
    on: Sequence[str],
    date_col: str,
    split_busy: bool,
    apply_hint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    members_df = prepare_skew_join(members_df, on)
    if "since" not in members_df.columns:
        return df.join(apply_hint(members_df), list(on), "left")
    if split_busy:
        df, members_df = _with_time_buckets(df, members_df, list(on), date_col)
        on = [*on, "_period"]
    key_aliases = {name: f"_member_{name}" for name in on}
    conditions = [
        *(f"{name} = {alias}" for name, alias in key_aliases.items()),
        f"(since IS NULL OR since <= {date_col})",
        f"({date_col} < until) IS NOT FALSE",
    ]
    members_df = apply_hint(members_df.withColumnsRenamed(key_aliases))
    joined_df = df.join(members_df, F.expr(" AND ".join(conditions)), "left")
    return joined_df.drop(*key_aliases.values(), "since", "until", "_period")


def _with_time_buckets(
    df: DataFrame, members_df: DataFrame, on: list[str], date_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add a `_period` time bucket to each row and replicate each span to the buckets it overlaps.

    A member above `SPAN_SPLIT_THRESHOLD` gets as many equal-width buckets as it has spans, which
    at most doubles its rows. Every other member has only bucket 0.
    """
    span_stats_df = broadcast_if_small(
        members_df.groupBy(*on)
        .agg(F.count("*"), F.min("until"), F.max("since"))
        .toDF(*on, "_spans", "_from", "_to")
        .filter(F.col("_spans") > SPAN_SPLIT_THRESHOLD)
        .transform(prepare_skew_join, on)
    )

    def get_bucket(date_expr: str) -> Column:
        day_offset = f"datediff(least(greatest({date_expr}, _from), _to), _from)"
        return F.expr(
            f"coalesce({day_offset} * _spans DIV (datediff(_to, _from) + 1), 0)"
        )

    def with_bucket(input_df: DataFrame, bucket: Column) -> DataFrame:
        return input_df.join(span_stats_df, on, "left").select(
            *input_df.columns, bucket.alias("_period")
        )

    span_buckets = F.explode(
        F.sequence(get_bucket("since"), get_bucket("coalesce(until, _to)"))
    )
    return with_bucket(df, get_bucket(date_col)), with_bucket(members_df, span_buckets)
