"""Exact level-wise (Apriori) frequent itemset mining for baskets of any size.

An occurrence pairs a basket with one frequent itemset it contains, as the columns `basket`,
`item_1`, `item_2`, ... with items in ascending order. Occurrences that differ only in their last
item are siblings in a prefix group, and joining two siblings extends the itemset by one item.
Infrequent itemsets are pruned before the next level (Agrawal and Srikant, 1994), so a basket's
subsets are never enumerated. MLlib's FP-growth isn't used because it collects all frequent items
and can't stop at a given size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialize

# Prefix groups up to this size are self-joined directly, which bounds the work per occurrence.
# Larger groups use candidate generation, which is also exact but avoids quadratic cost.
MAX_DIRECT_SIBLINGS = 256

# Spark ranks up to this many rows of a group inside each task, before the shuffle.
_PARTIAL_RANK_LIMIT = 1000


def find_frequent_itemsets(
    baskets_df: DataFrame,
    min_baskets: int,
    max_size: int,
    max_direct_siblings: int = MAX_DIRECT_SIBLINGS,
) -> list[DataFrame]:
    """Return the itemsets in at least `min_baskets` baskets, for each size from 1 to `max_size`.

    `baskets_df` must have distinct (basket, item) rows and is read several times. Each result has
    the columns `item_1` to `item_<size>` and `baskets`.
    """
    occurrences_df = baskets_df.toDF("basket", "item_1")
    levels = [_filter_by_support(occurrences_df, min_baskets)]
    has_large_groups = True
    while len(levels) < max_size:
        columns = occurrences_df.columns
        prefix_cols = columns[:-1]
        frequent_df = materialize(
            occurrences_df.join(levels[-1], columns[1:], "left_semi").select(*columns)
        )
        if has_large_groups:
            group_sizes_df = frequent_df.groupBy(*prefix_cols).agg(
                F.count("*").alias("siblings")
            )
            large_groups_df = materialize(
                group_sizes_df.filter(F.col("siblings") > max_direct_siblings)
            )
            has_large_groups = not large_groups_df.isEmpty()
        if has_large_groups:
            direct_df = _pair_siblings(
                frequent_df.join(large_groups_df, prefix_cols, "left_anti"), columns
            )
            large_group_rows_df = materialize(
                frequent_df.join(large_groups_df, prefix_cols)
            )
            candidates_df = _generate_candidates(
                large_group_rows_df, columns, min_baskets, max_direct_siblings
            )
            occurrences_df = direct_df.unionByName(
                _find_candidate_occurrences(
                    direct_df, candidates_df, large_group_rows_df, min_baskets
                )
            )
        else:
            occurrences_df = _pair_siblings(frequent_df, columns)
        levels.append(_filter_by_support(occurrences_df, min_baskets))
    return levels


def _filter_by_support(occurrences_df: DataFrame, min_baskets: int) -> DataFrame:
    support_df = occurrences_df.groupBy(*occurrences_df.columns[1:]).agg(
        F.count("*").alias("baskets")
    )
    return materialize(support_df.filter(F.col("baskets") >= min_baskets))


def _pair_siblings(
    left_df: DataFrame, columns: Sequence[str], right_df: DataFrame | None = None
) -> DataFrame:
    """Extend each occurrence with the last item of each later sibling, within its tile if any."""
    *prefix_cols, last_col = columns
    next_col = f"item_{len(columns)}"
    join_keys = prefix_cols if right_df is None else [*prefix_cols, "tile"]
    siblings_df = (left_df if right_df is None else right_df).select(
        *join_keys, F.col(last_col).alias(next_col)
    )
    return (
        left_df.join(siblings_df, join_keys)
        .filter(F.col(last_col) < F.col(next_col))
        .select(*columns, next_col)
    )


def _generate_candidates(
    large_group_rows_df: DataFrame,
    columns: Sequence[str],
    min_baskets: int,
    tile_size: int,
) -> DataFrame:
    """Generate every itemset that could be frequent from large prefix groups alone.

    Such an itemset occurs in at least `min_baskets` groups, so it is still found when each parent
    itemset skips fewer than that many of its largest groups (prefix filtering; Chaudhuri et al.,
    2006). The largest baskets thus generate no pairs. The rest are tiled to spread across tasks.
    """
    size_window = Window.partitionBy(*columns[1:]).orderBy(F.desc("siblings"), "basket")
    skipped_df = large_group_rows_df.withColumn(
        "rank", F.row_number().over(size_window)
    ).filter(F.col("rank") < min(min_baskets, _PARTIAL_RANK_LIMIT))
    remaining_df = large_group_rows_df.join(skipped_df, list(columns), "left_anti")
    num_tiles = F.ceil(F.col("siblings") / tile_size)
    replicated_df = remaining_df.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted_df = remaining_df.withColumn(
        "tile", F.pmod(F.xxhash64(columns[-1]), num_tiles)
    )
    return _pair_siblings(replicated_df, columns, salted_df).drop("basket")


def _find_candidate_occurrences(
    direct_df: DataFrame,
    candidates_df: DataFrame,
    large_group_rows_df: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Return all occurrences in large prefix groups of itemsets that can still reach `min_baskets`.

    Each itemset is checked only against the baskets of its less frequent parent itemset.
    """
    *shared_cols, last_col, next_col = item_cols = candidates_df.columns
    support_df = (
        direct_df.unionByName(candidates_df, allowMissingColumns=True)
        .groupBy(*item_cols)
        .agg(F.count("basket").alias("seen"))
    )
    parent_counts_df = large_group_rows_df.groupBy(*shared_cols, last_col).count()
    for item_col in (last_col, next_col):
        parent_support_df = parent_counts_df.toDF(
            *shared_cols, item_col, f"{item_col}_reach"
        )
        support_df = support_df.join(parent_support_df, [*shared_cols, item_col])
    last_is_rarer = F.col(f"{last_col}_reach") <= F.col(f"{next_col}_reach")
    probes_df = support_df.filter(
        F.col("seen") + F.least(f"{last_col}_reach", f"{next_col}_reach") >= min_baskets
    ).withColumns(
        {
            "rarer": F.when(last_is_rarer, F.col(last_col)).otherwise(F.col(next_col)),
            "other": F.when(last_is_rarer, F.col(next_col)).otherwise(F.col(last_col)),
        }
    )
    basket_items_df = large_group_rows_df.select("basket", *shared_cols, last_col)
    return (
        probes_df.join(
            basket_items_df.withColumnRenamed(last_col, "rarer"),
            [*shared_cols, "rarer"],
        )
        .join(
            basket_items_df.withColumnRenamed(last_col, "other"),
            ["basket", *shared_cols, "other"],
            "left_semi",
        )
        .select("basket", *item_cols)
    )
