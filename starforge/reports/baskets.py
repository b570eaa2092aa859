"""Best sellers and market basket analysis. A basket is the set of distinct products in one sale."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import find_connected_components
from starforge.operators.itemsets import find_frequent_itemsets
from starforge.operators.joins import prepare_skew_join
from starforge.operators.mutations import union_all
from starforge.session import materialize


def best_sellers(sale_lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top products by line count (a load's hot keys), along with the total line count.

    Partial aggregation before the shuffle makes exact counts about as cheap as a sketch. Unlike a
    sketch, exact counts also return a full top-N list when there are no heavy hitters.
    """
    counts = sale_lines.groupBy("product_id").agg((-F.count("*")).alias("negated"))
    top_products = counts.orderBy("negated", "product_id").limit(top_n)
    sorted_products = F.sort_array(F.collect_list(F.struct("negated", "product_id")))
    return top_products.select(
        F.posexplode(sorted_products).alias("place", "leader")
    ).select(
        (F.col("place") + 1).alias("rank_no"),
        "leader.product_id",
        (-F.col("leader.negated")).alias("lines"),
        sale_lines.agg(F.count("*")).scalar().alias("total_lines"),
    )


def basket_items(sale_lines: DataFrame) -> DataFrame:
    """Materialize the distinct (tid, product_id) pairs from lines with a positive quantity."""
    purchases = sale_lines.filter(F.col("quantity") > 0)
    return materialize(purchases.select("tid", "product_id").distinct())


def product_pairs(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that occur in at least `min_baskets`, with confidence and lift."""
    pair_count = F.col("pair_baskets").cast("double")
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return _count_pairs(items, min_baskets).withColumns(
        {
            "confidence_ab": pair_count / F.col("baskets_a"),
            "confidence_ba": pair_count / F.col("baskets_b"),
            "lift": pair_count * _count_baskets(items) / lift_denominator,
        }
    )


def product_sets(
    items: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 50_000),
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of two or more products that meet both `min_baskets` and `min_support`."""
    min_count = max(min_baskets, math.ceil(_count_baskets(items) * min_support))
    return union_all(
        itemsets.select(
            F.concat_ws(",", *itemsets.columns[:size]).alias("product_ids"),
            F.lit(size).alias("set_size"),
            "baskets",
        )
        for size, itemsets in enumerate(
            find_frequent_itemsets(items, min_count, max_size), start=1
        )
        if size > 1
    )


def affinity_groups(
    items: DataFrame, min_baskets: int = 3, min_percent: int = 5
) -> DataFrame:
    """Find connected components of the co-purchase graph, labeled by their lowest product id.

    Two products share an edge if they co-occur in at least `min_baskets` with a confidence of at
    least `min_percent` in both directions. A best seller bought with everything thus has few edges.
    """
    is_edge = (
        F.col("pair_baskets") * 100
        >= F.greatest("baskets_a", "baskets_b") * min_percent
    )
    pairs = _count_pairs(items, min_baskets)
    edges = materialize(pairs.filter(is_edge).select("product_a", "product_b"))
    components = find_connected_components(edges).toDF("product_id", "root")
    group_sizes = (
        components.groupBy("root").agg(F.count("*") + 1).toDF("group_id", "group_size")
    )
    endpoints = edges.select(
        F.explode(F.array("product_a", "product_b")).alias("product_id")
    )
    return (
        items.select("product_id")
        .distinct()
        .join(
            endpoints.groupBy("product_id").agg(F.count("*").alias("links")),
            "product_id",
            "left",
        )
        .join(components, "product_id", "left")
        .withColumn("group_id", F.coalesce("root", "product_id"))
        .join(prepare_skew_join(group_sizes, ["group_id"]), "group_id", "left")
        .fillna({"group_size": 1, "links": 0})
        .select("product_id", "group_id", "group_size", "links")
    )


def _count_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    products, pairs = find_frequent_itemsets(items, min_baskets, max_size=2)
    return (
        pairs.toDF("product_a", "product_b", "pair_baskets")
        .join(products.toDF("product_a", "baskets_a"), "product_a")
        .join(products.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b")
    )


def _count_baskets(items: DataFrame) -> int:
    return items.select("tid").distinct().count()
