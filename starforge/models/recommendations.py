"""Product recommendations based on each customer's category preferences.

    score = (customer's product count in the category + smoothing x category's share of purchases)
            x product's share of the category's buyers

Within a category, scores follow product popularity. Across categories a customer has never
purchased from, they follow overall popularity. The exact top products can therefore be found by
scanning one ranking per purchased category plus the overall ranking, which avoids a cross join of
customers and products.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.keys import number_rows
from starforge.session import materialize
from starforge.sources.extracts import Sources
from starforge.sources.naming import with_warehouse_names

# Weight of the global prior in each customer's preferences, as a number of purchases.
SMOOTHING = 5.0

# Customers with many purchases need long ranking scans, so split scans into buckets of this size.
_RANKS_PER_BUCKET = 10_000

_OVERALL = "overall"


def get_purchases(sources: Sources, today: date) -> DataFrame:
    """Return one row per known customer and catalogued product bought by `today`, with category."""
    sales = with_warehouse_names(sources["salestransaction"]).filter(
        F.col("tdate") <= today
    )
    return (
        with_warehouse_names(sources["soldvia"])
        .filter(F.col("quantity") > 0)
        .join(sales.select("tid", "customer_id").distinct(), "tid")
        .select("customer_id", "product_id")
        .distinct()
        .join(
            with_warehouse_names(sources["retail_customer"]).select("customer_id"),
            "customer_id",
        )
        .join(
            with_warehouse_names(sources["product"]).select(
                "product_id", "category_id"
            ),
            "product_id",
        )
    )


def recommend(
    purchases: DataFrame, top: int = 10, smoothing: float = SMOOTHING
) -> DataFrame:
    """For each customer in `purchases`, return the `top` products that only others have bought."""
    category = F.concat_ws(":", F.lit("category"), "category_id").alias("category")
    purchases = materialize(purchases.select("customer_id", "product_id", category))
    rankings = _rank_products(purchases)
    # If a product is in both rankings, keep the higher score, which includes category preference.
    scores = (
        _score_candidates(
            _compute_preferences(purchases, rankings, smoothing), rankings, top
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    ranked = scores.withColumn("rank_no", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank_no") <= top).select(
        "customer_id", "rank_no", "product_id"
    )


def _explode_rankings(df: DataFrame) -> DataFrame:
    return df.withColumn("ranking", F.explode(F.array("category", F.lit(_OVERALL))))


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Rank products by `buyers` per category and overall; `place` is a global row number."""
    products = purchases.groupBy("product_id", "category").agg(
        F.count("*").alias("buyers")
    )
    order_columns = ["ranking", F.desc("buyers"), "product_id"]
    return number_rows(_explode_rankings(products), "place", order_columns)


def _compute_preferences(
    purchases: DataFrame, rankings: DataFrame, smoothing: float
) -> DataFrame:
    """Compute the `owned` product count and per-buyer score `weight` by customer and ranking."""
    ranking_stats = rankings.groupBy("ranking").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum("buyers").alias("total"),
    )
    customer_share = F.when(
        F.col("ranking") != _OVERALL, F.col("owned") / F.col("total")
    ).otherwise(0)
    return (
        _explode_rankings(purchases)
        .groupBy("customer_id", "ranking")
        .agg(F.count("*").alias("owned"))
        .join(materialize(ranking_stats), "ranking")
        .withColumn("weight", customer_share + smoothing / max(purchases.count(), 1))
    )


def _score_candidates(
    preferences: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Score the candidates for each customer's `top` recommendations.

    The first `owned + top` entries of a ranking contain enough products the customer has not
    purchased. Later entries are pruned, as is any product that scores below the cutoff entry.
    """
    products = rankings.select("place", "product_id", "buyers")
    score = F.col("weight") * F.col("buyers")
    cutoff_score = F.when(F.col("place") <= F.col("last"), score).otherwise(0)
    bucket_starts = F.sequence("first", "end", F.lit(_RANKS_PER_BUCKET))
    bucket_ranks = F.sequence(
        "start", F.least("end", F.col("start") + _RANKS_PER_BUCKET - 1)
    )
    return (
        preferences.withColumn("place", F.col("first") + F.col("owned") + top - 1)
        .join(products, "place", "left")
        .withColumn("end", F.least("place", "last"))
        .withColumn(
            "floor", F.max(cutoff_score).over(Window.partitionBy("customer_id"))
        )
        .select(
            "customer_id",
            "weight",
            "floor",
            "end",
            F.explode(bucket_starts).alias("start"),
        )
        .repartition("customer_id", "start")
        .select(
            "customer_id", "weight", "floor", F.explode(bucket_ranks).alias("place")
        )
        .join(products, "place")
        .filter(score >= F.col("floor"))
        .select("customer_id", "product_id", score.alias("score"))
    )
