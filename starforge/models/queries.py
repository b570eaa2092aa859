"""Train each model on the earlier data in an extract directory, holding out the rest for tests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.models import categories, forecast, recommendations, returns, segments
from starforge.session import scratch_folder
from starforge.sources.extracts import open_extracts
from starforge.sources.naming import (
    PRODUCT_ID_COLUMNS,
    catalogue,
    headers,
    with_warehouse_names,
)
from starforge.sources.schemas import SALES
from starforge.star.facts import build_source_facts


def forecast_store_revenue(
    spark: SparkSession, source_dir: str, start: date = date(2023, 3, 1)
) -> DataFrame:
    """Forecast four weeks of revenue per store, alongside actuals and a naive baseline."""
    return forecast.backtest(
        build_source_facts(open_extracts(spark, source_dir)), start
    )


def predict_customer_return(
    spark: SparkSession, source_dir: str, today: date = date(2022, 12, 31)
) -> DataFrame:
    """Predict each customer's probability of returning within 90 days, with the actual outcome."""
    sources = open_extracts(spark, source_dir)
    visits = returns.count_daily_transactions(
        headers(sources), with_warehouse_names(sources["retail_customer"])
    )
    model_path = f"{scratch_folder(spark, 'model')}/returns"
    returns.train(visits, today, model_path)
    return returns.score(visits, today, model_path)


def segment_customers(
    spark: SparkSession, source_dir: str, today: date = date(2023, 3, 31)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    facts = build_source_facts(open_extracts(spark, source_dir))
    return segments.assign_segments(segments.compute_rfm(facts, today))


def recommend_products(
    spark: SparkSession, source_dir: str, today: date = date(2022, 12, 31)
) -> DataFrame:
    """Rank the top ten products for each customer, excluding those purchased by `today`."""
    purchases = recommendations.get_purchases(open_extracts(spark, source_dir), today)
    return recommendations.recommend(purchases)


def suggest_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the categorised sales products and suggest categories for all other products."""
    sources = open_extracts(spark, source_dir)
    known_categories = sources["category"].selectExpr(
        "categoryid AS category_id", "categoryid AS known_category_id"
    )
    products = catalogue(sources).join(known_categories, "category_id", "left")
    is_training_row = (F.col("product_type") == SALES) & F.col(
        "known_category_id"
    ).isNotNull()
    key_columns = [*PRODUCT_ID_COLUMNS, "known_category_id"]
    return categories.suggest_categories(
        products.filter(~is_training_row), key_columns, products.filter(is_training_row)
    )
