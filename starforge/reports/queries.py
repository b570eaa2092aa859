"""Entry points that run each report directly against a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from starforge.reports import (
    baskets,
    customers,
    estimates,
    restatements,
    revenue,
    stores,
)
from starforge.session import scratch_folder
from starforge.sources.edits import with_daily_history
from starforge.sources.extracts import open_extracts
from starforge.sources.naming import (
    union_sales_and_rentals,
    catalogue,
    with_warehouse_names,
)
from starforge.sources.schemas import HEADERS, RENTAL
from starforge.sources.tables import Table
from starforge.star.facts import build_source_facts


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up units, revenue, transactions and customers from store and month to a grand total."""
    return revenue.rollup(_facts(spark, source_dir))


def revenue_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales, daily rental and weekly rental revenue by month, region and category."""
    return revenue.type_mix(_facts(spark, source_dir))


def vendor_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each vendor's monthly revenue month over month and year over year."""
    sources = open_extracts(spark, source_dir)
    return revenue.vendor_monthly_trend(
        build_source_facts(sources), with_warehouse_names(sources["vendor"])
    )


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and month."""
    sources = open_extracts(spark, source_dir)
    return revenue.top_products(build_source_facts(sources), catalogue(sources))


def store_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a gap-filled daily series for each store, with month-to-date and seven-day revenue."""
    return stores.revenue_trend(_facts(spark, source_dir))


def unusual_store_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find outlier days per store and weekday, which suggest bad loads or data entry errors."""
    return stores.find_outlier_days(_facts(spark, source_dir))


def rentals_out_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count outstanding rental items by store, category and day."""
    return stores.items_out(
        build_source_facts(open_extracts(spark, source_dir).only(RENTAL))
    )


def customer_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's lifetime revenue, main store and revenue decile."""
    return customers.value_profiles(_facts(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first transaction month."""
    sources = open_extracts(spark, source_dir)
    known_customers = with_warehouse_names(sources["retail_customer"])
    return customers.cohort_retention(
        union_sales_and_rentals(sources, HEADERS), known_customers
    )


def rent_then_buy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rentals followed by a purchase in the same category within thirty days."""
    return customers.rental_conversions(_facts(spark, source_dir))


def restate_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue by historical and current product category."""
    sources = open_extracts(spark, source_dir)
    return restatements.category_restatements(
        build_source_facts(sources), catalogue(with_daily_history(sources))
    )


def reprice_revenue_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each product's loaded revenue with revenue repriced as of the business date."""
    sources = open_extracts(spark, source_dir)
    return restatements.repriced_revenue(
        build_source_facts(sources), catalogue(with_daily_history(sources))
    )


def local_revenue_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily revenue from local customers, with and without zip code changes applied."""
    sources = open_extracts(spark, source_dir)
    history = with_daily_history(sources)
    return restatements.point_in_time_local_revenue(
        build_source_facts(sources),
        with_warehouse_names(history["retail_customer"]),
        with_warehouse_names(history["store"]),
    )


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persist a customer sketch per store and month, and estimate every rollup from them."""
    sketches = Table(spark, scratch_folder(spark, "sketches"))
    transactions = union_sales_and_rentals(open_extracts(spark, source_dir), HEADERS)
    sketches.replace(estimates.customer_sketches(transactions))
    return estimates.estimate_distinct_customers(sketches.read())


def approx_transaction_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of transaction value by store and month."""
    return estimates.transaction_percentiles(_facts(spark, source_dir))


def approx_frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top twenty products by sale line count."""
    best_sellers = baskets.best_sellers(_sale_lines(spark, source_dir))
    return best_sellers.withColumnRenamed("lines", "approx_lines")


def basket_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that occur in at least three baskets, with confidence and lift."""
    return baskets.product_pairs(baskets.basket_items(_sale_lines(spark, source_dir)))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products as bundle candidates."""
    return baskets.product_sets(baskets.basket_items(_sale_lines(spark, source_dir)))


def product_affinity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group products into connected components based on strong co-purchase associations."""
    return baskets.affinity_groups(baskets.basket_items(_sale_lines(spark, source_dir)))


def _facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_source_facts(open_extracts(spark, source_dir))


def _sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_warehouse_names(open_extracts(spark, source_dir)["soldvia"])
