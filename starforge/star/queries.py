"""Dimensions, histories and facts computed directly from a directory of source extracts."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.versions import (
    compare_members,
    find_unseen_values,
    validity_to_spans,
)
from starforge.session import materialize, run_concurrently
from starforge.sources.edits import as_of
from starforge.sources.extracts import Sources, open_extracts
from starforge.sources.naming import PRODUCT_ID_COLUMNS, with_warehouse_names
from starforge.sources.schemas import HEADERS, RENTAL, SALES
from starforge.star.aggregates import (
    DEFAULT_RULES,
    STORE_AND_DATE,
    SnapshotRules,
    count_expensive_transactions,
    featured_totals,
    line_counts,
    local_totals,
)
from starforge.star.dimensions import (
    CUSTOMERS,
    PRODUCTS,
    STORES,
    Dimension,
    build_category_dimension,
    build_price_history,
    build_current_prices,
    with_effective_dated_prices,
    with_prices,
)
from starforge.star.facts import (
    DAILY_RENTAL,
    READABLE_FACT_COLUMNS,
    WEEKLY_RENTAL,
    Members,
    is_after_high_water_mark,
    get_last_load_date,
    extract_priced_lines,
    build_source_facts,
    extract_source_members,
)

LAST_LOAD_BEFORE = datetime(2023, 1, 1)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the keyed product dimension from both catalogues, with vendor and category names."""
    return PRODUCTS.build(open_extracts(spark, source_dir)).drop("version_no")


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the store dimension with surrogate keys and region names."""
    return STORES.build(open_extracts(spark, source_dir)).drop("version_no")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension with surrogate keys."""
    return CUSTOMERS.build(open_extracts(spark, source_dir)).drop("version_no")


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the category dimension from products before and after all edits, using newer names."""
    sources = open_extracts(spark, source_dir)
    old_products = PRODUCTS.members(sources).withColumn("generation", F.lit(1))
    new_products = PRODUCTS.members(as_of(sources)).withColumn("generation", F.lit(2))
    return build_category_dimension(
        old_products.unionByName(new_products), newest_by=["generation"]
    )


def dim_product_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the price table, with one row per product key and price type."""
    sources = open_extracts(spark, source_dir)
    return build_current_prices(sources, PRODUCTS.build(sources))


def backfill_store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build SCD Type 2 store history, with a version per zip or region change in the edit log."""
    return STORES.history(open_extracts(spark, source_dir))


def backfill_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the validity periods of each sale, daily and weekly price."""
    return build_price_history(open_extracts(spark, source_dir))


def detect_product_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview a refresh: return the products added, renamed or removed after applying all edits."""
    sources = open_extracts(spark, source_dir)
    old_products = PRODUCTS.members(sources)
    new_products = PRODUCTS.members(as_of(sources))
    return compare_members(
        old_products, new_products, PRODUCT_ID_COLUMNS, PRODUCTS.tracked
    )


def find_unseen_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find edited products with a product, vendor or category name no product had before edits."""
    sources = open_extracts(spark, source_dir)
    edited_products = PRODUCTS.members(as_of(sources)).select(
        *PRODUCT_ID_COLUMNS, *PRODUCTS.tracked
    )
    return find_unseen_values(
        edited_products, PRODUCTS.members(sources), PRODUCTS.tracked
    )


def revenue_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all priced sale, daily and weekly lines that have a header and a catalogue row."""
    return extract_priced_lines(open_extracts(spark, source_dir)).select(
        *READABLE_FACT_COLUMNS
    )


def revenue_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return priced sale lines without reading any rental tables."""
    return extract_priced_lines(open_extracts(spark, source_dir).only(SALES)).select(
        *READABLE_FACT_COLUMNS
    )


def revenue_rental_daily(
    spark: SparkSession, source_dir: str, rental_units: int = 0
) -> DataFrame:
    """Return daily rental lines at the daily price. Each counts as `rental_units` units sold."""
    return _extract_rental_lines(
        open_extracts(spark, source_dir), DAILY_RENTAL, rental_units
    )


def revenue_rental_weekly(
    spark: SparkSession, source_dir: str, rental_units: int = 0
) -> DataFrame:
    """Return weekly rental lines at the weekly price. Each counts as `rental_units` units sold."""
    return _extract_rental_lines(
        open_extracts(spark, source_dir), WEEKLY_RENTAL, rental_units
    )


def extract_new_sales(
    spark: SparkSession, source_dir: str, last_load_before: datetime = LAST_LOAD_BEFORE
) -> DataFrame:
    """Extract priced sale lines dated after the last load date, which is added as `mark_date`."""
    return _extract_incremental_lines(
        open_extracts(spark, source_dir), SALES, last_load_before
    )


def extract_new_rentals(
    spark: SparkSession, source_dir: str, last_load_before: datetime = LAST_LOAD_BEFORE
) -> DataFrame:
    """Extract priced rental lines dated after the last load that have a known customer and store."""
    sources = open_extracts(spark, source_dir)
    return (
        _extract_incremental_lines(sources, RENTAL, last_load_before)
        .join(
            with_warehouse_names(sources["retail_customer"]), "customer_id", "left_semi"
        )
        .join(with_warehouse_names(sources["store"]), "store_id", "left_semi")
        .select(*READABLE_FACT_COLUMNS, "mark_date")
    )


def point_in_time_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build facts at current prices, each with the product version valid on its business date."""
    sources = open_extracts(spark, source_dir)
    product_versions = materialize(
        with_prices(validity_to_spans(PRODUCTS.history(sources)), as_of(sources))
    )
    facts = build_source_facts(
        sources, replace(extract_source_members(sources), products=product_versions)
    )
    return facts.select(*READABLE_FACT_COLUMNS, "version_no", *PRODUCTS.tracked)


def fact_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all facts as of their business dates.

    Each fact uses the price and the product, customer and store versions valid on that date. If a
    dimension member was added by a later edit, the lookup falls back to its first version and price.
    """
    sources = open_extracts(spark, source_dir)

    def build_version_ranges(dimension: Dimension, version_column: str) -> DataFrame:
        validity_ranges = validity_to_spans(dimension.history(sources))
        return validity_ranges.selectExpr(
            *dimension.natural_key, "since", "until", f"version_no AS {version_column}"
        )

    histories = [
        with_effective_dated_prices(
            build_version_ranges(PRODUCTS, "product_version"), sources
        ),
        build_version_ranges(CUSTOMERS, "customer_version"),
        build_version_ranges(STORES, "store_version"),
    ]
    members = Members(
        *run_concurrently(
            spark, [partial(materialize, history) for history in histories]
        )
    )
    version_columns = ("product_version", "customer_version", "store_version")
    return build_source_facts(sources, members).select(
        *READABLE_FACT_COLUMNS, *version_columns
    )


def daily_store_line_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue and fact counts by store and day."""
    return line_counts(
        build_source_facts(open_extracts(spark, source_dir)), STORE_AND_DATE
    )


def daily_category_metrics(
    spark: SparkSession, source_dir: str, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Sum the featured category's units and revenue for each store and day on which it sold."""
    return featured_totals(
        build_source_facts(open_extracts(spark, source_dir)), STORE_AND_DATE, rules
    )


def daily_local_revenue(
    spark: SparkSession, source_dir: str, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Sum revenue from customers local to the store, for each store and day that had any."""
    return local_totals(
        build_source_facts(open_extracts(spark, source_dir)), STORE_AND_DATE, rules
    )


def daily_expensive_transactions(
    spark: SparkSession, source_dir: str, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Count transactions over the revenue threshold by store and day, omitting zero counts."""
    return count_expensive_transactions(
        build_source_facts(open_extracts(spark, source_dir)), STORE_AND_DATE, rules
    )


def _extract_rental_lines(
    sources: Sources, revenue_type: str, rental_units: int
) -> DataFrame:
    rentals = extract_priced_lines(sources.only(RENTAL), rental_units)
    return rentals.filter(F.col("revenue_type") == revenue_type).select(
        *READABLE_FACT_COLUMNS
    )


def _extract_incremental_lines(
    sources: Sources, product_type: str, last_load_before: datetime
) -> DataFrame:
    high_water_mark = get_last_load_date(
        sources[HEADERS[product_type]], last_load_before
    )
    new_lines = extract_priced_lines(sources.only(product_type)).filter(
        is_after_high_water_mark(high_water_mark)
    )
    return new_lines.select(
        *READABLE_FACT_COLUMNS, F.lit(high_water_mark).cast("date").alias("mark_date")
    )
