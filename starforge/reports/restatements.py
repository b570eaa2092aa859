"""Revenue restated using master data as of each business date rather than as of load time.

The `*_history` arguments are master rows with validity intervals, as returned by
`sources.edits.with_daily_history`. Facts are pre-aggregated by dimension member and day before the
point-in-time join, so a hot key needs only one lookup per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import month_label
from starforge.functions.money import from_cents, sum_where, total, sum_amount_where
from starforge.functions.types import WIDE_TOTAL
from starforge.operators.spans import point_in_time_join
from starforge.sources.naming import PRODUCT_ID_COLUMNS
from starforge.star.aggregates import DEFAULT_RULES, SnapshotRules
from starforge.star.facts import convert_prices_to_cents, unit_price_cents


def category_restatements(facts: DataFrame, product_history: DataFrame) -> DataFrame:
    """Return monthly revenue by historical and current product category."""
    category = F.coalesce("category_id", F.lit(""))
    latest_first = Window.partitionBy(*PRODUCT_ID_COLUMNS).orderBy(
        F.desc_nulls_last("since")
    )
    categories = product_history.select(
        *PRODUCT_ID_COLUMNS,
        "since",
        "until",
        category.alias("category_then"),
        F.first(category).over(latest_first).alias("category_now"),
    )
    daily_totals = facts.groupBy(*PRODUCT_ID_COLUMNS, "tdate").agg(
        F.count("*").alias("facts"), F.sum("cents").alias("cents")
    )
    return (
        point_in_time_join(
            daily_totals, categories, PRODUCT_ID_COLUMNS, "tdate", split_busy=False
        )
        .groupBy(
            month_label("tdate").alias("month_year"), "category_then", "category_now"
        )
        .agg(F.sum("facts").alias("facts"), total().alias("revenue"))
    )


def repriced_revenue(facts: DataFrame, product_history: DataFrame) -> DataFrame:
    """Compare each product's loaded revenue with revenue repriced as of the business date.

    Facts with a null as-of price keep their revenue. `facts` must include quantity and prices.
    """
    daily_totals = facts.groupBy(*PRODUCT_ID_COLUMNS, "rental_type", "tdate").agg(
        F.count("*").alias("facts"),
        F.sum("quantity").alias("quantity"),
        F.sum("cents").alias("cents"),
        F.max(unit_price_cents()).alias("loaded_price"),
    )
    # Cast to decimal: a mistyped quantity loaded at a zero price can overflow a long when repriced.
    repriced_cents = F.coalesce(
        F.col("quantity").cast("decimal(20,0)") * unit_price_cents(), "cents"
    )
    is_repriced = unit_price_cents() != F.col("loaded_price")
    return (
        point_in_time_join(
            daily_totals,
            convert_prices_to_cents(product_history),
            PRODUCT_ID_COLUMNS,
            "tdate",
            split_busy=False,
        )
        .groupBy(*PRODUCT_ID_COLUMNS)
        .agg(
            F.sum("facts").alias("facts"),
            total().alias("loaded_revenue"),
            from_cents(F.sum(repriced_cents), WIDE_TOTAL).alias("dated_revenue"),
            sum_where(is_repriced, "facts").alias("repriced_facts"),
        )
    )


def point_in_time_local_revenue(
    facts: DataFrame,
    customer_history: DataFrame,
    store_history: DataFrame,
    rules: SnapshotRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare daily local revenue using as-of customer and store zips versus the loaded zips."""
    daily_totals = facts.groupBy("store_id", "tdate", "customer_id").agg(
        F.sum("cents").alias("cents"), F.bool_or(rules.is_local()).alias("was_local")
    )
    customer_zips = customer_history.select(
        "customer_id", "since", "until", "customer_zip"
    )
    store_zips = store_history.select("store_id", "since", "until", "store_zip")
    with_customer_zip = point_in_time_join(
        daily_totals, customer_zips, ["customer_id"], "tdate", split_busy=False
    )
    with_zips = point_in_time_join(with_customer_zip, store_zips, ["store_id"], "tdate")
    return with_zips.groupBy("store_id", "tdate").agg(
        total().alias("total_revenue"),
        sum_amount_where(rules.is_local()).alias("local_revenue"),
        sum_amount_where(F.col("was_local")).alias("unedited_local_revenue"),
    )
