"""Monthly revenue reports by location, revenue type, vendor and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import month_label, month_index
from starforge.functions.money import sum_where, total, sum_amount_where
from starforge.functions.types import TOTAL
from starforge.operators.mutations import sum_by
from starforge.sources.naming import PRODUCT_ID_COLUMNS
from starforge.sources.schemas import SALES
from starforge.star.aggregates import units_and_revenue
from starforge.star.facts import DAILY_RENTAL, WEEKLY_RENTAL

# Placeholder for rolled-up columns in subtotal and grand total rows.
ROLLUP_LABEL = "ALL"

# Grain labels, indexed by the number of rolled-up columns.
_GRAINS = ["store", "region", "month", "total"]


def rollup(facts: DataFrame) -> DataFrame:
    """Compute totals by store and month, by region and month, by month, and overall.

    Facts are pre-aggregated by transaction and then by customer, store and month before the rollup
    expands them to four grains, which keeps the input to the exact distinct counts small.
    """
    # A tid has at most two customers: one for the sale and one for the rental.
    transactions = facts.groupBy("tid", "tdate", "store_id", "region_id").agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("cents").alias("cents"),
        F.collect_set("customer_id").alias("customers"),
    )
    is_first_customer = F.col("place") == 0
    levels = ["month_year", "region_id", "store_id"]
    customer_totals = (
        transactions.select(
            "*", F.posexplode("customers").alias("place", "customer_id")
        )
        .withColumn("month_year", month_label("tdate"))
        .groupBy(*levels, "customer_id")
        .agg(
            sum_where(is_first_customer, "units_sold").alias("units_sold"),
            sum_where(is_first_customer).alias("cents"),
            F.count_if(is_first_customer).alias("num_transactions"),
        )
    )
    totals = customer_totals.rollup(*levels).agg(
        F.lit(_GRAINS)[F.bit_count(F.grouping_id())].alias("grain"),
        F.sum("units_sold").alias("units_sold"),
        total().alias("revenue"),
        F.sum("num_transactions").alias("num_transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return totals.fillna(ROLLUP_LABEL, levels).select(
        "grain", *levels, "units_sold", "revenue", "num_transactions", "customers"
    )


def type_mix(facts: DataFrame) -> DataFrame:
    """Pivot sales, daily and weekly rental revenue into columns by month, region and category."""

    def sum_revenue(revenue_type: str) -> Column:
        return sum_amount_where(F.col("revenue_type") == revenue_type)

    rental_revenue = F.col("daily_rental_revenue") + F.col("weekly_rental_revenue")
    rental_share = rental_revenue.cast("double") / F.col("total_revenue").cast("double")
    return (
        facts.groupBy(
            month_label("tdate").alias("month_year"), "region_id", "category_id"
        )
        .agg(
            sum_revenue(SALES).alias("sales_revenue"),
            sum_revenue(DAILY_RENTAL).alias("daily_rental_revenue"),
            sum_revenue(WEEKLY_RENTAL).alias("weekly_rental_revenue"),
        )
        .withColumn(
            "total_revenue", (F.col("sales_revenue") + rental_revenue).cast(TOTAL)
        )
        .withColumn("rental_share", F.when(F.col("total_revenue") > 0, rental_share))
    )


def vendor_monthly_trend(facts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compare each vendor's monthly revenue month over month and year over year."""
    vendor_window = Window.partitionBy("vendor_id").orderBy(month_index("month"))

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(vendor_window.rangeBetween(-months, -months))

    return (
        sum_by(
            facts,
            [
                "vendor_id",
                F.trunc("tdate", "month").alias("month"),
                *PRODUCT_ID_COLUMNS,
            ],
            "cents",
        )
        .groupBy("vendor_id", "month")
        .agg(total().alias("revenue"), F.count("*").alias("products"))
        .join(vendors, "vendor_id")
        .select(
            "vendor_id",
            month_label("month").alias("month_year"),
            "vendor_name",
            "revenue",
            "products",
            lag_revenue(1).alias("previous_month_revenue"),
            lag_revenue(12).alias("previous_year_revenue"),
        )
    )


def top_products(facts: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N products by revenue for each category and month.

    Spark applies the top-N limit within each partition before shuffling by category. Product names
    can be long, so they are joined only after the rank filter.
    """
    group_columns = ["month_year", "category_id"]
    rank_window = Window.partitionBy(*group_columns).orderBy(
        F.desc("revenue"), *PRODUCT_ID_COLUMNS
    )
    return (
        units_and_revenue(
            facts.withColumn("month_year", month_label("tdate")),
            [*group_columns, *PRODUCT_ID_COLUMNS],
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .join(products.select(*PRODUCT_ID_COLUMNS, "product_name"), PRODUCT_ID_COLUMNS)
        .select(
            *group_columns,
            "rank_no",
            *PRODUCT_ID_COLUMNS,
            "product_name",
            "units_sold",
            "revenue"
        )
    )
