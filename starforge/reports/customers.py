"""Customer lifetime value, cohort retention and rental-to-purchase conversion reports.

The data can be heavily skewed toward one account, such as the walk-in customer. Each report
therefore pre-aggregates at a grain that distributes an account across tasks, such as transaction
or day.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import month_label, month_index
from starforge.functions.money import sum_where, total
from starforge.operators.keys import number_rows
from starforge.sources.schemas import RENTAL, SALES
from starforge.star.calendar import DEFAULT_CALENDAR, Calendar


def value_profiles(facts: DataFrame) -> DataFrame:
    """Return each customer's lifetime metrics, main store and revenue decile (1 is highest)."""
    transactions = facts.groupBy("customer_id", "store_id", "tdate", "tid").agg(
        F.sum("cents").alias("cents"),
        sum_where(F.col("product_type") == RENTAL).alias("rental_cents"),
    )
    by_store = transactions.groupBy("customer_id", "store_id").agg(
        F.min("tdate").alias("first_date"),
        F.max("tdate").alias("last_date"),
        F.count("*").alias("num_transactions"),
        F.sum("cents").alias("cents"),
        F.sum("rental_cents").alias("rental_cents"),
    )
    profiles = by_store.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("num_transactions").alias("num_transactions"),
        total().alias("revenue"),
        total("rental_cents").alias("rental_revenue"),
        F.min_by("store_id", F.struct(-F.col("cents"), "store_id")).alias(
            "main_store_id"
        ),
    )
    return _with_revenue_decile(profiles)


def _with_revenue_decile(profiles: DataFrame) -> DataFrame:
    """Add `revenue_decile`: one plus the number of decile cutoffs above the customer's revenue.

    Comparing against the nine cutoffs keeps ties in the same decile and avoids a global window.
    """
    ranked = number_rows(profiles, "place", [F.desc("revenue"), "customer_id"])
    customer_count = ranked.count()
    cutoff_ranks = [math.ceil(customer_count * i / 10) for i in range(1, 10)]
    cutoffs = ranked.filter(F.col("place").isin(cutoff_ranks)).select(
        "place", "revenue"
    )
    decile = F.lit(1)
    for rank, revenue in cutoffs.collect():
        decile += F.when(
            F.col("revenue") < revenue, cutoff_ranks.count(rank)
        ).otherwise(0)
    return ranked.drop("place").withColumn("revenue_decile", decile)


def cohort_retention(
    transactions: DataFrame, customers: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first transaction month."""
    used_both_channels = F.bool_or(F.col("product_type") == SALES) & F.bool_or(
        F.col("product_type") == RENTAL
    )
    active_months = (
        transactions.filter(calendar.covers("tdate"))
        .groupBy("customer_id", F.trunc("tdate", "month").alias("month"))
        .agg(used_both_channels.alias("on_both_sides"))
        .join(customers, "customer_id", "left_semi")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        active_months.groupBy(
            month_label("cohort").alias("cohort_month"),
            (month_index("month") - month_index("cohort")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if("on_both_sides").alias("both_channels"),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def rental_conversions(facts: DataFrame, within_days: int = 30) -> DataFrame:
    """Count rentals followed by a purchase in the same category, with the mean days to convert.

    Instead of joining rentals to sales, a single window over each customer and category, in
    descending date order, finds the next purchase date.
    """
    is_purchase = (F.col("product_type") == SALES) & (F.col("units_sold") > 0)
    daily_activity = facts.groupBy("customer_id", "category_id", "tdate").agg(
        F.count_if(F.col("product_type") == RENTAL).alias("rentals"),
        F.bool_or(is_purchase).alias("bought"),
    )
    lookahead_window = (
        Window.partitionBy("customer_id", "category_id")
        .orderBy(F.desc("tdate"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_purchase_date = F.min(F.when(F.col("bought"), F.col("tdate"))).over(
        lookahead_window
    )
    converted = F.when(F.col("wait") <= within_days, F.col("rentals"))
    return (
        daily_activity.withColumn("wait", F.datediff(next_purchase_date, "tdate"))
        .filter(F.col("rentals") > 0)
        .groupBy("category_id", month_label("tdate").alias("month_year"))
        .agg(
            F.sum("rentals").alias("rentals"),
            F.coalesce(F.sum(converted), F.lit(0)).alias("converted"),
            (F.sum(converted * F.col("wait")) / F.sum(converted)).alias("mean_days"),
        )
    )
