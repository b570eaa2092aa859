"""Approximate aggregations using sketches: compact, mergeable summaries built per partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import month_label
from starforge.functions.money import from_cents
from starforge.operators.mutations import sum_by
from starforge.reports.revenue import ROLLUP_LABEL
from starforge.star.calendar import DEFAULT_CALENDAR, Calendar

# 2**14 registers take 8 KB and give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error within each group is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Grain labels for the customer estimates, indexed by `grouping_id` over store and month.
_GRAINS = ["store_month", "store", "month", "total"]


def customer_sketches(
    transactions: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build a HyperLogLog customer sketch and an active-day bitmask for each store and month."""
    day_bit = F.expr("shiftleft(1, dayofmonth(tdate) - 1)")
    return (
        transactions.dropna(subset=["customer_id", "store_id"])
        .filter(calendar.covers("tdate"))
        .groupBy("store_id", month_label("tdate").alias("month_year"))
        .agg(
            F.bit_or(day_bit).alias("days"),
            # Hash the id first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("customer_id"), DISTINCT_SKETCH_BITS).alias(
                "customers"
            ),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Return active days and approximate distinct customers for every store and month rollup."""
    levels = ["store_id", "month_year"]
    # Day bitmasks only merge within a month, so merge across stores first, then sum across months.
    monthly_sketches = sketches.groupingSets([levels, ["month_year"]], *levels).agg(
        F.bit_count(F.bit_or("days")).alias("active_days"),
        F.hll_union_agg("customers").alias("customers"),
    )
    grouping_id = F.col("store_id").isNull().cast("int") * 2 + F.grouping("month_year")
    totals = monthly_sketches.groupingSets([levels, ["store_id"]], *levels).agg(
        F.lit(_GRAINS)[grouping_id].alias("grain"),
        F.sum("active_days").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    return totals.fillna(ROLLUP_LABEL, levels).select(
        "grain", *levels, "active_days", "approx_customers"
    )


def transaction_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of transaction value for each store and month."""
    estimates = F.percentile_approx(
        "cents", [*PERCENTILES.values()], PERCENTILE_ACCURACY
    )
    return (
        sum_by(facts, ["store_id", "tdate", "tid"], "cents")
        .groupBy("store_id", month_label("tdate").alias("month_year"))
        .agg(F.count("*").alias("num_transactions"), estimates.alias("cents"))
        .withColumns(
            {name: from_cents(F.col("cents")[i]) for i, name in enumerate(PERCENTILES)}
        )
        .drop("cents")
    )
