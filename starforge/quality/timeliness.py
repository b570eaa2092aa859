"""Timeliness checks for transaction arrival lag and calendar coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import number_rows
from starforge.plans.fact_loads import LOOKBACK_DAYS
from starforge.sources.naming import source_table
from starforge.sources.schemas import HEADERS
from starforge.star.calendar import DEFAULT_CALENDAR, Calendar


def arrival_lags(
    transactions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Bucket each day's posted transactions by the lag from business date to posting date.

    A strict high-water mark misses all late-arriving rows and repeatedly reloads future-dated ones.
    A lookback window recovers the late rows that fall within it; the rest need a backfill.
    """
    lag = F.datediff("posted_date", "tdate")
    return (
        transactions.withColumn("posted_date", F.to_date("posted_at"))
        .groupBy(source_table(HEADERS), "posted_date")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(lag == 0).alias("on_time"),
            F.count_if(lag.between(1, lookback_days)).alias("within_lookback"),
            F.count_if(lag > lookback_days).alias("beyond_lookback"),
            F.count_if(lag < 0).alias("future_dated"),
            F.count_if(lag.isNull()).alias("undated"),
            F.max(lag).alias("max_lag_days"),
            F.count_distinct(F.when(lag > lookback_days, F.col("store_id"))).alias(
                "late_stores"
            ),
        )
    )


def month_coverage(
    transactions: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return day and transaction counts for every calendar month, ordered by month label."""
    daily_counts = transactions.groupBy(F.col("tdate").alias("full_date")).count()
    months = (
        calendar.table(transactions.sparkSession)
        .join(daily_counts, "full_date", "left")
        .groupBy("month_year")
        .agg(
            F.count("*").cast("int").alias("calendar_days"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("transactions"),
            F.count("count").cast("int").alias("active_days"),
        )
    )
    numbered = number_rows(months, "month_no", ["month_year"])
    columns = ["month_year", F.col("month_no").cast("int"), *months.columns[1:]]
    return numbered.select(columns).orderBy("month_year")
