"""Seasonal forecast of daily revenue per store.

    forecast = store daily average x recent chain level x seasonal factor x weekday factor

A single store's daily revenue is too noisy to estimate more than its average, so the other three
factors are estimated across the whole chain.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.money import sum_where, total
from starforge.functions.types import TOTAL
from starforge.session import materialize

# Use whole weeks so that all weekdays are equally represented in each period.
YEAR_DAYS = 364
RECENT_DAYS = 56

# Cap daily revenue at this per-store quantile so that a data entry error cannot skew the trend.
OUTLIER_QUANTILE = 0.99

# The seasonal factor estimated from last year is clamped to this range.
SEASONAL_FACTOR_BOUNDS = (0.5, 2.0)


def forecast(daily_revenue: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast `days` days from `start` for each store with prior revenue.

    `daily_revenue` has one `revenue` row per `store_id` and `tdate`. Rows dated on or after
    `start` are ignored.
    """
    store_window = Window.partitionBy("store_id")
    revenue_cap = F.percentile("revenue", OUTLIER_QUANTILE).over(store_window)
    history = daily_revenue.filter(F.col("tdate") < start).select(
        "store_id",
        F.datediff(F.lit(start), "tdate").alias("age"),
        F.greatest(F.least("revenue", revenue_cap), F.lit(0))
        .cast(TOTAL)
        .alias("revenue"),
    )
    days_open = F.greatest(F.least(F.max("age"), F.lit(YEAR_DAYS)), F.lit(7))
    store_daily_avg = _sum_revenue_by_age(1, YEAR_DAYS) / days_open
    stores = history.groupBy("store_id").agg(store_daily_avg.alias("usual_day"))
    chain_daily_avg = float(stores.agg(F.sum("usual_day")).first()[0] or 0)
    factors = [
        _ratio(level, chain_daily_avg)
        for level in _forecast_chain_by_weekday(history, days)
    ]
    days_ahead = F.col("days_ahead")
    return stores.withColumn("days_ahead", F.explode(F.lit(list(range(days))))).select(
        "store_id",
        F.date_add(F.lit(start), days_ahead).alias("full_date"),
        (F.col("usual_day") * F.lit(factors)[days_ahead % 7]).alias("forecast_revenue"),
    )


def backtest(facts: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return the forecast with actuals and a naive baseline that repeats the last observed week."""
    daily_revenue = materialize(
        facts.groupBy("store_id", "tdate").agg(total().alias("revenue"))
    )
    baseline_start = F.lit(start - timedelta(days=7))
    baseline_date = F.date_add(
        baseline_start, F.datediff("full_date", baseline_start) % 7
    )
    revenue_columns = ["actual_revenue", "baseline_revenue"]
    return (
        forecast(daily_revenue, start, days)
        .withColumn("last_week", baseline_date)
        .join(
            daily_revenue.toDF("store_id", "full_date", revenue_columns[0]),
            ["store_id", "full_date"],
            "left",
        )
        .join(
            daily_revenue.toDF("store_id", "last_week", revenue_columns[1]),
            ["store_id", "last_week"],
            "left",
        )
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in revenue_columns})
        .select("store_id", "full_date", *revenue_columns, "forecast_revenue")
    )


def _forecast_chain_by_weekday(history: DataFrame, days: int) -> list[float]:
    """Return expected chain-wide revenue per weekday, starting from the first forecast day."""
    age = F.col("age")
    weekday_aggs = [
        _sum_revenue_by_age(1, YEAR_DAYS, (age + offset) % 7 == 0)
        for offset in range(7)
    ]
    period_aggs = [
        _sum_revenue_by_age(1, RECENT_DAYS) / RECENT_DAYS,
        _sum_revenue_by_age(YEAR_DAYS + 1, YEAR_DAYS + RECENT_DAYS) / RECENT_DAYS,
        _sum_revenue_by_age(YEAR_DAYS + 1 - days, YEAR_DAYS) / days,
        F.coalesce(F.max(age), F.lit(0)),
    ]
    stats = history.agg(*period_aggs, *weekday_aggs).first()
    (
        recent_avg,
        prior_year_recent_avg,
        prior_year_horizon_avg,
        history_days,
        *weekday_totals,
    ) = map(float, stats)
    level = recent_avg * RECENT_DAYS / min(max(history_days, 7), RECENT_DAYS)
    if history_days >= YEAR_DAYS + RECENT_DAYS:
        level *= min(
            max(
                _ratio(prior_year_horizon_avg, prior_year_recent_avg),
                SEASONAL_FACTOR_BOUNDS[0],
            ),
            SEASONAL_FACTOR_BOUNDS[1],
        )
    return [
        level * _ratio(7 * revenue, sum(weekday_totals)) for revenue in weekday_totals
    ]


def _sum_revenue_by_age(
    min_age: int, max_age: int, condition: Column | bool = True
) -> Column:
    is_included = F.col("age").between(min_age, max_age) & condition
    return F.coalesce(sum_where(is_included, "revenue"), F.lit(0))


def _ratio(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 1.0
