"""Daily time series reports per store.

Facts are aggregated by day before any window function runs, so a window partition has at most one
row per calendar day regardless of the store's volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starforge.functions.money import from_cents
from starforge.operators.mutations import sum_by
from starforge.star.calendar import DEFAULT_CALENDAR, Calendar
from starforge.star.facts import DAILY_RENTAL, WEEKLY_RENTAL


def revenue_trend(facts: DataFrame) -> DataFrame:
    """Return daily, month-to-date and trailing seven-day revenue per store.

    Includes every date from the store's first fact to its last.
    """
    had_facts = F.col("full_date") == F.col("tdate")
    daily_df = _forward_fill_days(
        _daily_cents(facts), "tdate", Window.partitionBy("store_id")
    )
    month_window = Window.partitionBy(
        "store_id", F.trunc("full_date", "month")
    ).orderBy("full_date")
    week_window = Window.partitionBy("store_id").orderBy("full_date").rowsBetween(-6, 0)
    return daily_df.withColumn(
        "cents", F.when(had_facts, F.col("cents")).otherwise(0)
    ).select(
        "store_id",
        "full_date",
        from_cents(F.col("cents")).alias("revenue"),
        had_facts.alias("had_facts"),
        from_cents(F.sum("cents").over(month_window)).alias("month_to_date_revenue"),
        from_cents(F.sum("cents").over(week_window)).alias("trailing_week_revenue"),
    )


def find_outlier_days(
    facts: DataFrame, mad_threshold: int = 5, min_days: int = 8
) -> DataFrame:
    """Find daily revenue outliers using the median absolute deviation (MAD).

    A day is an outlier if its revenue is more than `mad_threshold` MADs from the store's median for
    that weekday. Medians are computed in cents, where halves are exact in floating point, so a day
    exactly at the threshold isn't flagged.
    """
    weekday_window = Window.partitionBy("store_id", "weekday")
    return (
        _daily_cents(facts)
        .withColumn("weekday", F.dayofweek("tdate"))
        .withColumn("days", F.count("*").over(weekday_window))
        .withColumn("median", F.median("cents").over(weekday_window))
        .withColumn("distance", F.abs(F.col("cents") - F.col("median")))
        .withColumn("spread", F.median("distance").over(weekday_window))
        .filter((F.col("days") >= min_days) & (F.col("spread") > 0))
        .filter(F.col("distance") > mad_threshold * F.col("spread"))
        .select(
            "store_id",
            "tdate",
            from_cents(F.col("cents")).alias("total_revenue"),
            (F.col("median") / 100).alias("median_revenue"),
            (F.col("spread") / 100).alias("median_deviation"),
        )
    )


def items_out(facts: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Count outstanding, started and due rental items by store, category and day.

    Each rental produces one start and one end event, regardless of duration. A running sum of the
    events gives the outstanding count, which is then forward-filled between event dates.
    """
    group_keys = ["store_id", "category_id"]
    days_per_unit = (
        F.when(F.col("revenue_type") == DAILY_RENTAL, 1)
        .when(F.col("revenue_type") == WEEKLY_RENTAL, 7)
        .cast("bigint")
    )
    days_left = F.datediff(F.lit(calendar.last_day), "tdate")
    # Cap end dates at the day after the calendar ends, which is excluded from the report.
    end_date = F.date_add(
        "tdate", F.least(F.col("days") - 1, days_left + 1).cast("int")
    )
    events = (
        facts.withColumn("days", F.col("quantity") * days_per_unit)
        .filter(F.col("days") > 0)
        .select(
            *group_keys, F.posexplode(F.array("tdate", end_date)).alias("is_end", "day")
        )
        .groupBy(*group_keys, "day")
        .agg(F.sum(1 - F.col("is_end")).alias("started"), F.sum("is_end").alias("due"))
    )
    group_window = Window.partitionBy(*group_keys)
    end_of_day_count = F.sum(F.col("started") - F.col("due")).over(
        group_window.orderBy("day")
    )

    def get_event_count(count_col: str) -> Column:
        return F.when(F.col("full_date") == F.col("day"), F.col(count_col)).otherwise(0)

    return (
        _forward_fill_days(
            events.withColumn("overnight", end_of_day_count), "day", group_window
        )
        .select(
            *group_keys,
            "full_date",
            (F.col("overnight") + get_event_count("due")).alias("items_out"),
            get_event_count("started").alias("items_started"),
            get_event_count("due").alias("items_due"),
        )
        .filter((F.col("items_out") > 0) & calendar.covers("full_date"))
    )


def _daily_cents(facts: DataFrame) -> DataFrame:
    return sum_by(facts, ["store_id", "tdate"], "cents")


def _forward_fill_days(df: DataFrame, date_col: str, window: WindowSpec) -> DataFrame:
    """Forward-fill each row, one copy per `full_date`, until the next row in its partition."""
    fill_end_date = F.date_sub(F.lead(date_col).over(window.orderBy(date_col)), 1)
    return df.withColumn("through", F.coalesce(fill_end_date, date_col)).withColumn(
        "full_date", F.explode(F.sequence(date_col, "through"))
    )
