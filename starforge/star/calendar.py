"""The calendar dimension."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.dates import month_label
from starforge.functions.types import BIGINT, DATE, INT, TEXT, required_fields
from starforge.operators.versions import FIRST_DAY

CALENDAR_SCHEMA = StructType(
    required_fields(
        calendar_key=BIGINT,
        full_date=DATE,
        calendar_month=INT,
        calendar_year=INT,
        month_year=TEXT,
    )
)


@dataclass(frozen=True)
class Calendar:
    """The valid date range for facts. Keys are 1-based day offsets, so lookups need no join."""

    first_day: date = FIRST_DAY
    days: int = 4000

    @property
    def last_day(self) -> date:
        """The last date in the calendar, inclusive."""
        return self.first_day + timedelta(days=self.days - 1)

    def covers(self, date_col: str) -> Column:
        """Return whether the date is within the calendar range, or null for a null date."""
        return F.expr(
            f"{date_col} >= DATE '{self.first_day}' AND {date_col} <= DATE '{self.last_day}'"
        )

    def key_of(self, date_col: str) -> Column:
        """Convert a date to its calendar key."""
        return F.expr(f"datediff({date_col}, DATE '{self.first_day}') + 1L")

    def day_of(self, key_col: str) -> Column:
        """Convert a calendar key to its date."""
        return F.expr(f"date_add(DATE '{self.first_day}', CAST({key_col} - 1 AS INT))")

    def table(self, spark: SparkSession) -> DataFrame:
        """Build the calendar dimension with one row per day."""
        full_date = self.day_of("id")
        return spark.range(1, self.days + 1, numPartitions=1).select(
            F.col("id").alias("calendar_key"),
            full_date.alias("full_date"),
            F.month(full_date).alias("calendar_month"),
            F.year(full_date).alias("calendar_year"),
            month_label(full_date).alias("month_year"),
        )


DEFAULT_CALENDAR = Calendar()
