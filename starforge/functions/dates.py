"""Date and time helpers. Timestamps are naive, so results never depend on the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, following the warehouse convention."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal, avoiding the system time zone conversion in `F.lit`."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_label(date_col: Column | str) -> Column:
    """Format the month as a `yyyyMM` string, which sorts chronologically."""
    return F.lpad((F.year(date_col) * 100 + F.month(date_col)).cast("string"), 6, "0")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def start_of_hour(ts_col: str) -> Column:
    """Truncate a `timestamp_ntz` to the hour. `date_trunc` would use the session time zone."""
    return F.to_date(ts_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(ts_col)
    )
