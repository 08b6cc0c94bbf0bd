"""Calendar attributes and date filters. The current date is always passed in so that reports are reproducible."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column
from millrace.functions.labels import first_match

# Start and end hours (inclusive) of the two daily peak periods.
PEAK_HOURS = {"Morning Peak": (6, 9), "Evening Peak": (16, 19)}


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(timestamp, "yyyy-MM")


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.hour(timestamp).cast("bigint")


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(timestamp).cast("bigint")


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= 5


def day_type(timestamp: ColumnOrName) -> Column:
    """Return ``Weekend`` or ``Weekday``, or null for null input."""
    weekend = is_weekend(timestamp)
    return F.when(weekend, "Weekend").when(~weekend, "Weekday")


def peak_period(timestamp: ColumnOrName) -> Column:
    """Classify a timestamp as ``Morning Peak``, ``Evening Peak`` or ``Off-Peak``."""
    hour = F.hour(timestamp)
    return first_match(
        [(hour.between(*hours), name) for name, hours in PEAK_HOURS.items()], "Off-Peak"
    )


def minutes_until(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded down, or null if ``end`` is not after ``start``."""
    return F.when(
        as_column(end) > as_column(start), F.timestamp_diff("MINUTE", start, end)
    )


def in_date_range(
    timestamp: ColumnOrName, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a date or timestamp is within an inclusive date range. None leaves that end unbounded.

    The column is compared directly, which allows partition pruning and row group skipping.
    """
    timestamp = as_column(timestamp)
    start_filter = timestamp >= F.lit(start_date) if start_date else F.lit(True)
    end_filter = timestamp < F.lit(end_date + timedelta(1)) if end_date else F.lit(True)
    return start_filter & end_filter


def in_last_days(timestamp: ColumnOrName, days: int, today: date) -> Column:
    """Check whether a date or timestamp falls on ``today`` or within the preceding ``days`` days."""
    return in_date_range(timestamp, today - timedelta(days), today)


def on_day(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a date or timestamp falls on ``day``."""
    return in_date_range(timestamp, day, day)
