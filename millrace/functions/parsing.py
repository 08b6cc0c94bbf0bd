"""Strict parsers for number, date and time strings. Malformed input returns null instead of raising an error.

Spark's casts are more lenient than the source formats (accepting ``' 5'``, ``'1e3'``, ``'NaN'``, or ``'2024'`` as a
date), so each parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"-?\d+"
DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"
ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
ISO_TIMESTAMP_PATTERN = rf"{ISO_DATE_PATTERN}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Minimum and maximum epoch seconds for timestamps with a four-digit year.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def matches_pattern(text: ColumnOrName, form: str) -> Column:
    """Check whether the entire string matches the regex ``form``."""
    return as_column(text).rlike(rf"\A(?:{form})\z")


def _null_unless_matches(text: ColumnOrName, form: str) -> Column:
    """Return the string if it fully matches the regex ``form``, otherwise null."""
    if isinstance(text, str):
        return F.when(matches_pattern(text, form), F.col(text))
    # The expression may be expensive, and CASE WHEN would evaluate it twice.
    return F.get(F.regexp_extract_all(text, F.lit(rf"\A(?:{form})\z"), 0), 0)


def _cast_if_matches(text: ColumnOrName, form: str, data_type: str) -> Column:
    return _null_unless_matches(text, form).try_cast(data_type)


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a plain decimal string. Decimal types round half up and return null on overflow."""
    return _cast_if_matches(text, DECIMAL_PATTERN, data_type)


def parse_whole(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def parse_money(text: ColumnOrName) -> Column:
    """Parse a currency amount such as ``$1,234.50`` as a double."""
    return parse_number(F.translate(text, "$,", ""))


def parse_first_amount(text: ColumnOrName) -> Column:
    """Extract the first amount from free text. Both ``60,000`` and ``60k`` parse as 60000."""
    amount_pattern = r"(\d[\d,]*(?:\.\d+)?)([kK]?)"
    multiplier = F.when(F.regexp_extract(text, amount_pattern, 2) == "", 1).otherwise(
        1000
    )
    return parse_money(F.regexp_extract(text, amount_pattern, 1)) * multiplier


def parse_percent(text: ColumnOrName) -> Column:
    """Parse the integer before a trailing ``%``. Return 0 if it is malformed, or null if the ``%`` is missing."""
    text = as_column(text)
    return F.when(
        text.endswith("%"),
        F.coalesce(parse_whole(F.left(text, F.length(text) - 1)), F.lit(0)),
    )


def parse_money_range(text: ColumnOrName) -> tuple[Column, Column]:
    """The low and the high end of a range such as ``$40000 - $55000``."""
    stripped = F.translate(text, "$", "")
    low = F.regexp_extract(stripped, r"\A[\d.]+", 0)
    high = F.regexp_extract(stripped, r"- ([\d.]+)\z", 1)
    return parse_number(low), parse_number(high)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, "date")


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyyMMdd`` date."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(matches_pattern(text, r"\d{8}"), iso_date.try_cast("date"))


def parse_instant(text: ColumnOrName, form: str | None = None) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, applying any UTC offset.

    ``form`` is an optional regex that restricts the accepted formats.
    """
    if form:
        return _cast_if_matches(text, form, "timestamp")
    iso = _null_unless_matches(text, ISO_TIMESTAMP_PATTERN)
    # Seconds are optional in ISO 8601, but Spark requires them before an offset.
    with_seconds = F.regexp_replace(iso, r"\A(.{16})(?=[Z+-])", "$1:00")
    return F.coalesce(iso.try_cast("timestamp"), with_seconds.try_cast("timestamp"))


def parse_date_and_time(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine a ``yyyy-MM-dd`` date and an ``HH:mm:ss`` or ``HH:mm`` time into a timestamp."""
    return parse_instant(
        F.concat(date_text, F.lit(" "), time_text),
        rf"{ISO_DATE_PATTERN} \d\d:\d\d(?::\d\d)?",
    )


def parse_clock_time(text: ColumnOrName) -> Column:
    """Return the string if it is a valid ``HH:mm:ss`` time, otherwise null."""
    return _null_unless_matches(text, TIME_PATTERN)


def parse_duration(text: ColumnOrName) -> Column:
    """Convert the time part of an ISO 8601 duration such as ``PT1H2M3S`` to seconds. Empty strings return null."""

    def to_seconds(unit: str, seconds_per_unit: int) -> Column:
        digits = F.regexp_extract(
            text, rf"\A[^T]*+T.*?(?<!\d)(\d++)(?:\.\d++)?{unit}", 1
        )
        return F.try_multiply(
            F.concat(F.lit("0"), digits).try_cast("bigint"), F.lit(seconds_per_unit)
        )

    total_seconds = F.try_add(
        F.try_add(to_seconds("H", 3600), to_seconds("M", 60)), to_seconds("S", 1)
    )
    return F.when(as_column(text) != "", total_seconds)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day. Invalid dates return null instead of rolling over."""
    zero = F.lit(0)
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    parts = [part.try_cast("int") for part in (year, month, day)]
    return F.when(
        in_range, F.try_make_timestamp_ntz(*parts, zero, zero, zero).cast("date")
    )


def timestamp_from_epoch(epoch: Column, per_second: int = 1) -> Column:
    """Convert Unix epoch time to a timestamp. Use ``per_second=1000`` for milliseconds."""
    min_epoch, max_epoch = (bound * per_second for bound in EPOCH_RANGE)
    micros = (epoch * F.lit(1_000_000 // per_second).cast("bigint")).cast("bigint")
    return F.when(epoch.between(min_epoch, max_epoch), F.timestamp_micros(micros))
