"""Column expressions for publication dates. All calculations use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslake.functions.text import as_column

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATE_TIME_WITH_OFFSET_PATTERN = (
    _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:?\d\d)\z"
)


def iso_instant(text: Column | str) -> Column:
    """The instant of an ISO date-time with offset, such as ``2024-04-30T23:30:00-0400``; otherwise null."""
    text = as_column(text)
    return F.when(
        text.rlike(_DATE_TIME_WITH_OFFSET_PATTERN), text.try_cast("timestamp")
    )


def leading_date(text: Column | str) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix as a date, ignoring any time and offset. Invalid dates return null."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(instant: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(instant))


def utc_month(instant: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(as_column(date_col).cast("string"), "-", 2)


def utc_text(instant: Column | str) -> Column:
    """An instant written like ``2024-05-01T03:30:00Z``."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}
    return F.when(F.isnotnull(instant), F.to_csv(F.struct(instant), options))
