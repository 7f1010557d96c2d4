"""Date parsing and calendar arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from answerpace.functions import ColumnOrName, as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The site's timestamp format, yyyy-MM-dd'T'HH:mm:ss.SSS, with one to three fractional digits.
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}\z"
)


def timestamp_ntz_to_millis(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch milliseconds."""
    since_epoch = timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.call_function("div", since_epoch, F.expr("INTERVAL '0.001' SECOND"))


def epoch_millis(text: ColumnOrName) -> Column:
    """Parse a timestamp string in the site's format to epoch milliseconds; null if invalid.

    The regex validates the format and a TIMESTAMP_NTZ cast validates the date and time. This is
    about twice as fast as parsing with a format string and is unaffected by daylight saving time.
    """
    text = as_column(text)
    return timestamp_ntz_to_millis(
        F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a string to a timestamp; null if invalid."""
    return F.timestamp_millis(epoch_millis(text))


def epoch_seconds(text: ColumnOrName) -> Column:
    """Parse a timestamp string to epoch seconds, rounded down; null if invalid."""
    return F.unix_seconds(parse_timestamp(text))


def epoch_seconds_or_zero(text: ColumnOrName) -> Column:
    """Parse a timestamp string to fractional epoch seconds; 0 if invalid."""
    return F.coalesce(epoch_millis(text) / SECOND_MS, F.lit(0.0))


def elapsed_ms(
    start: ColumnOrName, end: ColumnOrName, whole_seconds: bool = False
) -> Column:
    """Return the milliseconds between two timestamps, optionally truncating each to seconds."""
    if whole_seconds:
        return (F.unix_seconds(end) - F.unix_seconds(start)) * SECOND_MS
    return F.unix_millis(end) - F.unix_millis(start)


def add_millis(timestamp: ColumnOrName, millis: int) -> Column:
    """Add a fixed duration to a timestamp. Unlike a day interval, it is unaffected by DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + millis * 1000)


def utc_start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_millis(F.lit((day - date(1970, 1, 1)).days * DAY_MS))


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return F.floor(F.unix_millis(timestamp) / DAY_MS).cast("int")


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_year(timestamp: ColumnOrName) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_day(timestamp))


def hour_of_week(timestamp: ColumnOrName) -> Column:
    """Return the hours since Monday 00:00 UTC, from 0 to 167."""
    hours_from_monday_to_epoch = 3 * 24
    hours = F.floor(F.unix_millis(timestamp) / HOUR_MS) + hours_from_monday_to_epoch
    return F.pmod(hours, F.lit(7 * 24)).cast("int")


def enclosing_periods(month: ColumnOrName) -> Column:
    """Return the reporting periods that contain a month: ``['2023-04', '2023', 'all']``."""
    return F.array(
        F.format_string("%04d-%02d", F.year(month), F.month(month)),
        F.format_string("%04d", F.year(month)),
        F.lit("all"),
    )
