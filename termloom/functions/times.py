"""Date and time helpers that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of `timestamp` as a string, e.g. '2024-03'."""
    days = F.floor(F.unix_seconds(timestamp) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")
