"""UTC date and time functions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
_SECONDS_PER_DAY = 86_400


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` followed by ``Z`` or an offset; return null if invalid."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)
