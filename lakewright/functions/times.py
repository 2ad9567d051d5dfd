"""Date and time expressions. Timestamps are ``timestamp_ntz`` in UTC, regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column

# Group 1 captures the local date and time, without the UTC offset.
_ISO_8601 = r"\A(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp. A missing offset means UTC; invalid input returns null.

    The offset is subtracted arithmetically, which is several times faster than a per-row time zone lookup.
    """
    text = as_column(text)
    local_ts = F.regexp_extract(text, _ISO_8601, 1).try_cast("timestamp_ntz")
    offset = F.regexp_extract(
        F.substr(text, F.lit(len("yyyy-MM-ddTHH:mm"))), "[+-].*", 0
    )
    hhmm = F.rpad(F.replace(offset, F.lit(":")), 5, "0").try_cast("int")
    return local_ts - F.make_dt_interval(
        hours=(hhmm / 100).cast("int"), mins=hhmm % 100
    )


def utc_time(timestamp: datetime | Column) -> Column:
    """Convert a datetime to a UTC literal. Naive datetimes are treated as UTC; columns are returned unchanged."""
    if isinstance(timestamp, Column):
        return timestamp
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def instant_to_utc(instant: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    epoch_seconds = F.unix_micros(as_column(instant)).cast("decimal(19,0)") / 1_000_000
    return utc_time(datetime(1970, 1, 1)) + F.make_dt_interval(secs=epoch_seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 3600


def date_key(date: ColumnOrName) -> Column:
    """Convert a date or timestamp to an integer key in yyyyMMdd format."""
    date = as_column(date).cast("date")
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
