"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // MILLISECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and time windows."""
    return f"{to_millis(duration)} milliseconds"


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_millis(duration) * 1000)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_millis(end) - unix_millis(start)


def delay_ms(received_at: Column | str = "received_at") -> Column:
    """Return the delay in milliseconds from a row's event time ``ts`` to ``received_at``."""
    return millis_between("ts", received_at)


def is_received_within(
    wait: timedelta, received_at: Column | str = "received_at"
) -> Column:
    """Check whether a row was received at most ``wait`` after ``ts``. Early rows count as on time."""
    return delay_ms(received_at) <= to_millis(wait)


def period_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``, counted from the epoch."""
    return floor(unix_millis(timestamp) / to_millis(length))


def period_start(timestamp: Column | str, length: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period, such as its UTC hour."""
    return timestamp_millis(period_index(timestamp, length) * to_millis(length))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_utc(timestamp: Column | str, separator: str) -> Column:
    """Format ``timestamp`` in UTC as ``yyyy-MM-dd`` and ``HH:mm:ss``, joined by ``separator``."""

    def format_unit(unit: timedelta, modulus: int) -> Column:
        return lpad(
            pmod(period_index(timestamp, unit), lit(modulus)).cast("string"), 2, "0"
        )

    time_of_day = concat_ws(
        ":", format_unit(HOUR, 24), format_unit(MINUTE, 60), format_unit(SECOND, 60)
    )
    return concat(to_utc_date(timestamp).cast("string"), lit(separator), time_of_day)
