"""UTC date and timestamp helpers that are independent of the session time zone.

``to_date`` and ``date_format`` use the session time zone, so these work on epoch microseconds.
"""

import datetime

from feedlake.functions.sql import Sql, floor_div, literal

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_today() -> datetime.date:
    """Return the current date in UTC."""
    return datetime.datetime.now(datetime.UTC).date()


def floor_time(timestamp: Sql, interval_micros: int) -> Sql:
    """Round ``timestamp`` down to a multiple of ``interval_micros`` since the Unix epoch."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {interval_micros}L))"


def floor_to_millis(timestamp: Sql) -> Sql:
    """Round ``timestamp`` down to millisecond precision."""
    return floor_time(timestamp, 1000)


def utc_date(timestamp: Sql) -> Sql:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(int({floor_div(f'unix_micros({timestamp})', MICROS_PER_DAY)}))"


def to_utc_ntz(timestamp: Sql) -> Sql:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` in UTC."""
    elapsed = f"INTERVAL '0.000001' SECOND * unix_micros({timestamp})"
    return f"(TIMESTAMP_NTZ'1970-01-01 00:00:00' + {elapsed})"


def format_timestamp_ntz(
    timestamp: Sql, *, separator: str = "T", digits: int = 6
) -> Sql:
    """Format a ``TIMESTAMP_NTZ`` as ``yyyy-MM-dd<separator>HH:mm:ss`` plus fractional seconds."""
    date_time = f"replace(substring_index(string({timestamp}), '.', 1), ' ', {literal(separator)})"
    fraction = f"rpad(split_part(string({timestamp}), '.', 2), {digits}, '0')"
    return f"concat({date_time}, '.', {fraction})" if digits else date_time
