"""Arithmetic and formatting for timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``timestampdiff`` first convert to the session time zone, which shifts
timestamps that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def days(num_days: float) -> Column:
    """Return an interval literal of ``num_days`` 24-hour days."""
    return F.expr(f"INTERVAL '{timedelta(days=num_days).total_seconds():.6f}' SECOND")


def micros_between(start: str, end: str) -> Column:
    """Return the exact number of microseconds from column ``start`` to column ``end``."""
    return F.expr(f"({end} - {start}) div INTERVAL '0.000001' SECOND")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from column ``start`` to column ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def days_between(start: str, end: str) -> Column:
    """Return the fractional days from column ``start`` to column ``end``."""
    return micros_between(start, end) / MICROS_PER_DAY


def week_of(time: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.to_date(time), "week")


def truncate_to_month(time: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(time), "month")


def format_timestamp_micros(time: Column) -> Column:
    """Format a timestamp with exactly six fractional digits, such as ``2024-02-05 01:02:03.000000``."""
    text = time.cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )
