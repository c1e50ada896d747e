"""Time-zone-independent date helpers. A month is represented by the date of its first day."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trunc


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of ``day``'s month, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def trunc_to_month(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index in which consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return month_index(end) - month_index(start)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for comparison with source timestamps."""
    return lit(value.isoformat()).cast("timestamp_ntz")
