"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_difference(start_col: str, end_col: str) -> Column:
    """Return the calendar year of ``end_col`` minus that of ``start_col``, not the number of completed years."""
    return F.year(end_col) - F.year(start_col)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds from ``start_col`` to ``end_col``, truncated toward zero."""
    return (F.col(end_col) - F.col(start_col)).cast("long")


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional hours from ``start_col`` to ``end_col``."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(20, 6)").cast(
        "double"
    ) / 3600


def one_day_after(time_col: str) -> Column:
    """Add 24 hours to a timestamp."""
    return F.col(time_col) + F.expr("INTERVAL 24 HOURS")


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift times that fall in a daylight saving gap."""
    return F.col(time_col).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time_col)
    )


def year_month(time_col: str) -> Column:
    """Return the year and month as a YYYYMM integer, such as 220501."""
    return F.year(time_col) * 100 + F.month(time_col)
