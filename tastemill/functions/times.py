"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60 * 1_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(timestamp_col: str, period_micros: int) -> Column:
    """Return the period index since the Unix epoch, rounding down for pre-epoch timestamps too."""
    micros = f"unix_micros({timestamp_col})"
    return F.expr(f"({micros} - pmod({micros}, {period_micros})) div {period_micros}")


def utc_hour(timestamp_col: str) -> Column:
    return F.timestamp_micros(period_number(timestamp_col, HOUR) * HOUR)


def utc_date(timestamp_col: str) -> Column:
    return F.date_from_unix_date(period_number(timestamp_col, DAY).cast("int"))


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp_col), "month")
