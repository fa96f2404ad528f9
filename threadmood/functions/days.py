"""Convert epoch seconds to UTC dates and months, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source incorrectly assigns this date to some comments, so time series exclude it.
INVALID_DATE = "2018-12-31"


def utc_day(seconds: str = "created_utc") -> Column:
    """Return the UTC date as a date column."""
    return F.expr(_utc_day_sql(seconds))


def utc_day_text(seconds: str = "created_utc") -> Column:
    """Return the UTC date formatted as ``yyyy-MM-dd``."""
    return F.expr(f"string({_utc_day_sql(seconds)})")


def utc_month(seconds: str = "created_utc") -> Column:
    """Return the UTC month formatted as ``yyyy-MM``."""
    day_sql = f"string({_utc_day_sql(seconds)})"
    return F.expr(f"left({day_sql}, length({day_sql}) - length('-dd'))")


def has_valid_date(seconds: str = "created_utc") -> Column:
    """Return a time series filter that excludes null dates and ``INVALID_DATE``."""
    return F.expr(f"{_utc_day_sql(seconds)} != DATE '{INVALID_DATE}'")


def _utc_day_sql(seconds: str) -> str:
    return f"date_from_unix_date(try_cast(floor({seconds} / (24 * 60 * 60)) AS int))"
