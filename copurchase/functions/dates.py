"""Column expressions over timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(at: Column) -> Column:
    """First day of the UTC calendar month, whatever the session's time zone."""
    days = F.floor(F.unix_micros(at) / 86_400_000_000).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")
