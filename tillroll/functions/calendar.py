"""Calendar arithmetic on local timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    hour,
    make_dt_interval,
    minute,
    month,
    trunc,
    year,
)


def invoice_day() -> Column:
    return col("invoice_date").cast("date")


def invoice_month() -> Column:
    """Return the first day of the invoice's month."""
    return trunc(invoice_day(), "month")


def slot_start(timestamp: Column, minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``minutes`` since midnight."""
    slot_index = floor((hour(timestamp) * 60 + minute(timestamp)) / minutes)
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        mins=(slot_index * minutes).cast("int")
    )


def months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return (end - start).cast("interval minute").cast("bigint")
