"""Exact arithmetic on prices and revenue."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_divide,
    when,
)

from tillroll.tables import CATALOGUE_PRICE_TYPE, REVENUE_TYPE


def line_value() -> Column:
    """Return quantity times unit price."""
    return col("quantity") * col("unit_price")


def revenue_sum(amount: Column | str | None = None) -> Column:
    """Return the exact sum of ``amount`` (line values by default), or 0 if there are no non-null values."""
    return coalesce(F.sum(line_value() if amount is None else amount), lit(0)).cast(
        REVENUE_TYPE
    )


def mean_price(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to three decimals, or null if the count is 0.

    Decimal division rounds its result, which can cause double rounding errors when the count is large.
    Integer division in thousandths avoids the intermediate rounding.
    """
    scaled_total = F.abs(total.cast("decimal(32,4)")) * 2000
    thousandths = call_function(
        "div", scaled_total + F.abs(count), nullif(F.abs(count) * 2, lit(0))
    )
    sign = when((total < 0) == (count < 0), 1).otherwise(-1)
    return (sign * thousandths * lit(Decimal("0.001"))).cast(CATALOGUE_PRICE_TYPE)


def value_of_units(units: Column, revenue: Column, units_sold: Column) -> Column:
    """Value ``units`` at the mean price ``revenue / units_sold``, rounding once to four decimals, half away from zero.

    Revenue and units sold must be positive. The quotient and remainder of the price are multiplied
    separately, as integers, to avoid intermediate rounding and overflow.
    """
    scaled_revenue = revenue.cast("decimal(32,4)") * 10_000
    abs_units = F.abs(units).cast("decimal(19)")
    quotient = call_function("div", scaled_revenue, units_sold)
    remainder = (scaled_revenue % units_sold).cast("bigint")
    value = quotient * abs_units + call_function(
        "div", remainder * abs_units * 2 + units_sold, units_sold * 2
    )
    return (
        when(units < 0, -value).otherwise(value).cast("decimal(32)")
        * lit(Decimal("0.0001"))
    ).cast(REVENUE_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0. Wide decimals would keep only six decimal places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
