"""Aggregate cleaned invoice lines for the cumulative tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, max_by, sum_distinct

from tillroll.functions.money import mean_price
from tillroll.tables import TOTAL_KEY


def aggregate_quantities(lines: DataFrame, *by: str) -> DataFrame:
    """Return the line count and total quantity per customer, item and country."""
    return lines.groupBy(*by, *TOTAL_KEY).agg(
        count("*").alias("line_count"), F.sum("quantity").alias("quantity_sum")
    )


def summarise_items(lines: DataFrame, *by: str) -> DataFrame:
    """Return each item's lexicographically greatest description, and the mean and count of its distinct prices.

    Each price counts once, however many lines have it. A string maximum requires a sort aggregate,
    so the lines are first deduplicated with a hash aggregate.
    """
    deduplicated = lines.select(
        *by, "stock_code", "description", "unit_price"
    ).distinct()
    price_count = count_distinct("unit_price")
    return deduplicated.groupBy(*by, "stock_code").agg(
        # With a plain ``max``, the optimizer would remove the ``distinct`` as redundant and sort every line.
        max_by("description", "description").alias("description"),
        mean_price(sum_distinct("unit_price"), price_count).alias("unit_price"),
        price_count.alias("instances"),
    )


def sum_item_quantities(totals: DataFrame) -> DataFrame:
    """Sum the running quantity totals per item."""
    return totals.groupBy("stock_code").agg(
        F.sum("quantity_sum").alias("total_quantity")
    )
