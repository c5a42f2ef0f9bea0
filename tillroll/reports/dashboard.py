"""Dashboard aggregations over the export. A row's value is its total quantity times the catalogue price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
)

from tillroll.functions.money import safe_divide
from tillroll.operators.ranking import compute_running_sums
from tillroll.runtime import materialize_with_metrics

# A customer gets the first class whose threshold exceeds the cumulative value percentage of higher-ranked customers.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def _total_value() -> Column:
    return (
        F.sum(col("quantity_sum") * col("unit_price"))
        .cast("decimal(38,3)")
        .alias("total_value")
    )


def summarise_by_country(export: DataFrame) -> DataFrame:
    """Compute customer and item counts, quantity, value and share of total value per country."""
    countries, metrics = materialize_with_metrics(
        export.groupBy("country").agg(
            count_distinct("customer_id").alias("customer_count"),
            count_distinct("stock_code").alias("item_count"),
            F.sum("quantity_sum").alias("quantity_sum"),
            _total_value(),
        ),
        value=F.sum("total_value"),
    )
    return countries.withColumn(
        "value_share", safe_divide(col("total_value"), lit(metrics["value"]))
    )


def get_top_items(export: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` items by value in each country, breaking ties by lowest stock code.

    The export has one row per customer, item and country, so the row count equals the customer count.
    """
    items = export.groupBy("country", "stock_code", "description").agg(
        count("*").alias("customer_count"),
        F.sum("quantity_sum").alias("quantity_sum"),
        _total_value(),
    )
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("total_value"), "stock_code")
    )
    return items.select("country", rank.alias("item_rank"), *items.columns[1:]).filter(
        col("item_rank") <= top_n
    )


def assign_abc_classes(export: DataFrame) -> DataFrame:
    """Rank customers with positive value in descending order, adding their cumulative share and ABC class."""
    customers = (
        export.groupBy("customer_id").agg(_total_value()).filter("total_value > 0")
    )
    ranked, totals = compute_running_sums(
        customers,
        [desc("total_value"), "customer_id"],
        value_rank=lit(1),
        value_so_far=col("total_value"),
    )
    grand_total = lit(totals["value_so_far"])
    preceding_value = col("value_so_far") - col("total_value")
    classes = [
        when(preceding_value * 100 < grand_total * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "customer_id",
        "total_value",
        "value_rank",
        safe_divide(col("value_so_far"), grand_total).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )
