"""Analyse how valid lines contribute to the running totals and the catalogue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    size,
    when,
)

from tillroll.functions.money import mean_price
from tillroll.operators.aggregates import aggregate_quantities
from tillroll.operators.merge import blend_prices, merge_in_order
from tillroll.tables import FIELDS, TOTAL_KEY


def find_duplicate_lines(valid_df: DataFrame) -> DataFrame:
    """Return parsed lines that are duplicated within or across batches.

    ``collect_set`` holds each batch id once per line, regardless of the number of duplicates. Using a
    distinct count instead would shuffle all lines twice.
    """
    # Spark uses sort-based aggregation for collect_set, which is fastest with the date as the first key.
    grouped = valid_df.groupBy(
        "invoice_date", *(name for name in FIELDS if name != "invoice_date")
    )
    return (
        grouped.agg(
            count("*").alias("copies"), collect_set("batch_id").alias("batches")
        )
        .filter("copies > 1")
        .select(
            *FIELDS,
            "copies",
            size("batches").cast("bigint").alias("batch_count"),
            array_min("batches").alias("first_batch_id"),
            array_max("batches").alias("last_batch_id"),
        )
    )


def summarise_item_prices(clean_df: DataFrame) -> DataFrame:
    """Return the line count and the first and last invoice dates for each item and unit price."""
    return clean_df.groupBy("stock_code", "unit_price").agg(
        count("*").alias("line_count"),
        F.min("invoice_date").alias("first_seen"),
        F.max("invoice_date").alias("last_seen"),
    )


def build_change_feed(clean_df: DataFrame, initial_totals_df: DataFrame) -> DataFrame:
    """Return each running total before and after every batch that affects it.

    The initial totals are included with a null ``batch_id``, so they sort first. Each window partition
    holds at most one row per batch, regardless of how many lines the key has.
    """
    deltas_df = aggregate_quantities(clean_df, "batch_id").unionByName(
        initial_totals_df, allowMissingColumns=True
    )
    preceding_window = (
        Window.partitionBy(*TOTAL_KEY)
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deltas_df.withColumn("old_sum", F.sum("quantity_sum").over(preceding_window))
        .filter("batch_id is not null")
        .select(
            "batch_id",
            *TOTAL_KEY,
            when(isnull("old_sum"), "inserted").otherwise("updated").alias("action"),
            "old_sum",
            col("quantity_sum").alias("delta"),
            (coalesce("old_sum", lit(0)) + col("quantity_sum")).alias("new_sum"),
        )
    )


def compute_price_drift(clean_df: DataFrame) -> DataFrame:
    """Compare each item's running price, merged in batch order, with the mean price across all its lines."""
    price_counts_df = clean_df.groupBy("stock_code", "batch_id", "unit_price").count()
    batch_prices_df = price_counts_df.groupBy("stock_code", "batch_id").agg(
        mean_price(F.sum("unit_price"), count("*")).alias("unit_price"),
        count("*").alias("instances"),
        F.sum(col("unit_price") * col("count")).alias("charged"),
        F.sum("count").alias("line_count"),
    )
    merged_price = merge_in_order(("unit_price", "instances"), "batch_id", blend_prices)
    item_prices_df = batch_prices_df.groupBy("stock_code").agg(
        merged_price["unit_price"].alias("running_price"),
        mean_price(F.sum("charged"), F.sum("line_count")).alias("line_mean_price"),
        F.sum("line_count").alias("line_count"),
    )
    drift = col("running_price") - col("line_mean_price")
    return item_prices_df.select(
        "stock_code",
        "running_price",
        "line_mean_price",
        drift.alias("drift"),
        "line_count",
    )
