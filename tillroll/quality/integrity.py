"""Inspection helpers and cross-table integrity checks for the stored tables."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    first,
    lit,
    when,
    zeroifnull,
)

from tillroll.functions.text import normalise_text
from tillroll.operators.aggregates import sum_item_quantities
from tillroll.operators.merge import join_old_and_new
from tillroll.tables import TOTAL_KEY, Table


def _union_tables(table_dfs: Iterable[tuple[Table, DataFrame]]) -> DataFrame:
    """Union the DataFrames by name, adding a ``table_name`` column. Missing columns are filled with null."""
    tagged_dfs = (
        df.select(lit(table.name).alias("table_name"), "*") for table, df in table_dfs
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def count_rows(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return _union_tables(
        (table, df.agg(count("*").alias("row_count"))) for table, df in tables.items()
    )


def preview_tables(tables: Mapping[Table, DataFrame], num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows of each table in key order. Each task keeps only its local top N."""
    return _union_tables(
        (table, df.orderBy(*table.key).limit(num_rows)) for table, df in tables.items()
    )


def describe_columns(tables: Mapping[Table, DataFrame]) -> str:
    """Format the column names and types, one line per table."""
    return "\n".join(
        f"{table.name}: {', '.join(f'{name} {dtype}' for name, dtype in df.dtypes)}"
        for table, df in tables.items()
    )


def find_key_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Find primary keys that are duplicated within their table or contain a null."""

    def find_table_violations(table: Table, df: DataFrame) -> DataFrame:
        has_null_key = expr(" or ".join(f"{name} is null" for name in table.key))
        key_counts = df.groupBy(*table.key).agg(
            count("*").alias("row_count"), has_null_key.alias("null_key")
        )
        return key_counts.filter("row_count > 1 or null_key")

    return _union_tables(
        (table, find_table_violations(table, df)) for table, df in tables.items()
    )


def reconcile_totals_with_history(totals: DataFrame, history: DataFrame) -> DataFrame:
    """Find keys that are missing from either the totals or the history, or whose quantity sums differ."""
    stored_sum = col("stored_sum")
    history_sum = col("history_sum")
    kind = (
        when(history_sum.isNull(), "only_totals")
        .when(stored_sum.isNull(), "only_history")
        .otherwise("differs")
    )
    return (
        totals.unionByName(history, allowMissingColumns=True)
        .groupBy(*TOTAL_KEY)
        .agg(
            F.sum("quantity_sum").alias("stored_sum"),
            F.sum("quantity").alias("history_sum"),
        )
        .filter(~stored_sum.eqNullSafe(history_sum))
        .withColumns(
            {
                "difference": zeroifnull(stored_sum) - zeroifnull(history_sum),
                "kind": kind,
            }
        )
    )


def find_country_variants(totals: DataFrame) -> DataFrame:
    """Find case or whitespace variants of each country's most common spelling, and summarise their totals."""
    country_window = Window.partitionBy(normalise_text(col("country"))).orderBy(
        desc("total_count"), "country"
    )
    return (
        totals.groupBy("country")
        .agg(
            count("*").alias("total_count"), F.sum("quantity_sum").alias("quantity_sum")
        )
        .withColumn("usual_spelling", first("country").over(country_window))
        .filter("country != usual_spelling")
        .select("country", "usual_spelling", "total_count", "quantity_sum")
    )


def reconcile_item_balances(
    totals: DataFrame, history: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compare each item across the totals, history and catalogue.

    If every load completed, the quantities match and no column is null.
    """
    history_by_item = history.groupBy("stock_code").agg(
        count("*").alias("history_rows"), F.sum("quantity").alias("history_quantity")
    )
    return (
        sum_item_quantities(totals)
        .join(history_by_item, "stock_code", "full")
        .join(catalogue.select("stock_code", "instances"), "stock_code", "full")
    )


def find_orphaned_totals(
    totals: DataFrame, catalogue: DataFrame, staged_items: DataFrame
) -> DataFrame:
    """Summarise the totals of each item missing from the catalogue, and flag whether the item is staged.

    The export drops these totals.
    """
    staged_codes = staged_items.select(
        "stock_code", lit(True).alias("staged")
    ).distinct()
    return (
        totals.join(catalogue, "stock_code", "left_anti")
        .groupBy("stock_code")
        .agg(
            count("*").alias("total_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("quantity_sum").alias("quantity_sum"),
        )
        .join(staged_codes, "stock_code", "left")
        .fillna({"staged": False})
    )


def compare_staged_to_stored(
    table: Table, stored: DataFrame, staged: DataFrame
) -> DataFrame:
    """Join each staged row to the stored row it would be merged with. ``known`` flags existing keys."""
    value_columns = [name for name in table.columns if name not in table.key]
    return join_old_and_new(stored, staged, table.key, "right").select(
        *table.key,
        *(col(f"new.{name}").alias(f"staged_{name}") for name in value_columns),
        *(col(f"old.{name}").alias(f"stored_{name}") for name in value_columns),
        col("old").isNotNull().alias("known"),
    )
