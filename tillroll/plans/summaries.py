"""Summary tables that a load can maintain: the running totals, the catalogue and two optional aggregates."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions.calendar import invoice_month
from tillroll.functions.money import revenue_sum
from tillroll.operators.aggregates import summarise_items, aggregate_quantities
from tillroll.plans.running_tables import (
    upsert_aggregates,
    upsert_catalogue,
    upsert_totals,
)
from tillroll.plans.staging import with_catalogue_price
from tillroll.sources.store import Transaction
from tillroll.tables import (
    CATALOGUE,
    REVENUE_TYPE,
    STAGED_ITEMS,
    STAGED_TOTALS,
    TOTALS,
    Table,
)

INVOICE_TOTALS = Table(
    "invoice_totals",
    {
        "customer_id": "string",
        "invoice_no": "string",
        "quantity_sum": "bigint",
        "line_count": "bigint",
        "first_batch_id": "bigint",
        "last_batch_id": "bigint",
    },
    ("customer_id", "invoice_no"),
    combiners={
        "quantity_sum": F.sum,
        "line_count": F.sum,
        "first_batch_id": F.min,
        "last_batch_id": F.max,
    },
)
MONTHLY_REVENUE = Table(
    "monthly_revenue",
    {
        "invoice_month": "date",
        "stock_code": "string",
        "line_count": "bigint",
        "quantity_sum": "bigint",
        "revenue": REVENUE_TYPE,
        "last_batch_id": "bigint",
    },
    ("invoice_month", "stock_code"),
    partition="invoice_month",
    combiners={
        "line_count": F.sum,
        "quantity_sum": F.sum,
        "revenue": F.sum,
        "last_batch_id": F.max,
    },
)


@dataclass(frozen=True)
class Summary:
    """Defines how a load incrementally maintains a summary ``table``.

    ``summarise`` aggregates clean lines into rows for the ``staging`` table, one per ``batch_id`` and key.
    ``merge`` takes one batch's staged rows and its id, and may return metrics for the load report.
    """

    table: Table
    staging: Table
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[Transaction, DataFrame, int], Mapping[str, int] | None]

    @classmethod
    def accumulating(
        cls, table: Table, summarise: Callable[[DataFrame], DataFrame]
    ) -> "Summary":
        """Create a summary of sum, min and max aggregates."""

        def merge(txn: Transaction, staged_df: DataFrame, batch_id: int) -> None:
            upsert_aggregates(txn, table, staged_df)

        return cls(
            table,
            Table(f"staged_{table.name}", table.columns, table.key),
            summarise,
            merge,
        )


def _aggregate_invoice_quantities(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("batch_id", *INVOICE_TOTALS.key)
        .agg(F.sum("quantity").alias("quantity_sum"), count("*").alias("line_count"))
        .withColumns(
            {"first_batch_id": col("batch_id"), "last_batch_id": col("batch_id")}
        )
    )


def _aggregate_monthly_revenue(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("batch_id", invoice_month().alias("invoice_month"), "stock_code")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("quantity_sum"),
            revenue_sum().alias("revenue"),
        )
        .withColumn("last_batch_id", col("batch_id"))
    )


RUNNING_TOTALS = Summary(
    TOTALS,
    STAGED_TOTALS,
    summarise=lambda clean: aggregate_quantities(clean, "batch_id").withColumnRenamed(
        "line_count", "entries"
    ),
    merge=lambda txn, staged_df, batch_id: upsert_totals(txn, staged_df, STAGED_TOTALS),
)
RUNNING_CATALOGUE = Summary(
    CATALOGUE,
    STAGED_ITEMS,
    summarise=lambda clean: summarise_items(clean, "batch_id"),
    merge=lambda txn, staged_df, batch_id: upsert_catalogue(
        txn, with_catalogue_price(staged_df), batch_id
    ),
)
# Quantities per customer and invoice number, the other grain at which totals are queried.
RUNNING_INVOICE_TOTALS = Summary.accumulating(
    INVOICE_TOTALS, _aggregate_invoice_quantities
)
# Revenue per month and item. A batch rewrites only the month partitions it affects.
RUNNING_MONTHLY_REVENUE = Summary.accumulating(
    MONTHLY_REVENUE, _aggregate_monthly_revenue
)
OPTIONAL_SUMMARIES = {
    summary.table.name: summary
    for summary in (RUNNING_INVOICE_TOTALS, RUNNING_MONTHLY_REVENUE)
}
