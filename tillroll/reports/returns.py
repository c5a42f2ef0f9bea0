"""Reports on transactions in the audit table: cancellations, guest sales and service codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, max_by, when

from tillroll.functions.calendar import invoice_month, minutes_between
from tillroll.functions.lines import is_cancellation, is_credit_note, is_sale
from tillroll.functions.money import safe_divide, revenue_sum
from tillroll.operators.asof import asof_join
from tillroll.runtime import materialize


def summarise_rejected_value(audit: DataFrame, history: DataFrame) -> DataFrame:
    """Sum the value of rejected lines by month and cause, and compare it with the month's accepted value."""
    cause = (
        when(is_credit_note(), "cancellation")
        .when(isnull("customer_id"), "no_customer")
        .when(col("stock_code").rlike(r"\A\d{5}\z"), "other")
        .otherwise("stock_code")
    )
    month = invoice_month().alias("invoice_month")
    return (
        audit.groupBy(month, cause.alias("cause"))
        .agg(count("*").alias("line_count"), revenue_sum().alias("rejected_value"))
        .join(
            history.groupBy(month).agg(revenue_sum().alias("accepted_value")),
            "invoice_month",
            "left",
        )
        .fillna(0, "accepted_value")
        .withColumn(
            "rejected_ratio", safe_divide(col("rejected_value"), col("accepted_value"))
        )
    )


def match_cancellations(audit: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each cancellation to the latest sale for its customer and item, breaking ties by highest id."""
    join_keys = ["customer_id", "stock_code"]
    cancellations = materialize(
        audit.filter(is_cancellation()).select(
            "id", *join_keys, "invoice_date", "quantity"
        )
    )
    sales = (
        history.filter(is_sale())
        .join(cancellations.select(*join_keys).distinct(), join_keys, "left_semi")
        .groupBy(*join_keys, "invoice_date")
        .agg(F.max("id").alias("id"), max_by("quantity", "id").alias("quantity"))
    )
    return asof_join(cancellations, sales, join_keys, "invoice_date").select(
        col("id").alias("cancellation_id"),
        col("latest.id").alias("purchase_id"),
        minutes_between(col("latest.invoice_date"), col("invoice_date")).alias(
            "minutes_since"
        ),
        (col("quantity") < -col("latest.quantity")).alias("exceeds_purchase"),
    )


def compute_return_rates(audit: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the sold, returned and net quantities and the return rate per item.

    Guest cancellations are excluded because guest sales are excluded too.
    """
    cancellations = audit.filter(is_cancellation()).dropna(
        subset=["customer_id", "stock_code"]
    )
    quantity = col("quantity").cast("bigint")
    sold = col("sold_quantity")
    returned = col("returned_quantity")
    return (
        history.filter(is_sale())
        .unionByName(cancellations)
        .groupBy("stock_code")
        .agg(
            F.sum(greatest(quantity, lit(0))).alias("sold_quantity"),
            F.sum(greatest(-quantity, lit(0))).alias("returned_quantity"),
        )
        .withColumns(
            {
                "net_quantity": sold - returned,
                "return_rate": safe_divide(returned, sold),
            }
        )
    )
