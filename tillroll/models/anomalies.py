"""Detect anomalous invoices relative to each customer's history.

Each invoice has three features:

* size: the log of its total units;
* price: the mean log ratio of its prices to each item's median price;
* mix: the fraction of its lines whose item appears on none of the customer's other invoices.

Each feature is converted to a z-score against the customer's other invoices. This leave-one-out
baseline prevents an outlier from masking itself. The baseline needs only sums, so a customer's
invoices are never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    ln,
    log1p,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.money import revenue_sum
from tillroll.operators.ranking import compute_lower_medians
from tillroll.runtime import materialize, materialize_with_metrics
from tillroll.tables import INVOICE_KEY

# Minimum standard deviation per feature, so that negligible differences are not flagged.
TRAITS = {"size": 0.2, "price": 0.05, "mix": 0.05}
# Weight, in invoices, of the population prior in every baseline. It provides a fallback for new customers.
_PRIOR_INVOICE_COUNT = 5
_MIN_PRICE = 0.01


def _compute_invoice_features(history: DataFrame) -> DataFrame:
    def log_price(column_name: str) -> Column:
        return ln(greatest(col(column_name).cast("double"), lit(_MIN_PRICE)))

    invoices = (
        history.join(
            materialize(compute_lower_medians(history, "stock_code", "unit_price")),
            "stock_code",
        )
        .groupBy(*INVOICE_KEY)
        .agg(
            count("*").alias("line_count"),
            revenue_sum().alias("revenue"),
            log1p(F.sum(F.abs(col("quantity").cast("bigint")))).alias("size"),
            avg(log_price("unit_price") - log_price("median")).alias("price"),
        )
    )
    invoice_hash = xxhash64(*INVOICE_KEY)
    one_off_counts = (
        history.groupBy("customer_id", "stock_code")
        .agg(
            F.min(invoice_hash).alias("invoice"),
            F.max(invoice_hash).alias("highest"),
            count("*").alias("lines"),
        )
        .filter("invoice = highest")
        .groupBy("customer_id", "invoice")
        .agg(F.sum("lines").alias("one_off_lines"))
    )
    # Smooth the ratio with two extra lines; otherwise every invoice for a single new item would be an outlier.
    one_off_ratio = zeroifnull("one_off_lines") / (col("line_count") + 2)
    joined = invoices.withColumn("invoice", invoice_hash).join(
        one_off_counts, ["customer_id", "invoice"], "left"
    )
    return joined.withColumn("mix", one_off_ratio)


def score_invoices(history: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each invoice and flag it if any absolute z-score exceeds ``threshold``, listing those in ``reasons``."""
    invoices, prior = materialize_with_metrics(
        _compute_invoice_features(history),
        **{f"{name}_sum": avg(name) * _PRIOR_INVOICE_COUNT for name in TRAITS},
        **{
            f"{name}_squares": avg(F.pow(name, 2)) * _PRIOR_INVOICE_COUNT
            for name in TRAITS
        },
    )
    customer_stats = invoices.groupBy("customer_id").agg(
        count("*").alias("invoices"),
        *(F.sum(name).alias(f"{name}_sum") for name in TRAITS),
        *(F.sum(F.pow(name, 2)).alias(f"{name}_squares") for name in TRAITS),
    )

    def z_score(name: str) -> Column:
        value = col(name)
        effective_count = col("invoices") - 1 + _PRIOR_INVOICE_COUNT
        mean = (col(f"{name}_sum") - value + prior[f"{name}_sum"]) / effective_count
        variance = (
            col(f"{name}_squares") - value**2 + prior[f"{name}_squares"]
        ) / effective_count - mean**2
        return F.round(
            (value - mean) / sqrt(greatest(variance, lit(TRAITS[name] ** 2))), 3
        )

    reasons = [when(F.abs(f"{name}_score") > threshold, name) for name in TRAITS]
    # Materializing the stats lets Spark broadcast them if they are small enough, or else split skewed partitions.
    return (
        invoices.join(materialize(customer_stats), "customer_id")
        .select(
            *INVOICE_KEY,
            "line_count",
            "revenue",
            *(z_score(name).alias(f"{name}_score") for name in TRAITS),
        )
        .withColumn("reasons", concat_ws(",", *reasons))
        .withColumn("flagged", col("reasons") != "")
    )
