"""Customer purchasing reports built from the history table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    zip_with,
)

from tillroll.functions.calendar import invoice_day, invoice_month, months_between
from tillroll.functions.lines import is_purchase, is_sale
from tillroll.functions.money import revenue_sum
from tillroll.operators.ranking import compute_running_sums
from tillroll.runtime import materialize, materialize_with_metrics
from tillroll.tables import REVENUE_TYPE


def compute_rfm_metrics(history: DataFrame) -> DataFrame:
    """Compute recency, invoice count and revenue for each customer with purchases.

    Recency is the number of days from the customer's last purchase to the latest date in the history.
    """
    latest_day = history.agg(F.max(invoice_day())).scalar()
    return (
        history.filter(is_purchase())
        .groupBy("customer_id")
        .agg(
            F.max(invoice_day()).alias("last_day"),
            count_distinct("invoice_no", "invoice_date").alias("invoice_count"),
            revenue_sum().alias("revenue"),
        )
        .select(
            "customer_id",
            datediff(latest_day, "last_day").alias("recency_days"),
            "invoice_count",
            "revenue",
        )
    )


def compute_rfm_scores(history: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score each customer's RFM metrics from 1 to ``num_bins`` by the share of customers who rank lower.

    The three metrics are stacked and their distinct values ranked in one pass, so ties get the same score.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("invoice_count"),
        "m_score": col("revenue"),
    }
    rfm = materialize(compute_rfm_metrics(history))
    stacked = rfm.select(
        "*",
        posexplode(
            array(*(expr.cast(REVENUE_TYPE) for expr in metrics.values()))
        ).alias("measure", "merit"),
    )
    ranked, totals = compute_running_sums(
        stacked.groupBy("measure", "merit").count(),
        ["measure", "merit"],
        position=col("count"),
    )
    num_customers = lit(totals["position"] // len(metrics)).cast("bigint")
    rank = col("position") - col("count") - col("measure") * num_customers
    scores = ranked.select(
        "measure",
        "merit",
        (1 + floor(num_bins * rank / num_customers)).cast("int").alias("score"),
    )
    return (
        stacked.join(scores, ["measure", "merit"])
        .groupBy(*rfm.columns)
        .agg(
            *(
                F.max(when(col("measure") == i, col("score"))).alias(name)
                for i, name in enumerate(metrics)
            )
        )
    )


def compute_cohort_retention(history: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    cohort_month = col("cohort_month")
    activity, metrics = materialize_with_metrics(
        history.filter(is_purchase())
        .groupBy("customer_id", invoice_month().alias("month"))
        .agg(revenue_sum().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_customers"),
            revenue_sum("revenue").alias("revenue"),
        )
        .withColumn("months_since", months_between(cohort_month, col("month"))),
        month=F.max("month").cast("string"),
    )
    cohort_age = months_between(cohort_month, lit(metrics["month"]).cast("date"))
    month_spine = activity.filter("months_since = 0").select(
        "cohort_month",
        col("active_customers").alias("cohort_size"),
        explode(sequence(lit(0), cohort_age)).alias("months_since"),
    )
    return (
        month_spine.join(activity, ["cohort_month", "months_since"], "left")
        .fillna(0, ["active_customers", "revenue"])
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )


def compute_reorder_intervals(history: DataFrame) -> DataFrame:
    """Compute reorder intervals and the next due date for each customer and item bought on multiple days.

    The collected array holds distinct dates, so its size is bounded by the date range, not the line count.
    """
    days, gaps = col("days"), col("gaps")
    gap_count = size(days) - 1
    unsorted_gaps = zip_with(
        F.slice(days, 2, gap_count), F.slice(days, 1, gap_count), datediff
    )
    median_gap = get(gaps, floor((gap_count - 1) / 2).cast("int"))
    return (
        history.filter(is_sale())
        .groupBy("customer_id", "stock_code")
        .agg(sort_array(collect_set(invoice_day())).alias("days"))
        .filter(gap_count > 0)
        .withColumn("gaps", sort_array(unsorted_gaps))
        .select(
            "customer_id",
            "stock_code",
            size(days).cast("bigint").alias("purchase_days"),
            array_max(days).alias("last_day"),
            median_gap.alias("median_gap_days"),
            array_max(gaps).alias("longest_gap_days"),
            date_add(array_max(days), median_gap).alias("next_due"),
        )
    )
