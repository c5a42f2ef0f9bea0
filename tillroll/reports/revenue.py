"""Revenue reports by period and country, built from the history table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    get,
    grouping,
    grouping_id,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from tillroll.functions.calendar import invoice_day, invoice_month
from tillroll.functions.lines import is_purchase
from tillroll.functions.money import revenue_sum, value_of_units
from tillroll.runtime import materialize_with_metrics
from tillroll.tables import INVOICE_KEY, REVENUE_TYPE

# Indexed by the grouping id of a cube over country and month.
GRAINS = ["country_month", "country", "month", "all"]


def build_revenue_cube(history: DataFrame) -> DataFrame:
    """Aggregate lines, invoices, customers and revenue by country and month, with all subtotals.

    The cube replicates its input rows, so lines are pre-aggregated by customer, country and month.
    An invoice can span several countries; cross-country totals count it only under the first.
    """
    is_first_country = (
        row_number().over(Window.partitionBy(*INVOICE_KEY).orderBy("country")) == 1
    )
    customer_totals = (
        history.groupBy(*INVOICE_KEY, "country")
        .agg(count("*").alias("lines"), revenue_sum().alias("revenue"))
        .withColumn("first_country", is_first_country)
        .groupBy("customer_id", "country", invoice_month().alias("invoice_month"))
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("invoices"),
            count_if("first_country").alias("first_invoices"),
            F.sum("revenue").alias("revenue"),
        )
    )
    invoice_count = when(grouping("country") == 0, F.sum("invoices")).otherwise(
        F.sum("first_invoices")
    )
    return (
        customer_totals.cube("country", "invoice_month")
        .agg(
            get(lit(GRAINS), grouping_id().cast("int")).alias("grain"),
            F.sum("lines").alias("line_count"),
            invoice_count.alias("invoice_count"),
            count_distinct("customer_id").alias("customer_count"),
            revenue_sum("revenue").alias("revenue"),
        )
        .select(
            "grain",
            "country",
            "invoice_month",
            "line_count",
            "invoice_count",
            "customer_count",
            "revenue",
        )
    )


def compute_daily_trend(history: DataFrame) -> DataFrame:
    """Compute daily revenue per country, with rolling 7-day and cumulative totals.

    Missing days between a country's first and last sale are filled with zero. The window functions
    run over daily aggregates, so they scale with the date range rather than the line count.
    """
    country_window = Window.partitionBy("country").orderBy("sale_day")
    gap_end = coalesce(date_sub(lead("sale_day").over(country_window), 1), "sale_day")
    daily_revenue = (
        history.groupBy("country", invoice_day().alias("sale_day"))
        .agg(revenue_sum().alias("revenue"))
        .withColumn("days", sequence("sale_day", gap_end))
        .select("country", "revenue", posexplode("days").alias("days_idle", "sale_day"))
        .withColumn(
            "revenue",
            when(col("days_idle") == 0, col("revenue")).otherwise(0).cast(REVENUE_TYPE),
        )
    )
    return daily_revenue.select(
        "country",
        "sale_day",
        "revenue",
        F.sum("revenue").over(country_window.rowsBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue")
        .over(country_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("revenue_to_date"),
    )


def compute_monthly_bridge(history: DataFrame) -> DataFrame:
    """Decompose each item's month-over-month revenue change into volume, price and assortment effects.

    The volume effect is the change in units at the previous month's mean price, and the remainder is the
    price effect. If an item sold in only one of the two months, its entire change is the assortment effect.
    """
    month = col("invoice_month")
    is_previous_month = col("months_ahead") == 1
    monthly_sales, bounds = materialize_with_metrics(
        history.filter(is_purchase())
        .groupBy(invoice_month().alias("invoice_month"), "stock_code")
        .agg(F.sum("quantity").alias("units"), revenue_sum().alias("revenue")),
        first=F.min(month).cast("string"),
        last=F.max(month).cast("string"),
    )
    revenue_delta = col("revenue") - col("previous_revenue")
    unit_delta = col("units") - col("previous_units")
    volume = value_of_units(unit_delta, col("previous_revenue"), col("previous_units"))
    effects = {
        "volume": volume,
        "price": revenue_delta - volume,
        "assortment": when(unit_delta.isNull(), revenue_delta),
    }
    return (
        monthly_sales.withColumn("months_ahead", explode(lit([0, 1])))
        .withColumn("invoice_month", add_months(month, col("months_ahead")))
        .filter(
            (month > lit(bounds["first"]).cast("date"))
            & (month <= lit(bounds["last"]).cast("date"))
        )
        .groupBy("invoice_month", "stock_code")
        .agg(
            revenue_sum(when(is_previous_month, col("revenue"))).alias(
                "previous_revenue"
            ),
            revenue_sum(when(~is_previous_month, col("revenue"))).alias("revenue"),
            F.sum(when(is_previous_month, col("units"))).alias("previous_units"),
            F.sum(when(~is_previous_month, col("units"))).alias("units"),
        )
        .withColumns(
            {
                f"{name}_effect": zeroifnull(effect).cast(REVENUE_TYPE)
                for name, effect in effects.items()
            }
        )
        .drop("previous_units", "units")
    )
