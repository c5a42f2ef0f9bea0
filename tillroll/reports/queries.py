"""Report queries that run against a table archive."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.export import build_export_rows
from tillroll.plans.maintenance import create_store
from tillroll.reports import customers, dashboard, items, returns, revenue
from tillroll.sources.archive import read_table
from tillroll.tables import AUDIT, CATALOGUE, HISTORY, TOTALS


def export_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows without writing a CSV file."""
    return build_export_rows(
        read_table(spark, data_dir, TOTALS), read_table(spark, data_dir, CATALOGUE)
    )


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customers, items, quantity and value per country."""
    return dashboard.summarise_by_country(export_join(spark, data_dir))


def top_items_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items by value in each country."""
    return dashboard.get_top_items(export_join(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by value and assign ABC classes."""
    return dashboard.assign_abc_classes(export_join(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, invoices and customers by country and month, with all subtotals."""
    return revenue.build_revenue_cube(read_table(spark, data_dir, HISTORY))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per country, with rolling 7-day and cumulative totals."""
    return revenue.compute_daily_trend(read_table(spark, data_dir, HISTORY))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each item's month-over-month revenue change into volume, price and assortment effects."""
    return revenue.compute_monthly_bridge(read_table(spark, data_dir, HISTORY))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, HISTORY))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.compute_cohort_retention(read_table(spark, data_dir, HISTORY))


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder intervals and the next due date per customer and item."""
    return customers.compute_reorder_intervals(read_table(spark, data_dir, HISTORY))


def item_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's price history with validity periods."""
    return items.compute_price_periods(read_table(spark, data_dir, HISTORY))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted lines priced above three times, or below a third of, their item's median."""
    return items.find_price_outliers(read_table(spark, data_dir, HISTORY))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each item."""
    return items.estimate_price_elasticities(read_table(spark, data_dir, HISTORY))


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with multiple descriptions, and flag whether the catalogue has the most common one."""
    return items.find_inconsistent_descriptions(
        read_table(spark, data_dir, HISTORY), read_table(spark, data_dir, CATALOGUE)
    )


def rejected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the revenue that validation excludes from the dashboard, by month and cause."""
    return returns.summarise_rejected_value(
        read_table(spark, data_dir, AUDIT), read_table(spark, data_dir, HISTORY)
    )


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the latest purchase it could reverse."""
    return returns.match_cancellations(
        read_table(spark, data_dir, AUDIT), read_table(spark, data_dir, HISTORY)
    )


def item_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net quantity and return rate per item."""
    return returns.compute_return_rates(
        read_table(spark, data_dir, AUDIT), read_table(spark, data_dir, HISTORY)
    )
