"""Queries that fit the models on an archived history table and evaluate them on its most recent days."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import anomalies, demand, outlook, recommendations, segments
from tillroll.sources.archive import read_table
from tillroll.tables import HISTORY


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_table(spark, data_dir, HISTORY))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new items per customer, holding out the last 60 days from training."""
    return recommendations.recommend_items(read_table(spark, data_dir, HISTORY))


def customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and actual outcome for the last 90 days."""
    return outlook.CustomerForecaster(read_table(spark, data_dir, HISTORY)).churn()


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend for the last 90 days."""
    return outlook.CustomerForecaster(read_table(spark, data_dir, HISTORY)).spend()


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's forecast and actual quantity for each of the last four weeks."""
    return demand.forecast_demand(read_table(spark, data_dir, HISTORY))


def invoice_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each invoice against the customer's other invoices and flag anomalies in size, price or item mix."""
    return anomalies.score_invoices(read_table(spark, data_dir, HISTORY))
