"""Basket analysis queries over the history table of an archive."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.baskets import affinity, duplicates
from tillroll.sources.archive import read_table
from tillroll.tables import HISTORY


def item_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support, confidence and lift for item pairs found in at least 5 baskets and 0.05% of all baskets."""
    return affinity.compute_pair_rules(read_table(spark, data_dir, HISTORY))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets found in at least 5 baskets and 0.3% of all baskets, as candidates for bundles."""
    return affinity.find_frequent_itemsets(read_table(spark, data_dir, HISTORY))


def item_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's PageRank in the basket co-occurrence graph."""
    return affinity.compute_item_centrality(read_table(spark, data_dir, HISTORY))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar items for each item, by cosine similarity of their buyers."""
    return affinity.find_items_with_similar_buyers(read_table(spark, data_dir, HISTORY))


def near_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reorders and duplicate entries: pairs of invoices with ten or more items and Jaccard similarity >= 0.8."""
    return duplicates.find_similar_invoices(read_table(spark, data_dir, HISTORY))


def stock_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of stock codes connected by shared descriptions."""
    return duplicates.group_relisted_items(read_table(spark, data_dir, HISTORY))
