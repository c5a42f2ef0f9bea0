"""Market basket analysis. A basket is the set of distinct items sold on one invoice."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size, sqrt

from tillroll.functions.lines import is_sale
from tillroll.operators.cooccurrence import Cooccurrence
from tillroll.operators.graph import page_rank
from tillroll.operators.itemsets import mine_frequent_sets
from tillroll.runtime import materialize
from tillroll.tables import INVOICE_KEY


def compute_pair_rules(
    history: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction("0.0005")
) -> DataFrame:
    """Compute support, confidence and lift for each ordered item pair that meets both support thresholds."""
    baskets = Cooccurrence(
        history.filter(is_sale()), INVOICE_KEY, least_rows=min_baskets
    )
    pairs = baskets.pair_counts(
        least=max(min_baskets, math.ceil(min_support * baskets.group_count))
    )
    confidence = col("shared") / col("groups")
    return baskets.labelled(pairs).select(
        "stock_code",
        "other_code",
        col("shared").alias("basket_count"),
        (col("shared") / baskets.group_count).alias("support"),
        confidence.alias("confidence"),
        (confidence / (col("other_groups") / baskets.group_count)).alias("lift"),
    )


def find_frequent_itemsets(
    history: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction("0.003")
) -> DataFrame:
    """Return all itemsets of two or more items that meet both support thresholds."""
    baskets = Cooccurrence(
        history.filter(is_sale()), INVOICE_KEY, least_rows=min_baskets
    )
    return mine_frequent_sets(
        baskets, least=max(min_baskets, math.ceil(min_support * baskets.group_count))
    ).select(
        array_join("codes", ",").alias("item_set"),
        size("codes").alias("set_size"),
        col("shared").alias("basket_count"),
    )


def compute_item_centrality(history: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each item's PageRank in the co-occurrence graph, with edges weighted by shared basket count."""
    baskets = Cooccurrence(history.filter(is_sale()), INVOICE_KEY)
    nodes = baskets.items.withColumnRenamed("item", "node")
    edges = baskets.pair_counts().withColumnsRenamed(
        {"item": "node", "shared": "weight"}
    )
    return (
        page_rank(nodes, edges, damping)
        .join(nodes, "node")
        .select("stock_code", "neighbour_count", "score")
    )


def find_items_with_similar_buyers(
    history: DataFrame, top_k: int = 5, min_buyers: int = 3, min_shared: int = 2
) -> DataFrame:
    """For each item with at least ``min_buyers`` buyers, return the ``top_k`` others by cosine similarity of buyers."""
    customer_items = materialize(
        history.filter(is_sale()).select("customer_id", "stock_code").distinct()
    )
    cooccurrence = Cooccurrence(customer_items, ["customer_id"], least_rows=min_buyers)
    return cooccurrence.closest(top_k, least=min_shared).select(
        "stock_code",
        col("rank").alias("similarity_rank"),
        "other_code",
        col("shared").alias("shared_buyers"),
        (col("shared") / sqrt(col("groups") * col("other_groups"))).alias("similarity"),
    )
