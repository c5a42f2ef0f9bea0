"""Level-wise frequent itemset mining using joins and counts.

Spark ML's FP-growth builds one in-memory tree from all of an item's baskets in a single task. This
module aggregates only counts, so the data per task does not grow with the number of baskets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    sort_array,
)

from tillroll.operators.cooccurrence import Cooccurrence
from tillroll.runtime import materialize, materialize_with_metrics


def mine_frequent_sets(cooccurrence: Cooccurrence, least: int) -> DataFrame:
    """Return itemsets of two or more sorted ``codes`` whose support count ``shared`` is ``least`` or more.

    An itemset is a ``prefix`` plus one larger ``item``. For each frequent prefix it contains, a group
    keeps a ``tail`` of the items that extend the prefix to a frequent itemset. Only these can appear
    in longer itemsets, so most groups are pruned in the first iterations. Groups with identical tails are
    aggregated into one row with a ``weight``, so duplicate baskets cost no more than a single one.
    """
    pairs = cooccurrence.pair_counts(least).filter("item < other")
    item_extensions = pairs.groupBy("item").agg(collect_list("other").alias("allowed"))

    def prune(tails: DataFrame) -> DataFrame:
        return tails.selectExpr(
            "prefix", "sort_array(array_intersect(allowed, tail)) as tail", "weight"
        )

    def extend_prefixes(tails: DataFrame) -> DataFrame:
        """Extend the prefix by each tail item, keeping the remaining items that form a frequent pair with it."""
        exploded = tails.filter("size(tail) > 1").withColumn("item", explode("tail"))
        return prune(
            exploded.join(item_extensions, "item").withColumn(
                "prefix", array_append("prefix", col("item"))
            )
        )

    levels = [pairs.selectExpr("array(item) as prefix", "other as item", "shared")]
    initial_tails = cooccurrence.item_sets.selectExpr(
        "cast(array() as array<int>) as prefix", "items as tail", "1 as weight"
    )
    tails = extend_prefixes(initial_tails)
    while True:
        candidates = materialize(
            extend_prefixes(tails)
            .filter("size(tail) > 0")
            .groupBy("prefix", "tail")
            .agg(F.sum("weight").alias("weight"))
        )
        level, metrics = materialize_with_metrics(
            candidates.withColumn("item", explode("tail"))
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("shared"))
            .filter(col("shared") >= least),
            sets=count("*"),
        )
        levels.append(level)
        # Apriori property: an itemset of size n + 1 needs all n + 1 of its size-n subsets to be frequent.
        itemset_size = len(levels) + 1
        if metrics["sets"] <= itemset_size:
            return _join_stock_codes(
                reduce(DataFrame.union, levels), cooccurrence.items
            )
        prefix_extensions = level.groupBy("prefix").agg(
            collect_list("item").alias("allowed")
        )
        tails = prune(candidates.join(prefix_extensions, "prefix"))


def _join_stock_codes(itemsets: DataFrame, items: DataFrame) -> DataFrame:
    return (
        itemsets.selectExpr("array_append(prefix, item) as items", "shared")
        .withColumn("item", explode("items"))
        .join(items, "item")
        .groupBy("items", "shared")
        .agg(sort_array(collect_list("stock_code")).alias("codes"))
        .select("codes", "shared")
    )
