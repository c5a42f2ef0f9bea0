"""Recommend new items to each customer using market basket analysis.

The model consists of pairwise association rules and item popularity. A customer's score for an
item is the mean confidence of the rules from their past purchases to that item, plus the item's
share of all buyers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from tillroll.models.holdout import Holdout
from tillroll.operators.cooccurrence import Cooccurrence
from tillroll.operators.ranking import compute_running_sums
from tillroll.runtime import materialize
from tillroll.tables import INVOICE_KEY

# Pseudocount added to an item's basket count, to shrink the confidence of low-support rules.
_SHRINKAGE_BASKETS = 5
# Fixed-point value of a confidence of 1. Integer sums are order-independent, so ties break deterministically.
_CONFIDENCE_SCALE = 10_000_000


@dataclass(frozen=True)
class Recommender:
    """Association rule recommender.

    ``bought`` holds invoice counts per customer and item; ``popular`` ranks items by buyer count.
    """

    bought: DataFrame
    rules: DataFrame
    popular: DataFrame

    @classmethod
    def fit(
        cls, purchases: DataFrame, min_baskets: int = 3, min_confidence: float = 0.05
    ) -> "Recommender":
        baskets = Cooccurrence(purchases, INVOICE_KEY)
        confidence = F.round(
            col("shared") / (col("groups") + _SHRINKAGE_BASKETS) * _CONFIDENCE_SCALE
        ).cast("bigint")
        rules = (
            baskets.labelled(baskets.pair_counts(least=min_baskets))
            .select("stock_code", "other_code", confidence.alias("confidence"))
            .filter(col("confidence") >= min_confidence * _CONFIDENCE_SCALE)
        )
        bought = materialize(
            purchases.groupBy("customer_id", "stock_code").agg(
                count_distinct("invoice_no", "invoice_date").alias("invoices")
            )
        )
        ranked, totals = compute_running_sums(
            bought.groupBy("stock_code").count(),
            [desc("count"), "stock_code"],
            place=lit(1),
            buyers=col("count"),
        )
        item_popularity = ranked.select(
            "stock_code", "place", (col("count") / totals["buyers"]).alias("popularity")
        )
        return cls(bought, materialize(rules), materialize(item_popularity))

    def recommend(self, top_k: int = 10) -> DataFrame:
        """Return each customer's ``top_k`` items, excluding those already purchased.

        Items with no matching rule are scored by popularity alone. For a customer who has purchased ``n``
        items, only the ``n + top_k`` most popular can qualify that way, so the rest need not be scored.
        """
        # Repartition before the joins fan out. AQE would size partitions from the smaller pre-join data.
        spark = self.bought.sparkSession
        bought = self.bought.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "customer_id"
        )
        rule_candidates = bought.join(self.rules, "stock_code").selectExpr(
            "customer_id",
            "other_code as stock_code",
            "invoices * confidence as evidence",
            "0 as invoices",
        )
        popularity_candidates = (
            bought.groupBy("customer_id")
            .count()
            .select(
                "customer_id",
                explode(sequence(lit(1), col("count") + top_k)).alias("place"),
            )
            .join(self.popular, "place")
            .selectExpr("customer_id", "stock_code", "0 as evidence", "0 as invoices")
        )
        already_purchased = bought.selectExpr(
            "customer_id", "stock_code", "0 as evidence", "invoices"
        )

        score = col("evidence") / _CONFIDENCE_SCALE / col("purchases") + col(
            "popularity"
        )
        rank_window = Window.partitionBy("customer_id").orderBy(
            desc("score"), "stock_code"
        )
        return (
            rule_candidates.union(popularity_candidates)
            .union(already_purchased)
            .groupBy("customer_id", "stock_code")
            .agg(
                F.sum("evidence").alias("evidence"), F.sum("invoices").alias("invoices")
            )
            .filter("invoices = 0")
            .join(self.popular, "stock_code")
            .join(
                materialize(
                    bought.groupBy("customer_id").agg(
                        F.sum("invoices").alias("purchases")
                    )
                ),
                "customer_id",
            )
            .withColumn("score", score)
            .select(
                "customer_id",
                row_number().over(rank_window).alias("item_rank"),
                "stock_code",
                "score",
            )
            .filter(col("item_rank") <= top_k)
        )


def recommend_items(
    history: DataFrame, held_out_days: int = 60, top_k: int = 10
) -> DataFrame:
    """Fit a recommender on purchases before the holdout period and return recommendations for those customers."""
    return Recommender.fit(Holdout(history, held_out_days).earlier).recommend(top_k)
