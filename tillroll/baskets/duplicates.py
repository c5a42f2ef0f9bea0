"""Near-duplicate detection for invoices and items."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
)

from tillroll.functions.lines import is_sale
from tillroll.functions.text import normalise_text
from tillroll.operators.graph import connected_components
from tillroll.operators.matching import (
    ROWS_PER_SALT,
    salted_join,
    salt_bucket_count,
    find_similar_sets,
)
from tillroll.runtime import materialize
from tillroll.tables import INVOICE_KEY


def _get_large_baskets(history: DataFrame, min_items: int) -> DataFrame:
    """Return large baskets keyed by their lowest row ``id``, with ``items`` sorted rarest first and hashed as ``digest``."""
    sales = history.filter(is_sale())
    items_by_frequency = sort_array(collect_set(struct("count", "stock_code")))[
        "stock_code"
    ]
    return (
        sales.join(materialize(sales.groupBy("stock_code").count()), "stock_code")
        .groupBy(*INVOICE_KEY)
        .agg(F.min("id").alias("id"), items_by_frequency.alias("items"))
        .filter(size("items") >= min_items)
        .select(
            "id",
            "customer_id",
            "items",
            unhex(sha2(to_json("items"), 256)).alias("digest"),
        )
    )


def find_similar_invoices(
    history: DataFrame,
    threshold: Fraction = Fraction("0.8"),
    min_items: int = 10,
    piece_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return pairs of large baskets whose Jaccard similarity is at least ``threshold``.

    Baskets with identical items are deduplicated before the search, so a standing order costs no
    more than a single basket. Matches are expanded to basket pairs last, so identical baskets are never missed.
    """
    baskets = materialize(_get_large_baskets(history, min_items))
    itemsets = materialize(
        baskets.groupBy("digest", "items").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    identical = itemsets.filter("copies > 1").selectExpr(
        "id as first_id",
        "id as second_id",
        "cast(size(items) as bigint) as shared_items",
        "1d as similarity",
    )
    matches = find_similar_sets(
        itemsets.select("id", "items"), threshold, min_items, piece_rows=piece_rows
    ).union(identical)
    for side in ("first", "second"):
        details = itemsets.select(
            "id", "digest", salt_bucket_count("copies", piece_rows)
        )
        matches = matches.join(
            details.toDF(f"{side}_id", f"{side}_set", f"{side}_pieces"), f"{side}_id"
        )
    matches = materialize(matches.drop("first_id", "second_id"))

    bucket_count = salt_bucket_count("copies", piece_rows).alias("pieces")
    skewed_itemsets = materialize(
        itemsets.select("digest", bucket_count).filter("pieces > 1")
    )
    salt = pmod(F.hash("id"), coalesce("pieces", lit(1)))
    salted_baskets = baskets.join(skewed_itemsets, "digest", "left").select(
        "digest", "id", "customer_id", salt
    )

    def join_baskets(side: str) -> DataFrame:
        """Join matches to baskets. To handle skew, each match is replicated across all salts and each basket has one."""
        replicated_matches = matches.withColumn(
            "salt", explode(sequence(lit(0), col(f"{side}_pieces") - 1))
        )
        side_baskets = salted_baskets.toDF(
            f"{side}_set", f"{side}_id", f"{side}_customer", "salt"
        )
        return replicated_matches.join(side_baskets, [f"{side}_set", "salt"]).drop(
            "salt"
        )

    sides = [join_baskets(side) for side in ("first", "second")]
    return (
        salted_join(
            sides[0],
            sides[1].drop("shared_items", "similarity"),
            ["first_set", "second_set"],
        )
        .filter("first_set != second_set or first_id < second_id")
        .select(
            least("first_id", "second_id").alias("first_id"),
            greatest("first_id", "second_id").alias("second_id"),
            "shared_items",
            "similarity",
            (col("first_customer") == col("second_customer")).alias("same_customer"),
        )
    )


def group_relisted_items(history: DataFrame) -> DataFrame:
    """Group stock codes that are connected, directly or transitively, by shared descriptions.

    Each code gets an edge only to the lowest code with the same description, which yields the same
    connected components as linking all pairs.
    """
    descriptions = history.select("stock_code", "description").distinct()
    names = materialize(
        descriptions.select(
            "stock_code", normalise_text(col("description")).alias("name")
        )
    )
    min_codes = (
        names.filter("name != ''")
        .groupBy("name")
        .agg(F.min("stock_code").alias("other"))
    )
    components = connected_components(
        names.join(min_codes, "name").withColumnRenamed("stock_code", "node")
    )
    grouped = (
        names.select("stock_code")
        .distinct()
        .join(components.withColumnRenamed("node", "stock_code"), "stock_code", "left")
        .select("stock_code", coalesce("root", "stock_code").alias("group_code"))
    )
    group_sizes = grouped.groupBy("group_code").agg(count("*").alias("group_size"))
    return grouped.join(group_sizes, "group_code").select(
        "stock_code", "group_code", "group_size"
    )
