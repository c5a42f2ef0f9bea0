"""Set similarity search and salted joins for skewed keys."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    explode,
    explode_outer,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillroll.runtime import materialize, repartition_if_needed

# Items per MinHash signature, enough that unrelated sets almost never collide.
SIGNATURE_ITEMS = 6
# Keys with more rows than this are salted before the join.
ROWS_PER_SALT = 256


def salt_bucket_count(
    row_count: Column | str, piece_rows: int = ROWS_PER_SALT
) -> Column:
    """Return the number of salt buckets for a key with ``row_count`` rows."""
    return ceil(try_divide(row_count, lit(piece_rows)))


def salted_join(first_df: DataFrame, second_df: DataFrame, key: list[str]) -> DataFrame:
    """Perform a many-to-many equi-join on keys that are skewed on both sides.

    Both sides must have the key's salt bucket counts, ``first_pieces`` and ``second_pieces``. Rows are
    salted by ``first_id`` or ``second_id``, and each pair of salt buckets gets its own join key.
    """

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.withColumn(
                f"{side}_piece", pmod(xxhash64(f"{side}_id"), f"{side}_pieces") + 1
            )
            .withColumn(
                f"{other_side}_piece", explode(sequence(lit(1), f"{other_side}_pieces"))
            )
            .drop("first_pieces", "second_pieces")
        )

    salt_cols = ["first_piece", "second_piece"]
    return (
        add_salt(first_df, "first", "second")
        .join(add_salt(second_df, "second", "first"), key + salt_cols)
        .drop(*salt_cols)
    )


def required_signature_count(
    threshold: Fraction, min_items: int, miss_rate: float
) -> int:
    """Return the signatures needed per set to keep the worst-case false negative rate within ``miss_rate``."""
    min_overlap = math.ceil(2 * min_items * threshold / (1 + threshold))
    if min_overlap < SIGNATURE_ITEMS:
        raise ValueError(
            f"Sets that qualify must share at least {SIGNATURE_ITEMS} items."
        )
    collision_prob = min(
        math.comb(overlap, SIGNATURE_ITEMS)
        / math.comb(math.floor(overlap / threshold), SIGNATURE_ITEMS)
        for overlap in range(min_overlap, min_overlap + threshold.numerator)
    )
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
    )


def find_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    min_items: int,
    miss_rate: float = 0.002,
    piece_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return pairs of distinct sets whose Jaccard ``similarity`` meets the threshold, with their ``shared_items``.

    ``sets`` has an ``id`` and ``items``, sorted in a global order with rare items first. Each MinHash
    signature is a set's first few items under a random permutation. Sets that share a signature
    are compared exactly, so there are no false positives, and the probability of a false
    negative is at most ``miss_rate``.
    """
    seeds = explode(
        sequence(lit(1), lit(required_signature_count(threshold, min_items, miss_rate)))
    )
    sorted_hashes = sort_array(transform("items", lambda item: xxhash64(item, "order")))
    signatures = (
        repartition_if_needed(sets)
        .withColumn("order", seeds)
        .select(
            "id", xxhash64(F.slice(sorted_hashes, 1, SIGNATURE_ITEMS)).alias("bucket")
        )
    )

    # Sets that share popular items create hot buckets. A qualifying pair must also share one of its
    # rarest items, so prefix filtering on those items splits such buckets without losing any pairs.
    set_size = size("items")
    max_mismatches = floor(
        set_size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    prefix_items = when(
        col("pieces") > 1, F.slice("items", 1, (max_mismatches + 1).cast("int"))
    )
    sub_buckets = (
        _drop_singleton_buckets(signatures, piece_rows)
        .join(sets, "id")
        .withColumn("rare_item", explode_outer(prefix_items))
        .select("id", xxhash64("bucket", "rare_item").alias("bucket"))
    )

    members = _drop_singleton_buckets(sub_buckets, piece_rows)
    join_sides = [
        members.selectExpr(
            "bucket",
            f"id as {side}_id",
            "pieces as first_pieces",
            "pieces as second_pieces",
        )
        for side in ("first", "second")
    ]
    candidates = (
        salted_join(*join_sides, ["bucket"])
        .filter("first_id < second_id")
        .drop("bucket")
        .distinct()
    )

    overlap = col("shared_items")
    union_size = size("first_items") + size("second_items") - col("shared_items")
    return (
        candidates.join(
            sets.selectExpr("id as first_id", "items as first_items"), "first_id"
        )
        .join(sets.selectExpr("id as second_id", "items as second_items"), "second_id")
        .withColumn(
            "shared_items",
            size(array_intersect("first_items", "second_items")).cast("bigint"),
        )
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select(
            "first_id",
            "second_id",
            "shared_items",
            (overlap / union_size).alias("similarity"),
        )
    )


def _drop_singleton_buckets(members: DataFrame, piece_rows: int) -> DataFrame:
    """Drop buckets with a single member and add each remaining bucket's salt count as ``pieces``."""
    members = materialize(members)
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    return members.join(
        bucket_sizes.select(
            "bucket", salt_bucket_count("count", piece_rows).alias("pieces")
        ),
        "bucket",
    )
