"""Joins that pre-filter a large table with a broadcast bitmap to avoid shuffling most of its rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
)

from tillroll.llm.lineage import CheckpointFn

_BITMAP_WORDS = 1 << 20


def join_requests(texts: DataFrame, requests: DataFrame, *key: str) -> DataFrame:
    """Return each text requested by ``doc_key`` and ``key`` once, with the other request columns in ``wanted``."""
    key_cols = ["doc_key", *key]
    # If the key types differed even in nullability, Spark would cast them for the join and shuffle the texts again.
    join_key = (
        struct(*key_cols)
        .cast(requests.select(*key_cols).schema.simpleString())
        .alias("holder")
    )
    grouped_requests = requests.groupBy(join_key).agg(
        collect_list(struct(*requests.drop(*key_cols).columns)).alias("wanted")
    )
    candidate_texts = (
        _join_key_bitmap(texts, requests, "doc_key.hash", "semi")
        .select("*", join_key)
        .dropDuplicates(["holder"])
    )
    return candidate_texts.join(grouped_requests, "holder").drop("holder")


def join_edits(texts: DataFrame, edits: DataFrame) -> DataFrame:
    """Left join ``edits`` on ``doc_key`` without shuffling texts that are known to have no edits."""
    joined_candidates = _join_key_bitmap(texts, edits, "doc_key.hash", "semi").join(
        edits, "doc_key", "left"
    )
    return joined_candidates.unionByName(
        _join_key_bitmap(texts, edits, "doc_key.hash", "anti"), allowMissingColumns=True
    )


def filter_duplicate_keys(
    df: DataFrame, key: str, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the rows whose ``key``, a 64-bit hash, occurs more than once.

    Duplicate keys are materialised first, as Spark can only split a skewed key when joining two plain tables.
    """
    duplicate_keys = checkpoint(df.groupBy(key).count().filter("count > 1").select(key))
    return _join_key_bitmap(df, duplicate_keys, key, "semi").join(
        duplicate_keys, key, "semi"
    )


def _join_key_bitmap(
    df: DataFrame, lookup_keys: DataFrame, key: str, how: str
) -> DataFrame:
    """Join against a broadcast bitmap of ``lookup_keys`` (at most 2^26 bits). False positives increase as it fills."""
    word_index = pmod(shiftright(key, 6), lit(_BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = lookup_keys.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return df.join(
        broadcast(bitmap),
        (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0),
        how,
    )
