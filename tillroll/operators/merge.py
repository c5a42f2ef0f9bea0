"""Upserts and merge rules for keyed tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tillroll.functions.money import mean_price
from tillroll.functions.text import pick_longer_text

# Takes a key's old and new values, each as a struct, and returns the merged values.
MergeRule = Callable[[Column, Column], Column]


def make_sum_rule(*columns: str) -> MergeRule:
    """Create a merge rule for running totals that sums the old and new values of each column."""
    return lambda old, new: struct(
        *((old[name] + new[name]).alias(name) for name in columns)
    )


def _merge_mean_price(old: Column, new: Column) -> list[Column]:
    instances = old["instances"] + new["instances"]
    weighted_sum = (
        old["unit_price"] * old["instances"] + new["unit_price"] * new["instances"]
    )
    price = coalesce(mean_price(weighted_sum, instances), old["unit_price"])
    return [price.alias("unit_price"), instances.alias("instances")]


def blend_prices(old: Column, new: Column) -> Column:
    """Merge prices as a mean weighted by ``instances``. Each merge rounds the result, so merge order matters."""
    return struct(*_merge_mean_price(old, new))


def blend_items(old: Column, new: Column) -> Column:
    """Merge catalogue items, keeping the longer description and averaging prices as in ``blend_prices``."""
    return struct(
        pick_longer_text(old["description"], new["description"]).alias("description"),
        *_merge_mean_price(old, new),
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, key: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on the join key of two aliased tables."""
    return expr(
        " and ".join(f"{left_alias}.{name} <=> {right_alias}.{name}" for name in key)
    )


def join_old_and_new(
    old: DataFrame, new: DataFrame, key: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two tables on a unique key, returning the key and the non-key columns as ``old`` and ``new`` structs.

    A struct is null if its side has no row for the key.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        value_cols = [name for name in df.columns if name not in key]
        return df.select(*key, struct(*value_cols).alias(side)).alias(f"{side}_row")

    return (
        pack_values(old, "old")
        .join(
            pack_values(new, "new"),
            null_safe_join_condition("old_row", "new_row", key),
            how,
        )
        .selectExpr(
            *(f"coalesce(old_row.{name}, new_row.{name}) as {name}" for name in key),
            "old",
            "new",
        )
    )


def upsert(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], rule: MergeRule
) -> DataFrame:
    """Insert unmatched rows from ``incoming`` and merge matched rows using ``rule``.

    Both sides must have the same columns and one row per key. ``action`` is 'inserted', 'updated'
    or 'kept', and the struct ``old`` holds the values before the merge.
    """
    old, new = col("old"), col("new")
    return (
        join_old_and_new(stored, incoming.select(*stored.columns), key)
        .withColumn(
            "merged",
            when(old.isNull(), new).when(new.isNull(), old).otherwise(rule(old, new)),
        )
        .select(
            *key,
            "merged.*",
            when(old.isNull(), "inserted")
            .when(new.isNull(), "kept")
            .otherwise("updated")
            .alias("action"),
            "old",
        )
    )


def upsert_sums(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert by summing all non-key columns. The result includes ``action`` but not ``old``.

    Unlike a null-safe join, this needs no shuffle if both sides are co-partitioned by the key.
    """
    # A union preserves its inputs' partitioning only if the first input is not a catalog table.
    combined = incoming.select(*stored.columns, lit(False).alias("known")).union(
        stored.withColumn("known", lit(True))
    )
    sums = (F.sum(name).alias(name) for name in stored.columns if name not in key)
    action = (
        when(count("*") > 1, "updated")
        .when(bool_or("known"), "kept")
        .otherwise("inserted")
    )
    return combined.groupBy(*key).agg(*sums, action.alias("action"))


def merge_in_order(
    value_cols: Sequence[str], order_col: str, rule: MergeRule
) -> Column:
    """Build an aggregate equivalent to upserting a key's rows by ascending ``order_col``, nulls first.

    Expects one row per key per load, so the collected list does not grow with the number of lines.
    """
    updates = sort_array(
        collect_list(struct(order_col, struct(*value_cols).alias("value")))
    )["value"]
    return aggregate(F.slice(updates, 2, size(updates)), updates[0], rule)
