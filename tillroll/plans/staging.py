"""Merge staging tables written by an external system.

These tables have no constraints: retried writes produce duplicate rows, keys can be null and prices
are unrounded doubles. Rows are deduplicated, and those that cannot be merged are quarantined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, raise_error, when

from tillroll.plans.running_tables import upsert_catalogue, upsert_totals
from tillroll.runtime import run_concurrently
from tillroll.sources.store import Store
from tillroll.tables import (
    CATALOGUE_PRICE_TYPE,
    QUARANTINED_ITEMS,
    QUARANTINED_TOTALS,
    STAGED_ITEMS,
    STAGED_TOTALS,
    Table,
)


def _has_complete_key() -> Column:
    return expr(" and ".join(f"{name} is not null" for name in STAGED_TOTALS.key))


def _catalogue_price() -> Column:
    """Cast the staged double to the catalogue price type, rounding its shortest decimal form. Null on overflow."""
    return col("unit_price").try_cast(CATALOGUE_PRICE_TYPE)


def _deduplicate_by_key(staged_df: DataFrame, table: Table) -> DataFrame:
    """Drop exact duplicates. Conflicting rows for a key fail the job, as there is no safe way to choose one."""
    key_error = raise_error(
        concat_ws(" ", lit(f"{table.name} has different rows for the key"), *table.key)
    )
    value_cols = [name for name in table.columns if name not in table.key]
    aggs = [
        when(F.min(name) != F.max(name), key_error).otherwise(F.min(name)).alias(name)
        for name in value_cols
    ]
    return staged_df.groupBy(*table.key).agg(*aggs)


def with_catalogue_price(staged_df: DataFrame) -> DataFrame:
    return staged_df.withColumn("unit_price", _catalogue_price())


def get_mergeable_totals(staged_df: DataFrame) -> DataFrame:
    """Return one row per key, excluding rows with a null key column."""
    return _deduplicate_by_key(staged_df.filter(_has_complete_key()), STAGED_TOTALS)


def get_mergeable_items(staged_df: DataFrame) -> DataFrame:
    """Return one row per item whose price can be cast to the catalogue price type."""
    return _deduplicate_by_key(
        with_catalogue_price(staged_df).filter("unit_price is not null"), STAGED_ITEMS
    )


def merge_staged_totals(store: Store, staged_df: DataFrame) -> None:
    """Add staged quantities to the running totals, and quarantine rows with a null key column."""
    valid_df = get_mergeable_totals(staged_df).withColumn("entries", lit(1))
    invalid_df = staged_df.filter(~_has_complete_key())
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            [
                lambda: upsert_totals(txn, valid_df),
                lambda: txn.append(QUARANTINED_TOTALS, invalid_df),
            ],
        )


def merge_staged_items(store: Store, staged_df: DataFrame) -> None:
    """Merge staged items into the catalogue, and quarantine rows whose price is null or cannot be cast."""
    valid_df = get_mergeable_items(staged_df)
    invalid_df = staged_df.filter(_catalogue_price().isNull())
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            [
                lambda: upsert_catalogue(txn, valid_df),
                lambda: txn.append(QUARANTINED_ITEMS, invalid_df),
            ],
        )
