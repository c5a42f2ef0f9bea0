"""Upserts into keyed tables, shared by batch loads, streams and repairs.

An upsert rewrites the whole table or the affected partitions, so the files always hold one row
per key. Totals are bucketed by key, so an upsert shuffles only the incoming rows.
"""

import math
import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tillroll.operators.merge import blend_items, upsert, upsert_sums
from tillroll.runtime import cached, run_concurrently
from tillroll.sources.buckets import read_buckets, write_buckets
from tillroll.sources.files import Folder
from tillroll.sources.store import (
    DEFAULT_PARTITION,
    Snapshot,
    Transaction,
    as_stored,
    partition_label,
)
from tillroll.tables import CATALOGUE, CATALOGUE_LOG, TOTALS, Table

# Takes the existing and incoming rows, and returns the rows to write.
Merge = Callable[[DataFrame, DataFrame], DataFrame]

# Each task merges one bucket in memory, where its keys can take up to 90x their size on disk.
_BUCKET_BYTES = 4 << 20
_BUCKETED_FOLDER = re.compile(r"-in-(\d+)-buckets-[0-9a-f]{32}$")


def control_totals() -> dict[str, Column]:
    """Return the aggregate expressions over the running totals that are used to reconcile a load."""
    return {
        "keys_after": count("*"),
        "quantity_after": zeroifnull(F.sum("quantity_sum")),
    }


def upsert_totals(
    change: Transaction, amounts: DataFrame, staging: Table | None = None
) -> dict[str, int]:
    """Upsert one ``quantity_sum`` and ``entries`` delta per key, and return the new ``control_totals``.

    Keys with no remaining entries are deleted. ``staging`` is the table that holds ``amounts``, if any.
    """

    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        totals_df = existing_df.selectExpr(
            *TOTALS.columns, "coalesce(entries, 1) as entries"
        )
        return upsert_sums(totals_df, incoming_df, TOTALS.key).filter("entries > 0")

    return merge_buckets(change, TOTALS, amounts, merge, staging, **control_totals())


def upsert_catalogue(
    change: Transaction, items_df: DataFrame, partition: object = DEFAULT_PARTITION
) -> None:
    """Upsert one row per item, and append the rows to the catalogue log under ``partition`` to support rollback."""
    merged_df = upsert(change.read(CATALOGUE), items_df, CATALOGUE.key, blend_items)
    log_df = items_df.withColumn("merge_order", lit(change.version))
    run_concurrently(
        change.spark,
        [
            lambda: change.replace(CATALOGUE, merged_df),
            lambda: change.append(CATALOGUE_LOG, log_df, partition),
        ],
    )


def upsert_aggregates(
    change: Transaction, table: Table, amounts: DataFrame
) -> list[str]:
    """Upsert into a table of sum, min and max aggregates. Return the affected partitions, if it is partitioned."""

    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return table.combined(incoming_df.unionByName(existing_df))

    if table.partition:
        return merge_partitions(change, table, amounts, merge)
    merge_buckets(change, table, amounts, merge)
    return []


def merge_buckets(
    change: Transaction,
    table: Table,
    rows: DataFrame,
    merge: Merge,
    staging: Table | None = None,
    **metrics: Column,
) -> dict[str, Any]:
    """Overwrite a keyed table with ``merge(existing_df, rows)``, and return ``metrics`` computed over the result.

    Both sides are co-partitioned by key. Existing rows are shuffled only if they are not already bucketed
    or have outgrown their buckets, in which case the bucket count at least doubles. New buckets start at
    most half full. If ``rows`` comes from a ``staging`` table, the bucket count accounts for its size too.
    """
    spark = change.spark
    paths = sorted(change.folders(table))
    path_groups = (paths, change.folders(staging) if staging else ())
    size_bytes = max(
        sum(Folder(spark, path).size() for path in group) for group in path_groups
    )
    min_buckets = max(
        math.ceil(size_bytes / _BUCKET_BYTES), spark.sparkContext.defaultParallelism
    )
    num_buckets = (
        int(match[1])
        if len(paths) == 1 and (match := _BUCKETED_FOLDER.search(paths[0]))
        else 0
    )
    if num_buckets >= min_buckets:
        existing_df = read_buckets(
            spark, table, Folder(spark, paths[0]).qualified_path, num_buckets
        )
    else:
        num_buckets = max(
            min_buckets, 2 * num_buckets, math.ceil(2 * size_bytes / _BUCKET_BYTES)
        )
        existing_df = change.read(table, lineage=True).repartition(
            num_buckets, *table.key
        )

    merged_df = as_stored(
        table,
        merge(existing_df, as_stored(table, rows).repartition(num_buckets, *table.key)),
    )
    folder = change.new_folder(f"{table.name}-in-{num_buckets}-buckets")
    write_stats = write_buckets(
        merged_df,
        table,
        folder.qualified_path,
        num_buckets,
        row_count=count("*"),
        **metrics,
    )
    change.clear(table)
    if write_stats.pop("row_count"):
        change.attach(table, folder)
    return write_stats


def merge_partitions(
    change: Transaction, table: Table, rows: DataFrame, merge: Merge
) -> list[str]:
    """Overwrite the partitions affected by ``rows`` with ``merge(existing_df, rows)``, and return their names.

    Other partitions are neither read nor written.
    """
    with cached(rows):
        affected_partitions = get_affected_partitions(table, rows)
        change.replace(
            table,
            merge(change.read(table, affected_partitions), rows),
            affected_partitions,
        )
    return affected_partitions


def get_affected_partitions(table: Table, rows: DataFrame) -> list[str]:
    """Return the names of the partitions affected by ``rows``, e.g. one per batch or month."""
    return [
        label for (label,) in rows.select(partition_label(table)).distinct().collect()
    ]


def read_affected_partitions(
    snapshot: Snapshot, table: Table, rows: DataFrame
) -> DataFrame:
    """Read the partitions affected by ``rows``, with lineage columns. Skip scanning ``rows`` if the table is empty."""
    return snapshot.read(
        table,
        get_affected_partitions(table, rows) if snapshot.partitions(table) else [],
        lineage=True,
    )
