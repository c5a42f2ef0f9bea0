"""Initialise, reset and repair a store."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, isnull, lit, min_by

from tillroll.operators.aggregates import aggregate_quantities
from tillroll.operators.merge import (
    blend_items,
    merge_in_order,
    null_safe_join_condition,
)
from tillroll.operators.validation import STRICT, CleaningRules
from tillroll.plans import ledger
from tillroll.plans.line_tables import invalidate_last_id
from tillroll.plans.load import FULL_LOAD
from tillroll.plans.running_tables import upsert_totals
from tillroll.plans.summaries import OPTIONAL_SUMMARIES
from tillroll.runtime import run_concurrently, materialize, create_work_folder
from tillroll.sources.archive import get_snapshot
from tillroll.sources.files import Folder
from tillroll.sources.store import DEFAULT_PARTITION, Store, Transaction
from tillroll.tables import (
    AUDIT,
    CATALOGUE,
    CATALOGUE_LOG,
    FIELDS,
    HISTORY,
    MALFORMED_RECORDS,
    QUARANTINED_TOTALS,
    REFUSED_FILES,
    STAGED_ITEMS,
    STAGED_TOTALS,
    TOTAL_KEY,
    TOTALS,
    Table,
)

_RESET_TABLES = (
    *(TOTALS, STAGED_TOTALS, HISTORY, AUDIT, MALFORMED_RECORDS, REFUSED_FILES),
    *(
        table
        for summary in OPTIONAL_SUMMARIES.values()
        for table in (summary.table, summary.staging)
    ),
)
REMOVED_DUPLICATES = Table(
    "removed_repeats",
    dict.fromkeys(TOTAL_KEY, "string")
    | dict.fromkeys(
        ("removed_rows", "removed_quantity", "old_sum", "new_sum"), "bigint"
    ),
)
# Batches whose duplicate of history row ``id`` was removed. The row is reassigned to one if its batch is rolled back.
HISTORY_CLAIMS = Table(
    "history_claims", {"id": "bigint", "batch_id": "bigint"}, partition="batch_id"
)
_BATCH_SCOPED_TABLES = (
    *(HISTORY, AUDIT, MALFORMED_RECORDS, REFUSED_FILES),
    *(STAGED_TOTALS, STAGED_ITEMS, CATALOGUE_LOG, HISTORY_CLAIMS),
)


def _truncate_for_initial_load(txn: Transaction, table: Table) -> list[Table]:
    """Truncate a table and return the target tables for its initial rows."""
    targets = [table, CATALOGUE_LOG] if table is CATALOGUE else [table]
    for target in targets:
        txn.clear(target)
    invalidate_last_id(txn, table)
    return targets


def copy_tables(store: Store, tables: Mapping[Table, DataFrame]) -> None:
    """Create tables with their declared schemas from DataFrames, overwriting any of the same name."""
    with store.transaction() as txn:
        copy_jobs = [
            partial(txn.append, target, df, DEFAULT_PARTITION)
            for table, df in tables.items()
            for target in _truncate_for_initial_load(txn, table)
        ]
        run_concurrently(store.spark, copy_jobs)


def register_tables_in_place(store: Store, data_dir: str, *tables: Table) -> None:
    """Like ``copy_tables``, but register an archive's Parquet files in place instead of copying them."""
    source = get_snapshot(store.spark, data_dir, *tables)
    with store.transaction() as txn:
        for table in tables:
            for target, partition in product(
                _truncate_for_initial_load(txn, table), source.partitions(table)
            ):
                for path in sorted(source.folders(table, [partition])):
                    txn.attach(target, Folder(store.spark, path), partition)


def create_store(spark: SparkSession, data_dir: str, *initial_tables: Table) -> Store:
    """Create a store in a new work folder, initialised with the given archive tables."""
    store = Store(spark, create_work_folder(spark, "store").path)
    register_tables_in_place(store, data_dir, *initial_tables)
    return store


def reset(store: Store) -> None:
    """Clear the history, audit log, all totals and the ledger so batches can be reloaded. Preserve the catalogue."""
    with store.transaction() as txn:
        for table in (*_RESET_TABLES, HISTORY_CLAIMS):
            txn.clear(table)
        ledger.clear_entries(txn)
        # Batch ids can now be reused, so reinitialise the catalogue log from the current catalogue.
        txn.clear(CATALOGUE_LOG)
        for path in sorted(txn.folders(CATALOGUE)):
            txn.attach(CATALOGUE_LOG, Folder(store.spark, path))


def compact(store: Store) -> None:
    """Compact history and audit log partitions that span multiple folders, as they do after streaming writes."""
    with store.transaction() as txn:
        for table in (HISTORY, AUDIT):
            if fragmented := [
                label
                for label, folders in txn.partitions(table).items()
                if len(folders) > 1
            ]:
                df = txn.read(table, fragmented, lineage=True)
                txn.replace(table, df.hint("rebalance", "batch_id"), fragmented)


def roll_back_batch(store: Store, batch_id: int) -> None:
    """Undo a batch's changes to the store so that it can be reloaded.

    Only that batch's history partition is read, and its quantities are subtracted from the totals.
    Rounded prices cannot be subtracted, so the catalogue is rebuilt from its merge log.
    """
    with store.transaction() as txn:
        if batch_id not in (
            *ledger.get_applied_batches(txn),
            *ledger.get_open_batches(txn),
        ):
            raise ValueError(f"Batch {batch_id} is not loaded.")
        tables = ledger.get_batch_entries(txn)[batch_id]["tables"]
        if not {HISTORY.name, TOTALS.name} <= set(tables) <= set(FULL_LOAD.table_names):
            raise ValueError(
                f"Only a standard load can be withdrawn; batch {batch_id} went into {tables}."
            )

        lines_df = txn.read(HISTORY, [batch_id])
        for table in _BATCH_SCOPED_TABLES:
            txn.clear(table, [batch_id])
        if txn.partitions(HISTORY_CLAIMS):
            reassignments_df = (
                txn.read(HISTORY_CLAIMS)
                .groupBy("id")
                .agg(F.min("batch_id").alias("batch_id"))
            )
            txn.append(HISTORY, lines_df.join(reassignments_df, "id"))
            lines_df = lines_df.join(reassignments_df, "id", "left_anti")
        reversal_df = aggregate_quantities(lines_df).withColumns(
            {"quantity_sum": -col("quantity_sum"), "entries": -col("line_count")}
        )
        merged_item = merge_in_order(
            ("description", "unit_price", "instances"), "merge_order", blend_items
        )
        merge_log_df = txn.read(CATALOGUE_LOG, lineage=True)
        catalogue_df = (
            merge_log_df.groupBy("stock_code")
            .agg(merged_item.alias("item"))
            .select("stock_code", "item.*")
        )
        run_concurrently(
            store.spark,
            [
                lambda: upsert_totals(txn, reversal_df),
                lambda: txn.replace(CATALOGUE, catalogue_df),
            ],
        )
        ledger.record_batch_status(txn, batch_id, ledger.WITHDRAWN)


def deduplicate_history(store: Store) -> DataFrame:
    """Deduplicate history rows, keeping the lowest id, and subtract the duplicates from the running totals.

    Both tables are updated atomically. Returns the row count and quantity removed per key; keys missing from
    the totals are reported with null sums and not inserted. A line duplicated across batches stays in the
    first, and is reassigned to the next if that batch is rolled back. Optional summaries are not corrected.
    """
    with store.transaction() as txn:
        removed_df = materialize(
            _rewrite_without_duplicates(txn)
            .filter("repeats > 0")
            .groupBy(*TOTAL_KEY)
            .agg(
                F.sum("repeats").alias("removed_rows"),
                F.sum(col("repeats") * col("quantity")).alias("removed_quantity"),
                (-F.sum("lost_entries")).alias("entries"),
            )
            .alias("lost")
            .join(
                txn.read(TOTALS).alias("total"),
                null_safe_join_condition("lost", "total", TOTAL_KEY),
                "left",
            )
            .selectExpr(
                "lost.*",
                "quantity_sum as old_sum",
                "quantity_sum - removed_quantity as new_sum",
            )
        )
        reversal_df = removed_df.filter("old_sum is not null").withColumn(
            "quantity_sum", -col("removed_quantity")
        )
        record_removals = partial(
            txn.append, REMOVED_DUPLICATES, removed_df, txn.version
        )
        run_concurrently(
            store.spark, [record_removals, partial(upsert_totals, txn, reversal_df)]
        )
    return txn.read(REMOVED_DUPLICATES, [txn.version])


def _rewrite_without_duplicates(txn: Transaction) -> DataFrame:
    """Write and return the deduplicated history. Duplicate counts are stored per row to avoid a second pass."""
    partitions = list(txn.partitions(HISTORY))
    retained_batch_id = min_by("batch_id", "id")
    # collect_set slows the aggregation and is unnecessary when the history has a single partition.
    batch_ids = collect_set("batch_id") if len(partitions) > 1 else lit(None)
    deduplicated_df = txn.read(HISTORY, lineage=True).groupBy(*FIELDS)
    deduplicated_df = deduplicated_df.agg(
        F.min("id").alias("id"),
        retained_batch_id.alias("batch_id"),
        (count("*") - 1).alias("repeats"),
        # Rows that predate the first load belong to the opening balance and do not count as separate entries.
        (count("batch_id") - retained_batch_id.isNotNull().cast("int")).alias(
            "lost_entries"
        ),
        batch_ids.alias("batches"),
    )
    stats_columns = {
        "repeats": "bigint",
        "lost_entries": "bigint",
        "batches": "array<bigint>",
    }
    history_with_stats = replace(HISTORY, lineage=HISTORY.lineage | stats_columns)
    txn.clear(HISTORY)
    if len(partitions) == 1:
        txn.append(history_with_stats, deduplicated_df, partitions[0])
    else:
        # Rebalance to avoid every task writing a small file to every batch partition.
        txn.append(history_with_stats, deduplicated_df.hint("rebalance", "batch_id"))
        duplicates_df = txn.read(history_with_stats, lineage=True).filter("repeats > 0")
        txn.append(
            HISTORY_CLAIMS,
            duplicates_df.selectExpr(
                "id", "explode(array_except(batches, array(batch_id))) as batch_id"
            ),
        )
    return txn.read(history_with_stats, lineage=True)


def rebuild_totals(store: Store, rules: CleaningRules = STRICT) -> None:
    """Recompute the running totals from the history to correct drift caused by failed external loads.

    Totals with a null in a required key column are quarantined, replacing those from the previous rebuild.
    """
    # Each loaded line counts as one entry; all rows that predate the first load together count as one more.
    entry_count = count("batch_id") + F.max(isnull("batch_id").cast("int"))
    has_valid_key = expr(
        " and ".join(
            f"{name} is not null" for name in TOTAL_KEY if name in rules.required_fields
        )
    )
    with store.transaction() as txn:

        def aggregate_history(condition: Column) -> DataFrame:
            grouped = (
                txn.read(HISTORY, lineage=True).filter(condition).groupBy(*TOTAL_KEY)
            )
            return grouped.agg(
                F.sum("quantity").alias("quantity_sum"), entry_count.alias("entries")
            )

        txn.clear(QUARANTINED_TOTALS, ["rebuild"])
        write_quarantine = partial(
            txn.append, QUARANTINED_TOTALS, aggregate_history(~has_valid_key), "rebuild"
        )
        run_concurrently(
            store.spark,
            [
                partial(txn.replace, TOTALS, aggregate_history(has_valid_key)),
                write_quarantine,
            ],
        )
