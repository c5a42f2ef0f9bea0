"""End-to-end load jobs that run against an archive of tables.

Each query creates a new store under the session's shared folder and returns its results from that
store. The archive is never modified.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substring_index

from tillroll.operators import aggregates
from tillroll.operators.validation import LENIENT, STRICT, CleaningRules
from tillroll.plans import deliveries, export, load, maintenance, staging, summaries
from tillroll.plans.load import LoadPlan
from tillroll.plans.maintenance import create_store
from tillroll.runtime import materialize, create_work_folder
from tillroll.sources import csv_files, replay
from tillroll.sources.archive import read_table, read_tables
from tillroll.sources.database import Database
from tillroll.tables import (
    AUDIT,
    CATALOGUE,
    DELIVERIES,
    FIELDS,
    HISTORY,
    INVOICE_LINES,
    LEDGER_TABLES,
    MALFORMED_RECORDS,
    STAGED_ITEMS,
    STAGED_TOTALS,
    TOTAL_KEY,
    TOTALS,
    UPLOADS,
    Table,
)


def _append_to_copy(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    store = create_store(spark, data_dir)
    maintenance.copy_tables(store, read_tables(spark, data_dir, table))
    load.load_batches(
        store,
        read_table(spark, data_dir, INVOICE_LINES),
        LoadPlan(line_tables=(table,), summaries=()),
    )
    return store.read(table, lineage=True).select("id", "batch_id", *FIELDS)


def load_redelivered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches in delivery order and return the outcome of each delivery. Redeliveries are no-ops."""
    tables = read_tables(spark, data_dir, DELIVERIES, INVOICE_LINES)
    return deliveries.load_deliveries(create_store(spark, data_dir), *tables.values())


def load_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the till uploads as one batch into an empty store, and return its totals."""
    store = create_store(spark, data_dir)
    with replay.as_uploads(read_table(spark, data_dir, UPLOADS)) as folders:
        load.load_batch(store, 1, csv_files.read_uploads(spark, *folders))
    return store.read(TOTALS, lineage=True).select(
        *TOTAL_KEY, col("entries").alias("line_count"), "quantity_sum"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every till upload record as eight string fields. Malformed records are flagged and quarantined."""
    with replay.as_uploads(read_table(spark, data_dir, UPLOADS)) as folders:
        records_df = materialize(csv_files.read_uploads(spark, *folders))
    with create_store(spark, data_dir).transaction() as txn:
        txn.append(MALFORMED_RECORDS, records_df.filter("malformed"))
    file_id = substring_index("file_name", ".", 1).cast("bigint")
    return records_df.select(file_id.alias("file_id"), *FIELDS, "malformed")


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's clean lines to a copy of the history, and return the full table."""
    return _append_to_copy(spark, data_dir, HISTORY)


def audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's rejected lines to a copy of the audit log, and return the full table."""
    return _append_to_copy(spark, data_dir, AUDIT)


def upsert_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged quantities into the running totals, and return the totals with the action taken per key."""
    store = create_store(spark, data_dir, TOTALS)
    staging.merge_staged_totals(store, read_table(spark, data_dir, STAGED_TOTALS))
    return store.read(TOTALS, lineage=True).select(*TOTALS.columns, "action")


def upsert_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged items into the catalogue, and return it with the action taken per item."""
    store = create_store(spark, data_dir, CATALOGUE)
    staging.merge_staged_items(store, read_table(spark, data_dir, STAGED_ITEMS))
    return store.read(CATALOGUE, lineage=True)


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export only the rows that the staged load inserts or updates to CSV, then read the export back."""
    tables = read_tables(
        spark, data_dir, TOTALS, STAGED_TOTALS, CATALOGUE, STAGED_ITEMS
    )
    path = create_work_folder(spark, "export-changes").path
    csv_files.publish_export_version(
        export.get_changed_export_rows(*tables.values()), path
    )
    return csv_files.read_latest_export(spark, path, export.CHANGE_COLUMNS)


def reset_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six ledger tables into a store, reset it, and return their row counts before and after."""
    store = create_store(spark, data_dir)
    maintenance.copy_tables(store, read_tables(spark, data_dir, *LEDGER_TABLES))
    before = store.snapshot()
    maintenance.reset(store)
    after = store.snapshot()
    row_count_dfs = (
        before.read(table)
        .agg(
            lit(table.name).alias("table_name"),
            count("*").alias("rows_before"),
        )
        .withColumn("rows_after", after.read(table).agg(count("*")).scalar())
        .withColumn("column_names", lit(",".join(after.read(table).columns)))
        for table in LEDGER_TABLES
    )
    return reduce(DataFrame.unionByName, row_count_dfs)


def history_dedupe_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, correct the totals, and return the row count and quantity removed per key."""
    return maintenance.deduplicate_history(
        create_store(spark, data_dir, HISTORY, TOTALS)
    )


def totals_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the running totals from the history to correct drift, and return them."""
    store = create_store(spark, data_dir, HISTORY, TOTALS)
    maintenance.rebuild_totals(store)
    return store.read(TOTALS)


def batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, roll back the second, and return the catalogue with each item's total quantity."""
    store = create_store(spark, data_dir)
    reports = load.load_batches(store, read_table(spark, data_dir, INVOICE_LINES))
    if len(reports) > 1:
        maintenance.roll_back_batch(store, reports[1].batch_id)
    return store.read(CATALOGUE).join(
        aggregates.sum_item_quantities(store.read(TOTALS)), "stock_code"
    )
