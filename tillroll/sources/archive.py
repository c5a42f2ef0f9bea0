"""Read query input tables from an archive (``<folder>/<table name>.parquet``) or a store."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import Folder
from tillroll.sources.parquet import read_parquet
from tillroll.sources.splits import read_with_small_splits
from tillroll.sources.store import DEFAULT_PARTITION, Snapshot, Store, is_store
from tillroll.tables import INPUT_TABLES, INVOICE_LINES, Table


def get_snapshot(spark: SparkSession, data_dir: str, *tables: Table) -> Snapshot:
    """Return a snapshot of the given archive tables, or the latest snapshot if ``data_dir`` is a store."""
    if not is_store(spark, data_dir):
        table_paths = {
            table.name: {DEFAULT_PARTITION: [f"{table.name}.parquet"]}
            for table in tables
        }
        return Snapshot(Folder(spark, data_dir), 0, {"tables": table_paths})
    if raw_tables := [table.name for table in tables if table in INPUT_TABLES]:
        raise ValueError(
            f"{data_dir} is a store, which keeps no raw input. Name an archive with {', '.join(raw_tables)}."
        )
    return Store(spark, data_dir).snapshot()


def read_in_small_splits(snapshot: Snapshot, table: Table) -> DataFrame:
    """Like ``snapshot.read``, but with small input splits, for tasks that sort or group all the rows they read."""
    paths = sorted(snapshot.folders(table))
    return read_with_small_splits(
        snapshot.spark, lambda session: read_parquet(session, table.columns, *paths)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Read the given tables with their declared schemas."""
    snapshot = get_snapshot(spark, data_dir, *tables)
    return {
        table: (
            read_in_small_splits(snapshot, table)
            if table is INVOICE_LINES
            else snapshot.read(table)
        )
        for table in tables
    }


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[table]
