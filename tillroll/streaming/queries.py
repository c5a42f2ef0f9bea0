"""Queries that run the streaming jobs against archived tables.

Each table is replayed into a source directory as one subdirectory of files per micro-batch. Stateful
jobs are also stopped after their first micro-batch and restarted from their checkpoint.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans import ledger
from tillroll.plans.export import publish_export
from tillroll.plans.load import close_batch
from tillroll.plans.maintenance import create_store
from tillroll.runtime import create_work_folder
from tillroll.sources.archive import read_table
from tillroll.sources.replay import as_arrivals
from tillroll.streaming import lines, sales
from tillroll.streaming.runner import read_csv_line_stream, read_parquet_stream
from tillroll.tables import (
    AUDIT,
    CATALOGUE,
    HISTORY,
    INVOICE_LINES,
    TOTALS,
    Table,
    to_ddl,
)

NUM_MICRO_BATCHES = 3


def _replay(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *tables: Table,
    csv: bool = False,
    restart: bool = False,
) -> None:
    """Replay each table in full as a separate input stream for the job launched by ``start``."""
    with ExitStack() as stack:
        feeds = {
            table: stack.enter_context(
                as_arrivals(read_table(spark, data_dir, table), NUM_MICRO_BATCHES, csv)
            )
            for table in tables
        }

        def land_and_read_stream(
            table: Table, num_micro_batches: int | None
        ) -> DataFrame:
            feeds[table].land(num_micro_batches)
            path = feeds[table].inbox.path
            files_per_trigger = feeds[table].files_each
            if csv:
                return read_csv_line_stream(
                    spark, path, multiline=True, maxFilesPerTrigger=files_per_trigger
                )
            return read_parquet_stream(
                spark, path, table, maxFilesPerTrigger=files_per_trigger
            )

        for num_micro_batches in [1, None] if restart else [None]:
            start(
                *(land_and_read_stream(table, num_micro_batches) for table in tables)
            ).awaitTermination()


def stream_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoice lines from CSV files and return the running totals."""
    store = create_store(spark, data_dir, TOTALS)
    _replay(
        spark,
        data_dir,
        partial(lines.keep_totals, store),
        INVOICE_LINES,
        csv=True,
        restart=True,
    )
    return store.read(TOTALS)


def stream_load_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines from CSV files, publish a gzip export after closing each batch, and return the final export."""
    store = create_store(spark, data_dir, TOTALS, CATALOGUE)
    _replay(
        spark,
        data_dir,
        partial(lines.keep_totals, store),
        INVOICE_LINES,
        csv=True,
        restart=True,
    )
    path = (store.root / "export").path
    export_df = None
    for batch_id in ledger.get_open_batches(store.snapshot()):
        close_batch(store, batch_id)
        export_df = publish_export(store, path, compressed=True)
    return (
        publish_export(store, path, compressed=True) if export_df is None else export_df
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed lines with an unknown item or a price above twice or below half the catalogue price."""
    path = create_work_folder(spark, "price-alerts").path
    job = partial(
        lines.log_price_alerts, path, catalogue=read_table(spark, data_dir, CATALOGUE)
    )
    _replay(spark, data_dir, job, INVOICE_LINES)
    return spark.read.schema(to_ddl(lines.ALERT_COLUMNS)).parquet(path)
