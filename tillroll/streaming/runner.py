"""Helpers for reading a directory as a stream and applying each micro-batch to a store exactly once.

No job sets a watermark, because late data must never be dropped. Data that a job looks up by key is
kept on disk in Spark's RocksDB state store, so each micro-batch shuffles only its own rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_csv, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.sources.csv_files import FIELD_HEADERS, Header
from tillroll.sources.splits import read_with_small_splits
from tillroll.sources.store import Store, Transaction
from tillroll.tables import INVOICE_LINES, Table, to_ddl

# Raise maxFileAge because by default Spark ignores files over a week older than the newest one it has seen.
_ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    # Tracking the state row count for progress metrics costs an extra lookup for every new key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_HEADER = ("Batch", *FIELD_HEADERS)
NO_BATCH = -1


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, **options: object
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories. ``options`` are passed to the file source."""

    def read_stream(session: SparkSession) -> DataFrame:
        return (
            session.readStream.schema(to_ddl(table.columns))
            .options(**_ALL_FILES_OPTIONS | options)
            .parquet(path)
        )

    return (
        read_with_small_splits(spark, read_stream)
        if table is INVOICE_LINES
        else read_stream(spark)
    )


def read_csv_line_stream(
    spark: SparkSession, path: str, multiline: bool = False, **options: object
) -> DataFrame:
    """Like ``read_parquet_stream``, but for CSV files of invoice lines that include a ``batch_id``.

    Every file must have the same header as the files present at startup, or ``DEFAULT_HEADER`` if there were none.
    A record without a parseable batch ID is treated as malformed and assigned to ``NO_BATCH``.
    """
    header = Header.found_at(spark, path, DEFAULT_HEADER)

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.options(**_ALL_FILES_OPTIONS | options)
        return header.read(reader, path, list(INVOICE_LINES.columns), multiline)

    lines_df = (
        read_with_small_splits(spark, read_stream) if multiline else read_stream(spark)
    )
    batch_id = col("batch_id").try_cast("bigint")
    malformed_record = coalesce(
        "record", when(batch_id.isNull(), to_csv(struct(*INVOICE_LINES.columns)))
    )
    return lines_df.withColumns(
        {"batch_id": coalesce(batch_id, lit(NO_BATCH)), "record": malformed_record}
    )


def with_trigger_and_checkpoint(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Trigger every ``interval`` (e.g. '1 minute'), or use ``availableNow`` if unset. Both resume from the checkpoint."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint_path).trigger(**trigger)


def make_idempotent_handler(
    store: Store,
    name: str,
    process_micro_batch: Callable[[Transaction, DataFrame], object],
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that skips micro-batches already committed to the store.

    Spark replays a micro-batch if the job stopped between the store commit and the checkpoint commit.
    The micro-batch ID is committed atomically with its changes, so replays can be detected.
    """

    def commit_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        last_id_key = f"last_increment:{name}"
        with store.transaction() as txn:
            if micro_batch_id > txn.notes.get(last_id_key, -1):
                process_micro_batch(txn, micro_batch_df)
                txn.notes[last_id_key] = micro_batch_id
            else:
                # Force evaluation: stateful operators commit their state only when the micro-batch is computed.
                micro_batch_df.write.format("noop").mode("append").save()

    return commit_micro_batch


def start_store_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_micro_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store and checkpoints under the store's root.

    Uses RocksDB unless the session already sets a state store provider, since the default keeps all state in memory.
    """
    for setting, value in _STATE_SETTINGS.items():
        if store.spark.conf.get(setting, None) is None:
            store.spark.conf.set(setting, value)
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        make_idempotent_handler(store, name, process_micro_batch)
    )
    return with_trigger_and_checkpoint(
        writer, (store.root / "streams" / name).path, interval
    ).start()
