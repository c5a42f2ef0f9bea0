"""Replay archived input through the ingestion jobs.

An archive stores extracts and uploads as rows of one table, while loads process one batch, directory
or increment at a time. These functions write the archived rows in those layouts in a single pass,
without modifying them.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tillroll.runtime import temporary_folder
from tillroll.sources.csv_files import GZIP, write_csv
from tillroll.sources.files import Folder
from tillroll.sources.parquet import write_parquet
from tillroll.sources.splits import with_settings
from tillroll.tables import FIELDS

_SMALL_FILE_ROWS = 40_000
_LARGE_FILE_ROWS = 400_000
# Uploads are scanned a few directories at a time, so this limits the number of files listed per scan.
_UPLOADS_PER_FOLDER = 2000


def _rows_per_file(rows: DataFrame, num_batches: int = 4) -> int:
    """Return the rows per file that split each of ``num_batches`` equal batches into one file per core.

    The result is clamped to avoid very small or large files. Each file is read by a single task,
    so the file count limits parallelism.
    """
    rows_per_batch = math.ceil(rows.count() / num_batches)
    rows_per_core = rows_per_batch // rows.sparkSession.sparkContext.defaultParallelism
    return min(rows_per_batch, max(rows_per_core, _SMALL_FILE_ROWS), _LARGE_FILE_ROWS)


@contextmanager
def as_extract(lines: DataFrame) -> Iterator[str]:
    """Write all lines as one temporary extract of gzipped CSV files and yield its path. Read it with ``multiline``."""
    with temporary_folder(lines.sparkSession, "extract") as folder:
        write_csv(
            lines.select(*FIELDS),
            (folder / "lines").path,
            maxRecordsPerFile=_rows_per_file(lines),
            **GZIP,
        )
        yield (folder / "lines").path


@contextmanager
def as_extracts(lines: DataFrame) -> Iterator[dict[int, str]]:
    """Like ``as_extract``, but yield one extract path per batch, keyed by ``batch_id`` in ascending order."""
    with temporary_folder(lines.sparkSession, "extracts") as folder:
        write_csv(
            lines,
            (folder / "lines").path,
            "batch_id",
            maxRecordsPerFile=_rows_per_file(lines),
            **GZIP,
        )
        yield {
            batch_id: partition.path
            for batch_id, partition in (folder / "lines")
            .numbered_partitions("batch_id")
            .items()
        }


@contextmanager
def as_uploads(uploads: DataFrame) -> Iterator[list[str]]:
    """Write each archived upload byte for byte as ``<file_id>.csv`` and yield the containing directories.

    Spark's writers cannot set file names. Each task attempt writes to its own directories, and only those
    from successful attempts are returned, so readers never see duplicate or partially written files.
    """
    with temporary_folder(uploads.sparkSession, "uploads") as folder:
        uri = folder.uri.replace("s3a://", "s3://", 1)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for batch in batches:
                for offset in range(0, len(batch), _UPLOADS_PER_FOLDER):
                    folder_name = uuid.uuid4().hex
                    file_system.create_dir(f"{root}/{folder_name}")
                    for upload in batch.slice(offset, _UPLOADS_PER_FOLDER).to_pylist():
                        with file_system.open_output_stream(
                            f"{root}/{folder_name}/{upload['file_id']}.csv"
                        ) as file:
                            file.write(upload["content"] or b"")
                    yield pa.record_batch({"name": [folder_name]})

        folders_df = uploads.select(
            "file_id", col("content").cast("binary")
        ).mapInArrow(write_files, "name string")
        yield [(folder / row.name).path for row in folders_df.collect()]


@contextmanager
def as_arrivals(rows: DataFrame, count: int, csv: bool = False) -> Iterator["Arrivals"]:
    """Distribute rows round-robin across ``count`` staged Parquet or CSV directories and yield them as ``Arrivals``."""
    with temporary_folder(rows.sparkSession, "arrivals") as folder:
        staging_folder = folder / "waiting"
        inbox = folder / "inbox"
        # A task sorts its rows by output partition unless it can keep more writers open than there are partitions.
        configured_df = with_settings(
            rows, {"spark.sql.maxConcurrentOutputFileWriters": count + 1}
        )
        batched_df = configured_df.withColumn(
            "arrival", monotonically_increasing_id() % count
        )
        if csv:
            write_csv(
                batched_df,
                staging_folder.path,
                "arrival",
                maxRecordsPerFile=_rows_per_file(rows, count),
                **GZIP,
            )
        else:
            write_parquet(batched_df, staging_folder.path, "arrival")
        inbox.create()
        yield Arrivals(inbox, staging_folder.numbered_partitions("arrival"))


class Arrivals:
    """Simulates incremental file arrival by moving staged directories into ``inbox`` in order."""

    def __init__(self, inbox: Folder, pending_folders: dict[int, Folder]):
        self.inbox, self._waiting = inbox, pending_folders
        self.files_each = max(
            (len(folder.names()) for folder in pending_folders.values()), default=1
        )

    def land(self, count: int | None = None) -> None:
        """Move the next ``count`` directories into the inbox, or all remaining ones by default."""
        for arrival_id in list(self._waiting)[:count]:
            self._waiting.pop(arrival_id).move_to(self.inbox / str(arrival_id))
