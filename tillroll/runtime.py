"""Working directories, lineage truncation and concurrency helpers that tolerate executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.sources.files import Folder
from tillroll.sources.parquet import write_parquet
from tillroll.tables import to_ddl

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, in a single process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty, uniquely named directory under the shared root."""
    folder = Folder(spark, shared_root(spark)) / f"{purpose}-{uuid.uuid4().hex}"
    folder.create()
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Create a working directory on entry and delete it on exit."""
    folder = create_work_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.file_system.delete(folder.hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet under the shared root and read them back to truncate the lineage.

    Unlike a checkpoint, a Parquet table has accurate size statistics that Spark can use to plan joins.
    """
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the metrics observed during the write."""
    spark = rows.sparkSession
    path = f"{shared_root(spark)}/table-{uuid.uuid4().hex}"
    observed_metrics = write_parquet(rows, path, **metrics)
    return spark.read.schema(rows.schema).parquet(path), observed_metrics


class IterationMaterializer:
    """Materializes each iteration's result and deletes it once the next one is written."""

    def __init__(self) -> None:
        self._latest: Folder | None = None

    def advance(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``materialize_with_metrics``, but the DataFrame returned by the previous call becomes unreadable."""
        spark = rows.sparkSession
        previous, self._latest = (
            self._latest,
            Folder(spark, shared_root(spark)) / f"table-{uuid.uuid4().hex}",
        )
        observed_metrics = write_parquet(rows, self._latest.path, **metrics)
        if previous:
            previous.file_system.delete(previous.hadoop_path, True)
        return (
            spark.read.schema(rows.schema).parquet(self._latest.path),
            observed_metrics,
        )


def create_local_dataframe(
    spark: SparkSession, columns: dict[str, str], rows: list[dict[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of job metadata. Uses Arrow so that no Python worker is needed."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows).select(list(columns)) if rows else [],
        to_ddl(columns),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most a quarter of them.

    Small or unsplittable files produce only a few tasks, however expensive each row is to process. A large
    input already has enough splits and is returned without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 4 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, waiting for all of them before raising any failure."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
