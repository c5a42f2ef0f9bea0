"""Checkpointing to truncate lineage in jobs whose intermediate data is about as large as the corpus.

Tables are written to storage shared by all executors, so losing an executor only reruns its own tasks.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime import shared_root, temporary_folder

CheckpointFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back so it is computed only once, and clean up its shuffle files."""
    spark = df.sparkSession
    path = f"{folder or shared_root(spark)}/table-{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function like ``materialise`` whose tables are deleted when the context exits."""
    with temporary_folder(spark, "scratch") as folder:
        yield lambda df: materialise(df, folder.path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
