"""Read and write Parquet directories with explicit schemas."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.tables import to_ddl

# These directories are only read after the write has returned, so they need no _SUCCESS marker.
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def read_parquet(
    spark: SparkSession, columns: dict[str, str], *paths: str
) -> DataFrame:
    """Read the given columns, with nulls for any that a file lacks. Return an empty DataFrame if there are no paths."""
    return spark.read.schema(to_ddl(columns)).parquet(*paths)


def write_parquet(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    compression: str | None = None,
    **metrics: Column
) -> dict[str, Any]:
    """Write a new Parquet directory and return the ``metrics`` observed during the write."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.options(**_NO_SUCCESS_FILE).partitionBy(*partition_by).parquet(
        path, compression=compression
    )
    return observation.get if metrics else {}
