"""Bucketed Parquet tables, which Spark can group by key without a shuffle.

Spark reads bucketing metadata only from its catalog, so a directory is registered as an external table
just long enough to plan a read or finish a write. Other readers see plain Parquet.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.tables import Table, to_ddl


def write_buckets(
    rows: DataFrame, table: Table, path: str, buckets: int, **metrics: Column
) -> dict[str, Any]:
    """Write a new directory bucketed by the table's key and return the observed ``metrics`` (at least one required)."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    with _temp_table_name(rows.sparkSession) as name:
        observed_df.write.bucketBy(buckets, *table.key).saveAsTable(
            name, "parquet", path=path
        )
    return observation.get


def read_buckets(
    spark: SparkSession, table: Table, path: str, buckets: int
) -> DataFrame:
    """Read the output of ``write_buckets``, including lineage columns, with one partition per bucket.

    ``buckets`` must match the bucket count used for the write.
    """
    storage_clause = (
        f"USING parquet CLUSTERED BY ({', '.join(table.key)}) INTO {buckets} BUCKETS"
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(table.stored_columns)}) {storage_clause} LOCATION :path",
            {"path": path},
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table does not delete its files."""
    name = f"spark_catalog.default.tillroll_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
