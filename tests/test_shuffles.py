"""Test that shuffle partition counts scale with input size, regardless of the session setting."""

import math
from unittest import mock

import pytest

from tests.support import (
    to_multiset,
    line,
    make_lines_df,
    session_settings,
    tuples,
    write_table,
)
from tillroll.plans import load
from tillroll.queries import QUERIES
from tillroll.sources import splits
from tillroll.sources.archive import read_table
from tillroll.tables import DELIVERIES, INVOICE_LINES


@pytest.fixture
def outgrown(spark, tmp_path, monkeypatch):
    """Yield an archive whose invoice lines need four shuffle partitions while the session is configured for one."""
    path = tmp_path / f"{INVOICE_LINES.name}.parquet"
    valid_lines = [
        line(batch_id=1 + i % 2, customer_id=str(10_000 + i)) for i in range(100)
    ]
    write_table(path, INVOICE_LINES, 2 * [*valid_lines, line(quantity="x")])
    monkeypatch.setattr(
        splits, "_PARTITION_BYTES", math.ceil(path.stat().st_size / 4), raising=False
    )
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield str(tmp_path)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_dataframes_without_input_files_are_returned_unchanged(spark):
    for df in (
        make_lines_df(spark, line()),
        spark.createDataFrame([(1,)]),
        spark.readStream.format("rate").load(),
    ):
        assert splits.with_small_shuffle_partitions(df) is df


def test_batch_rollback_scales_aggregation_partitions_with_input_size(spark, outgrown):
    with mock.patch.object(
        load, "write_parquet", wraps=load.write_parquet
    ) as write_spy:
        assert tuples(
            QUERIES["batch_rollback"](spark, outgrown), "instances", "total_quantity"
        ) == to_multiset((1, 300))
    assert [
        call.args[0].rdd.getNumPartitions() >= 4 for call in write_spy.call_args_list
    ] == [True, True]


def test_redelivered_batches_are_written_once_with_partitions_scaled_to_input_size(
    spark, outgrown
):
    deliveries = [
        (delivery_id, batch_id, "a.csv", "2024-01-06 00:00")
        for delivery_id, batch_id in enumerate([1, 2, 1])
    ]
    write_table(f"{outgrown}/{DELIVERIES.name}.parquet", DELIVERIES, deliveries)
    with mock.patch.object(load, "write_lines", wraps=load.write_lines) as write_spy:
        outcomes = tuples(
            QUERIES["load_redelivered_batches"](spark, outgrown),
            "status",
            "history_rows",
            "audit_rows",
        )
    assert outcomes == to_multiset(
        ("applied", 50, 2), ("applied", 50, 0), ("skipped", 0, 0)
    )
    assert [
        call.args[1].rdd.getNumPartitions() for call in write_spy.call_args_list
    ] == [4]


def test_clean_rows_scales_partitions_with_input_size(spark, outgrown):
    rows_per_partition = tuples(
        QUERIES["clean_rows"](spark, outgrown).selectExpr("spark_partition_id()")
    )
    assert (len(rows_per_partition), rows_per_partition.total()) == (4, 100)
