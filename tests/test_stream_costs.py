"""Test the per-row and per-task overhead of streaming jobs."""

from unittest import mock

import pytest

from tests.support import (
    to_multiset,
    line,
    session_settings,
    get_shuffle_write_bytes,
    tuples,
    write_table,
)
from tillroll.queries import QUERIES
from tillroll.sources import replay
from tillroll.tables import CATALOGUE, INVOICE_LINES

OPEN_COST_4MB_CONF = {
    "spark.sql.files.openCostInBytes": "4m",
    "spark.sql.files.minPartitionNum": "1",
}


@pytest.mark.parametrize("name", ["stream_price_alerts"])
def test_lines_are_partitioned_by_arrival_without_sort(spark, tmp_path, name):
    write_table(tmp_path / f"{CATALOGUE.name}.parquet", CATALOGUE, [])
    write_table(
        tmp_path / f"{INVOICE_LINES.name}.parquet",
        INVOICE_LINES,
        [line(quantity=str(n)) for n in range(7)],
    )
    with mock.patch.object(
        replay, "write_parquet", wraps=replay.write_parquet
    ) as write_spy:
        assert QUERIES[name](spark, str(tmp_path)).count() == 7
    arrivals_df = write_spy.call_args.args[0]
    sql = arrivals_df.sparkSession.sql
    storage_clause = (
        f"USING parquet PARTITIONED BY (arrival) LOCATION '{tmp_path}/arrivals'"
    )
    sql(
        f"CREATE TABLE arrivals ({arrivals_df.schema.toDDL().replace(' NOT NULL', '')}) {storage_clause}"
    )
    try:
        plan = (
            sql("EXPLAIN INSERT INTO arrivals SELECT * FROM {dealt}", dealt=arrivals_df)
            .first()
            .plan
        )
    finally:
        sql("DROP TABLE arrivals")
    assert "WriteFiles" in plan
    assert "Sort " not in plan


def test_price_alerts_avoid_shuffle_when_catalogue_exceeds_broadcast_threshold(
    spark, tmp_path
):
    codes = [
        "10000",
        "99999",
        "-1000",
        "-9999",
        "020002",
        " 20002",
        "20002.0",
        "20002A",
    ]
    write_table(
        tmp_path / f"{CATALOGUE.name}.parquet",
        CATALOGUE,
        [(code, "OAK TRAY", "2", 1) for code in codes],
    )
    prices = {
        "10000": "4",
        "+099999": "4.0001",
        "-1000": "1",
        "-9999.0": "0.9999",
        "020002": "2",
    }
    input_lines = [
        line(stock_code=code, unit_price=price) for code, price in prices.items()
    ]
    write_table(
        tmp_path / f"{INVOICE_LINES.name}.parquet", INVOICE_LINES, 2 * input_lines
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        alerts_df = QUERIES["stream_price_alerts"](spark, str(tmp_path))
    assert get_shuffle_write_bytes(spark) == shuffle_bytes_before
    expected = [
        ("99999", "2.000", "high"),
        ("-9999", "2.000", "low"),
        ("20002", None, "unknown_item"),
    ]
    assert tuples(alerts_df, "stock_code", "catalogue_price", "alert") == to_multiset(
        *2 * expected
    )
