"""Tests for JDBC reads and writes against an embedded Derby database."""

import pytest

from tests.awkward_rows import TEXTS
from tests.support import (
    to_multiset,
    fail_first_attempt,
    make_df,
    make_history_df,
    line,
    make_sale,
    session_settings,
    tuples,
)
from tillroll.plans.load import load_batch
from tillroll.plans.maintenance import roll_back_batch
from tillroll.sources.database import SETTINGS_PREFIX, Database
from tillroll.tables import CATALOGUE, HISTORY, STAGED_TOTALS, TOTALS


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def own_tables(database):
    """Create user-managed totals and catalogue tables with primary keys, narrow types and custom column naming."""
    database.execute(
        """CREATE TABLE retail_agg ("QuantitySum" INTEGER, "CustomerID" VARCHAR(5), "StockCode" VARCHAR(5),
           "Country" VARCHAR(30), PRIMARY KEY ("CustomerID", "StockCode", "Country"))""",
        """CREATE TABLE stock_info (stockcode VARCHAR(5) PRIMARY KEY, description VARCHAR(150),
           unitprice NUMERIC(10, 3), instances INTEGER)""",
    )
    return database


def test_reads_url_and_credentials_from_session_settings(spark):
    with pytest.raises(ValueError, match=SETTINGS_PREFIX):
        Database.from_settings(spark)
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:example:ledger",
        "user": "loader",
        "password": "not-a-secret",
        "connections": "3",
    }
    with session_settings(
        spark, {f"{SETTINGS_PREFIX}.{name}": value for name, value in settings.items()}
    ):
        database = Database.from_settings(spark)
    assert (database.url, database.connections) == (settings["url"], 3)
    assert database.properties == {"user": "loader", "password": "not-a-secret"}
    assert "secret" not in repr(database)


def test_round_trip_preserves_rows_without_duplicates(spark, database):
    dst_gap_timestamp = "2023-03-26 01:30"
    history_df = make_history_df(
        spark,
        [
            make_sale(description=text, country=None, invoice_date=dst_gap_timestamp)
            for text in TEXTS
        ],
    )
    database.write(append={HISTORY: history_df})
    assert database.read(HISTORY).rdd.getNumPartitions() == database.connections
    assert tuples(database.read(HISTORY)) == tuples(history_df)


def test_replace_and_append(spark, database):
    first_batch, second_batch = (
        [(code, "1", None, 1) for code in codes]
        for codes in (["10001", "-1001"], ["99999", "x", ""])
    )
    for rows in (first_batch, second_batch):
        totals_df = make_df(spark, TOTALS.columns, rows)
        database.write(replace={STAGED_TOTALS: totals_df}, append={TOTALS: totals_df})
    assert tuples(database.read(STAGED_TOTALS)) == to_multiset(*second_batch)
    assert tuples(database.read(TOTALS)) == to_multiset(*first_batch, *second_batch)


def test_derby_rejects_null_code_without_side_effects(spark, database):
    with pytest.raises(Exception, match="VARCHAR"):
        database.write(
            replace={TOTALS: make_df(spark, TOTALS.columns, [(None, "1", "A", 1)])}
        )
    assert not database.columns(TOTALS)


def test_task_retries_do_not_insert_duplicates(spark, database):
    history_df = make_history_df(spark, [make_sale()] * 40)
    database.write(append={HISTORY: fail_first_attempt(history_df)})
    assert tuples(database.read(HISTORY)) == tuples(history_df)


def test_rejected_row_rolls_back_entire_write(spark, own_tables):
    catalogue_df = make_df(spark, CATALOGUE.columns, [("2", "MUG", "1", 1)])
    with pytest.raises(Exception, match="outside the range"):
        own_tables.write(
            replace={
                CATALOGUE: catalogue_df,
                TOTALS: make_df(spark, TOTALS.columns, [("1", "2", "A", 2**40)]),
            }
        )
    assert own_tables.read(CATALOGUE).isEmpty()
    remaining_tables_df = own_tables.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert tuples(remaining_tables_df) == to_multiset(("RETAIL_AGG",), ("STOCK_INFO",))
