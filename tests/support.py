"""Shared test data builders and assertion helpers."""

import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from tillroll.statements import statement
from tillroll.tables import (
    CATALOGUE,
    DELIVERIES,
    HISTORY,
    INVOICE_LINES,
    TOTALS,
    to_ddl,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,3)": pa.decimal128(10, 3),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(32,4)": pa.decimal128(32, 4),
}


def line(**overrides):
    """Build a raw invoice line with optional overrides. The defaults pass every validation rule."""
    return {
        "batch_id": 1,
        "invoice_no": "600001",
        "stock_code": "20001",
        "description": "OAK TRAY",
        "quantity": "6",
        "invoice_date": "05-01-2024 08:26",
        "unit_price": "2.55",
        "customer_id": "10001",
        "country": "Norland",
    } | overrides


def make_sale(**overrides):
    """Build a typed history or audit log row. Dates and prices may be passed as strings."""
    return line(quantity=1, invoice_date="2023-06-01 12:00", unit_price="1") | overrides


def assign_missing_ids(rows):
    """Fill in missing IDs with each row's 1-based position."""
    return [{"id": row_id} | row for row_id, row in enumerate(rows, 1)]


def make_arrow_table(columns, rows):
    """Build an Arrow table with the declared column types from dicts or tuples."""

    def cast_value(value, dtype):
        if isinstance(value, str) and dtype == "timestamp_ntz":
            return datetime.fromisoformat(value)
        return (
            Decimal(str(value))
            if value is not None and dtype.startswith("decimal")
            else value
        )

    rows = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.table(
        {
            name: pa.array(
                [cast_value(row[name], dtype) for row in rows], _ARROW_TYPES[dtype]
            )
            for name, dtype in columns.items()
        }
    )


def make_df(spark, columns, rows):
    return spark.createDataFrame(
        make_arrow_table(columns, rows) if rows else [], to_ddl(columns)
    )


def make_lines_df(spark, *lines):
    return make_df(spark, INVOICE_LINES.columns, lines)


def make_history_df(spark, rows):
    return make_df(spark, HISTORY.columns, assign_missing_ids(rows))


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.columns, rows), path)


def tuples(df, *columns):
    """Collect a DataFrame, or the given columns, as a multiset of tuples with decimals converted to strings."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        tuple(str(v) if isinstance(v, Decimal) else v for v in row)
        for row in selected_df.collect()
    )


def to_multiset(*rows):
    return Counter(rows)


def fail_first_attempt(df):
    """Return the same rows, forcing a retry by failing each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This attempt is lost on purpose.")

    return df.mapInArrow(yield_then_fail, df.schema)


def dense_page_rank(weights):
    """Solve PageRank exactly for a weighted adjacency matrix. Dangling nodes distribute their score uniformly."""
    num_nodes = len(weights)
    weighted_degree = weights.sum(axis=0)
    transition_matrix = np.where(
        weighted_degree > 0, weights / np.maximum(weighted_degree, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def count_lines_per_task(spark, data_dir, query, module, function_name):
    """Run a query on six one-row files (4 MB open cost each) and count the named function's input rows per partition."""
    for table in (TOTALS, CATALOGUE):
        write_table(data_dir / f"{table.name}.parquet", table, [])
    write_table(
        data_dir / f"{DELIVERIES.name}.parquet",
        DELIVERIES,
        [(1, 1, "a.csv", "2024-01-06 00:00")],
    )
    for i in range(6):
        path = data_dir / f"{INVOICE_LINES.name}.parquet" / f"{i}.parquet"
        write_table(path, INVOICE_LINES, [line(invoice_no=f"60000{i}")])
    scan_settings = {
        "spark.sql.files.openCostInBytes": "4m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, scan_settings), mock.patch.object(
        module, function_name, wraps=getattr(module, function_name)
    ) as spy:
        query(spark, str(data_dir)).collect()
        lines_df = spy.call_args_list[0].args[0]
        return list(tuples(lines_df.selectExpr("spark_partition_id()")).values())


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against a directory's Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same rows in any order, with a small tolerance for floating-point values."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if all(
        actual_col.equals(expected_col)
        for actual_col, expected_col in zip(actual.columns, expected.columns)
    ):
        return
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                if math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12
                ) or str(value) == str(expected_row[name]):
                    actual_row[name] = expected_row[name]
        assert actual_row == expected_row


def assert_matches_sql(df, data_dir, statement_name):
    assert_same_rows(df.toArrow(), run_sql(data_dir, statement(statement_name)))


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
