"""Test each query against its reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import DataFrameWriter
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    run_sql,
    session_settings,
)
from tillroll.queries import QUERIES
from tillroll.statements import statement


def assert_efficient_plan(plan):
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
        if operator in plan
    ]


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plans of intermediate Parquet writes. An inefficient plan fails its query."""
    plans = []
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **options):
        plans.append(plan := writer._df._jdf.queryExecution().sparkPlan().toString())
        assert_efficient_plan(plan)
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield plans


@pytest.fixture(scope="module")
def side_by_side(spark, written_plans):
    """Run queries concurrently and cache the results. A single query on small tables leaves most cores idle."""

    def run_query(name, data_dir):
        df = QUERIES[name](spark, data_dir)
        return df.toArrow(), df

    @cache
    def run_queries(query_names, data_dir):
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(run_query, name, data_dir) for name in query_names
            }

    return run_queries


@pytest.fixture
def outcome_of(side_by_side, request):
    """Look up a query's Arrow table and DataFrame. A test's first case runs the queries for all its selected cases."""
    query_names = tuple(
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is request.function
    )
    return lambda name, data_dir: side_by_side(query_names, data_dir)[name].result()


@pytest.mark.parametrize(
    "name", ["upsert_stock", "audit_recovery", "cancellation_matching"]
)
def test_results_do_not_depend_on_session_settings(spark, archive, name):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with session_settings(spark, settings):
        assert_matches_sql(QUERIES[name](spark, archive), archive, name)


@pytest.mark.parametrize(
    ("name", "table", "expected"),
    [
        ("history_append", "retail_atomic", "history_without_ids"),
        ("audit_append", "retail_audit", "audit_log_without_ids"),
    ],
)
def test_appended_lines_get_unique_ids_above_existing_max(
    spark, archive, name, table, expected
):
    df = QUERIES[name](spark, archive)
    assert_matches_sql(df.drop("id"), archive, expected)

    existing_ids = run_sql(archive, f"SELECT id FROM {table} ORDER BY id")[
        "id"
    ].to_pylist()
    stored_rows = df.select("id", "batch_id").collect()
    new_ids = [row.id for row in stored_rows if row.batch_id is not None]
    assert sorted(row.id for row in stored_rows if row.batch_id is None) == existing_ids
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids) > existing_ids[-1]


def test_reports_use_predicate_pushdown_and_column_pruning(spark, archive):
    plan = get_physical_plan(QUERIES["repurchase_gaps"](spark, archive))
    assert "GreaterThan(quantity,0)" in plan
    assert "description" not in plan


def test_top_n_limits_are_applied_before_shuffle(spark, archive):
    assert "Partial" in get_physical_plan(
        QUERIES["audit_review_sample"](spark, archive)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        QUERIES["history_preview"](spark, archive)
    )


def test_cancellation_matching_scans_each_table_once(spark, archive, written_plans):
    written_plans.clear()
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = get_physical_plan(
            QUERIES["cancellation_matching"](spark, archive)
        ) + "".join(written_plans)
    assert [
        plans.count(f"{table}.parquet") for table in ("retail_atomic", "retail_audit")
    ] == [1, 1]
