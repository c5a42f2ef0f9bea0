"""Test reports and data quality checks against hand-computed results on small inputs, mostly boundary cases."""

import logging
import shutil
from datetime import date, datetime

import pytest

from tests.support import (
    to_multiset,
    line,
    assign_missing_ids,
    make_sale,
    tuples,
    write_table,
)
from tillroll.queries import QUERIES
from tillroll.tables import (
    AUDIT,
    CATALOGUE,
    HISTORY,
    INVOICE_LINES,
    STAGED_ITEMS,
    STAGED_TOTALS,
    TOTALS,
    UPLOADS,
)

JUNE, JULY = date(2023, 6, 1), date(2023, 7, 1)
UNIT_PRICE_ONE_ITEM = ("i", "MUG", "1", 1)


@pytest.fixture
def result(spark, empty_archive, tmp_path):
    """Run a query on an archive that contains only the given rows."""
    archive_dir = shutil.copytree(empty_archive, tmp_path / "archive")

    def run_query(name, tables, *columns):
        for table, rows in tables.items():
            write_table(
                archive_dir / f"{table.name}.parquet",
                table,
                assign_missing_ids(rows) if "id" in table.columns else rows,
            )
        return tuples(QUERIES[name](spark, str(archive_dir)), *columns)

    return run_query


def make_sale_on(day, month=6, **overrides):
    return make_sale(invoice_date=f"2023-{month:02}-{day:02} 12:00", **overrides)


def make_cancellation(**overrides):
    return make_sale(invoice_no="C1", quantity=-1) | overrides


def test_country_summary(result):
    totals = [
        ("1", "i", "A", 5),
        ("1", "j", "A", -1),
        ("2", "i", "A", 3),
        ("1", "i", "a", 2),
        ("1", "gone", "B", 9),
    ]
    assert result(
        "country_summary",
        {TOTALS: totals, CATALOGUE: [UNIT_PRICE_ONE_ITEM, ("j", "JUG", "2", 1)]},
    ) == to_multiset(("A", 2, 2, 7, "6.000", 0.75), ("a", 1, 1, 2, "2.000", 0.25))
    assert result(
        "country_summary", {TOTALS: [("1", "i", "A", 0)]}, "value_share"
    ) == to_multiset((None,))


def test_top_items_returns_ten_and_breaks_ties_by_lowest_stock_code(result):
    codes = "ABCDEFGHIJa"
    totals = [("1", code, "X", 1) for code in codes] + [("2", "a", "X", 1)]
    tables = {TOTALS: totals, CATALOGUE: [(code, "MUG", "1", 1) for code in codes]}
    assert result(
        "top_items_per_country", tables, "item_rank", "stock_code"
    ) == to_multiset(*enumerate("aABCDEFGHI", 1))


def test_abc_class_thresholds_are_inclusive_at_80_and_95_percent(result):
    totals = [
        (customer, "i", "X", units)
        for customer, units in {"b": 40, "a": 40, "c": 15, "d": 5, "e": 0}.items()
    ]
    assert result(
        "customer_concentration", {TOTALS: totals, CATALOGUE: [UNIT_PRICE_ONE_ITEM]}
    ) == to_multiset(
        ("a", "40.000", 1, 0.4, "A"),
        ("b", "40.000", 2, 0.8, "A"),
        ("c", "15.000", 3, 0.95, "B"),
        ("d", "5.000", 4, 1.0, "C"),
    )


def test_rollup_separates_null_country_from_subtotals_and_counts_distinct_invoices(
    result,
):
    assert result(
        "revenue_rollup",
        {
            HISTORY: [
                make_sale_on(1),
                make_sale_on(1, country=None, quantity=-3),
                make_sale_on(1, 7, quantity=5),
            ]
        },
    ) == to_multiset(
        ("country_month", "Norland", JUNE, 1, 1, 1, "1.0000"),
        ("country_month", "Norland", JULY, 1, 1, 1, "5.0000"),
        ("country_month", None, JUNE, 1, 1, 1, "-3.0000"),
        ("country", "Norland", None, 2, 2, 1, "6.0000"),
        ("country", None, None, 1, 1, 1, "-3.0000"),
        ("month", None, JUNE, 2, 1, 1, "-2.0000"),
        ("month", None, JULY, 1, 1, 1, "5.0000"),
        ("all", None, None, 3, 2, 1, "3.0000"),
    )


def test_rolling_revenue_window_covers_seven_days(result):
    zero_revenue_rows = [
        (None, date(2023, 6, day), "0.0000", "1.0000", "1.0000") for day in range(2, 8)
    ]
    assert result(
        "daily_revenue_trend",
        {
            HISTORY: [
                make_sale_on(1, country=None),
                make_sale_on(8, country=None, quantity=2),
            ]
        },
    ) == to_multiset(
        (None, JUNE, "1.0000", "1.0000", "1.0000"),
        *zero_revenue_rows,
        (None, date(2023, 6, 8), "2.0000", "2.0000", "3.0000"),
    )


def test_revenue_bridge_rounds_half_away_from_zero_and_ends_at_last_month(result):
    rows = [
        make_sale_on(1),
        make_sale_on(2, unit_price="1.0001"),
        make_sale_on(1, 7, unit_price="3"),
        make_sale_on(1, 9, stock_code="new", quantity=2),
    ]
    assert result("revenue_bridge", {HISTORY: rows}) == to_multiset(
        (JULY, "20001", "2.0001", "3.0000", "-1.0001", "2.0000", "0.0000"),
        (date(2023, 8, 1), "20001", "3.0000", "0.0000", "0.0000", "0.0000", "-3.0000"),
        (date(2023, 9, 1), "new", "0.0000", "2.0000", "0.0000", "0.0000", "2.0000"),
    )


def test_tied_customers_get_equal_rfm_scores(result):
    rows = [
        make_sale_on(1, customer_id="a"),
        make_sale_on(1, customer_id="b"),
        make_sale_on(2, customer_id="c"),
        make_sale_on(3, customer_id="c"),
    ]
    rows += [
        make_sale_on(2, customer_id="d", quantity=9),
        make_sale_on(5, customer_id="free", unit_price="0"),
    ]
    assert result("customer_rfm", {HISTORY: rows}) == to_multiset(
        ("a", 4, 1, "1.0000", 1, 1, 1),
        ("b", 4, 1, "1.0000", 1, 1, 1),
        ("c", 2, 2, "2.0000", 4, 4, 3),
        ("d", 3, 1, "9.0000", 3, 1, 4),
    )


def test_cohort_retention_includes_inactive_months(result):
    rows = [
        make_sale_on(30),
        make_sale_on(1, 8),
        make_sale_on(1, customer_id="b"),
        make_sale_on(31, 7, customer_id="c"),
        make_sale_on(1, 9, quantity=0),
    ]
    assert result("cohort_retention", {HISTORY: rows}) == to_multiset(
        (JUNE, 0, 2, 2, 1.0, "2.0000"),
        (JUNE, 1, 2, 0, 0.0, "0.0000"),
        (JUNE, 2, 2, 1, 0.5, "1.0000"),
        (JULY, 0, 1, 1, 1.0, "1.0000"),
        (JULY, 1, 1, 0, 0.0, "0.0000"),
    )


def test_repurchase_gaps_use_lower_median_and_require_multiple_purchase_days(result):
    rows = [
        make_sale_on(1),
        make_sale_on(1),
        make_sale_on(6),
        make_sale_on(8),
        make_sale_on(9, quantity=0),
        make_sale_on(1, stock_code="x"),
        make_sale_on(1, stock_code="x"),
    ]
    assert result("repurchase_gaps", {HISTORY: rows}) == to_multiset(
        ("10001", "20001", 3, date(2023, 6, 8), 2, 5, date(2023, 6, 10))
    )


def test_price_periods_span_days_without_sales_and_break_ties_by_lowest_price(result):
    rows = [
        make_sale_on(1),
        make_sale_on(3),
        make_sale_on(3, unit_price="2"),
        make_sale_on(4, unit_price="2"),
        make_sale_on(4, unit_price="2"),
        make_sale_on(4),
        make_sale_on(1, 7),
    ]
    assert result(
        "item_price_periods",
        {HISTORY: rows},
        "valid_from",
        "valid_to",
        "unit_price",
        "selling_days",
    ) == to_multiset(
        (JUNE, date(2023, 6, 4), "1.0000", 2),
        (date(2023, 6, 4), JULY, "2.0000", 1),
        (JULY, None, "1.0000", 1),
    )


def test_price_outliers_exclude_exactly_triple_or_one_third_of_median(result):
    prices = {
        "even": ["0.9999", "1", "3", "4", "9", "9.0001"],
        "three": ["1", "1", "4"],
        "two": ["1", "9"],
    }
    prices["free"] = ["0", "0", "5"]
    rows = [
        make_sale(stock_code=code, unit_price=price)
        for code in prices
        for price in prices[code]
    ]
    assert result(
        "price_outliers",
        {HISTORY: rows},
        "stock_code",
        "unit_price",
        "median_price",
        "direction",
    ) == to_multiset(
        ("even", "0.9999", "3.0000", "low"),
        ("even", "9.0001", "3.0000", "high"),
        ("three", "4.0000", "1.0000", "high"),
    )


def test_elasticity_requires_ten_lines_and_three_distinct_prices(result):
    prices = {
        "enough": [1] * 8 + [2, 4],
        "nine lines": [1] * 7 + [2, 4],
        "two prices": [1] * 9 + [2],
    }
    rows = [
        make_sale(stock_code=code, unit_price=p, quantity=16 // p**2)
        for code in prices
        for p in prices[code]
    ]
    assert list(result("price_elasticity", {HISTORY: rows})) == [
        ("enough", 10, 3, pytest.approx(-2), 1.4)
    ]


def test_description_variants_ignore_case_and_extra_spaces(result):
    descriptions = {
        "i": ["mug", " MUG ", "PÖT", "pöt"],
        "j": ["A  B", "a b"],
        "k": ["", "X", "x", "X"],
    }
    rows = [
        make_sale(stock_code=code, description=description)
        for code in descriptions
        for description in descriptions[code]
    ]
    assert result(
        "description_variants", {HISTORY: rows, CATALOGUE: [("i", "Mug ", "1", 1)]}
    ) == to_multiset(("i", 2, "MUG", 0.5, True), ("k", 2, "X", 0.75, None))


def test_rejected_revenue_uses_first_matching_reason(result):
    audit_rows = [
        make_cancellation(customer_id=None),
        make_sale(customer_id=None, stock_code="x"),
        make_sale(stock_code="20001 "),
    ]
    audit_rows += [
        make_sale(invoice_no="c1", unit_price=None),
        make_sale(invoice_date=None),
    ]
    assert result(
        "rejected_revenue", {AUDIT: audit_rows, HISTORY: [make_sale(quantity=4)]}
    ) == to_multiset(
        (JUNE, "cancellation", 1, "-1.0000", "4.0000", -0.25),
        (JUNE, "no_customer", 1, "1.0000", "4.0000", 0.25),
        (JUNE, "stock_code", 1, "1.0000", "4.0000", 0.25),
        (JUNE, "other", 1, "0.0000", "4.0000", 0.0),
        (None, "other", 1, "1.0000", "0.0000", None),
    )


def test_cancellation_matches_purchase_with_same_timestamp_and_quantity(result):
    timestamps = ["2023-06-01 11:59", "2023-06-01 12:00", "2023-06-02 12:00:59", None]
    audit_rows = [
        make_cancellation(invoice_date=timestamp, quantity=-units)
        for units, timestamp in enumerate(timestamps, 1)
    ]
    tables = {
        AUDIT: audit_rows,
        HISTORY: [
            make_sale_on(1),
            make_sale_on(1, quantity=2),
            make_sale_on(2, quantity=0),
        ],
    }
    assert result("cancellation_matching", tables) == to_multiset(
        (1, None, None, None),
        (2, 2, 0, False),
        (3, 2, 1440, True),
        (4, None, None, None),
    )


def test_return_rates_exclude_null_customer_ids(result):
    audit_rows = [
        make_cancellation(quantity=-3),
        make_cancellation(customer_id=None),
        make_cancellation(stock_code="x"),
    ]
    tables = {
        AUDIT: [*audit_rows, make_cancellation(stock_code="y", quantity=0)],
        HISTORY: [make_sale(), make_sale(), make_sale(quantity=-5)],
    }
    assert result("item_return_rates", tables) == to_multiset(
        ("20001", 2, 3, -1, 1.5), ("x", 0, 1, -1, None)
    )


def test_batch_month_breaks_ties_by_latest_month(result):
    rows = [
        line(invoice_date="31-12-2023 23:59"),
        line(invoice_date="01-02-2024 00:00"),
    ]
    assert result("late_lines", {INVOICE_LINES: rows}) == to_multiset(
        *((1, date(2024, 2, 1), months_late, 1, 0.5) for months_late in (0, 2))
    )


def test_duplicate_upload_detection_ignores_empty_files(result):
    files = [(3, "a", "00:00"), (1, "a", "00:05"), (4, "a", "00:00"), (5, "A", "00:00")]
    files += [(6, "", "00:00"), (7, "", "00:01")]
    uploads = [
        (upload_id, "till.csv", f"2024-07-01 {time}", content)
        for upload_id, content, time in files
    ]
    assert result("resent_uploads", {UPLOADS: uploads}) == to_multiset(
        (1, "till.csv", 3, 5), (4, "till.csv", 3, 0)
    )


def test_duplicates_are_detected_by_parsed_values(result):
    rows = [
        line(),
        line(unit_price="2.550"),
        line(batch_id=3, stock_code=" 20001"),
        line(country="NORLAND"),
    ]
    rows += [
        line(unit_price="0", invoice_date=f"0{day}-01-2024 00:00") for day in (1, 2)
    ]
    batch_columns = "copies", "batch_count", "first_batch_id", "last_batch_id"
    assert result(
        "duplicate_lines", {INVOICE_LINES: rows}, "country", *batch_columns
    ) == to_multiset(("Norland", 3, 2, 1, 3))
    assert result("distinct_prices", {}) == to_multiset(
        ("20001", "2.5500", 3, *[datetime(2024, 1, 5, 8, 26)] * 2),
        ("20001", "0.0000", 2, datetime(2024, 1, 1), datetime(2024, 1, 2)),
    )


def test_existing_zero_total_is_updated_not_inserted(result):
    rows = [line(quantity="0"), line(batch_id=2), line(batch_id=2), line(country="B")]
    tables = {INVOICE_LINES: rows, TOTALS: [("10001", "20001", "B", -6)]}
    assert result(
        "totals_change_feed",
        tables,
        "batch_id",
        "country",
        "action",
        "old_sum",
        "delta",
        "new_sum",
    ) == to_multiset(
        (1, "Norland", "inserted", None, 0, 0),
        (2, "Norland", "updated", 0, 6, 6),
        (1, "B", "updated", -6, 6, 0),
    )


def test_running_price_is_rounded_after_every_batch(result):
    rows = [
        line(unit_price="1"),
        line(unit_price="1", quantity="1"),
        line(unit_price="1.001"),
    ]
    tables = {INVOICE_LINES: [*rows, line(batch_id=2, unit_price="1")]}
    assert result("catalogue_price_drift", tables) == to_multiset(
        ("20001", "1.001", "1.000", "0.001", 4)
    )


def test_row_counts_and_history_preview(result, caplog):
    tables = {
        HISTORY: [make_sale(id=-i) for i in range(16)],
        AUDIT: [make_sale()],
        STAGED_TOTALS: [(None,) * 4] * 2,
    }
    assert result("row_counts", tables) == to_multiset(
        ("retail_agg", 0),
        ("retail_agg_temp", 2),
        ("retail_atomic", 16),
        ("retail_audit", 1),
    )
    with caplog.at_level(logging.INFO, "tillroll.quality"):
        preview_rows = result("history_preview", {}, "table_name", "id")
    assert preview_rows == to_multiset(
        ("retail_audit", 1), *(("retail_atomic", -i) for i in range(1, 16))
    )
    expected_schema = (
        "id bigint, invoice_no string, stock_code string, description string, quantity int, "
        "invoice_date timestamp_ntz, unit_price decimal(10,4), customer_id string, country string"
    )
    assert caplog.messages == [
        f"retail_atomic: {expected_schema}\nretail_audit: {expected_schema}"
    ]


def test_staging_lookups_and_integrity_checks(result):
    tables = {
        STAGED_TOTALS: [
            ("1", "i", country, 1) for country in (None, "", "A", "A", "a")
        ],
        STAGED_ITEMS: [
            ("i", "CUP", 2.0, 1),
            ("j", "JUG", 1.0, 1),
            ("j", "JUG", 1.0, 1),
        ],
        TOTALS: [
            ("1", "i", "a", 0),
            ("1", "j", "A", 2),
            ("1", "j", "B", -5),
            ("1", "I", "A", 1),
        ],
        CATALOGUE: [UNIT_PRICE_ONE_ITEM],
    }
    assert result("key_violations", tables) == to_multiset(
        ("retail_agg_temp", "1", "i", None, 1, True),
        ("retail_agg_temp", "1", "i", "A", 2, False),
        ("stock_temp", None, "j", None, 2, False),
    )
    assert result("staged_totals_lookup", {}, "stored_quantity_sum", "known") == {
        (0, True): 1,
        (None, False): 4,
    }
    assert result("staged_items_lookup", {}, "stored_description", "known") == {
        ("MUG", True): 1,
        (None, False): 2,
    }
    assert result("export_orphans", {}) == to_multiset(
        ("j", 2, 1, -3, True), ("I", 1, 1, 1, False)
    )
    assert result("country_spellings", {}) == to_multiset(("a", "A", 1, 0))


def test_reconciliation_reports_unmatched_keys_with_zero_sum(result):
    totals = [
        ("10001", "20001", country, units)
        for country, units in {"Norland": 2, "A": 0, "B": 5}.items()
    ]
    tables = {
        TOTALS: totals,
        HISTORY: [
            make_sale(),
            make_sale(),
            make_sale(country=None, quantity=0),
            make_sale(country="B"),
        ],
    }
    assert result(
        "totals_reconcile",
        tables,
        "country",
        "stored_sum",
        "history_sum",
        "difference",
        "kind",
    ) == to_multiset(
        ("A", 0, None, 0, "only_totals"),
        (None, None, 0, 0, "only_history"),
        ("B", 5, 1, 4, "differs"),
    )


def test_export_changes_exclude_unchanged_rows(result):
    tables = {
        TOTALS: [("1", code, country, 1) for code, country in ("iA", "iB", "jA", "kA")],
        CATALOGUE: [UNIT_PRICE_ONE_ITEM, ("j", "JUG", "1", 1)],
        STAGED_TOTALS: [
            ("1", "i", "A", 0),
            ("1", "i", "B", 2),
            ("1", "i", "C", 0),
            ("1", "i", None, 1),
        ]
        * 2,
        STAGED_ITEMS: [
            ("i", "CUP", 1.0004, 1),
            ("j", "J", 1.0005, 1),
            ("k", "KEG", 3.0, 1),
        ],
    }
    assert result("export_changes", tables) == to_multiset(
        ("1", "i", "MUG", "B", "1.000", 3, "changed"),
        ("1", "i", "MUG", "C", "1.000", 0, "added"),
        ("1", "j", "JUG", "A", "1.001", 1, "changed"),
        ("1", "k", "KEG", "A", "3.000", 1, "added"),
    )
