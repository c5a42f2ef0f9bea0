import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import to_multiset, make_df, tuples
from tillroll.functions.money import mean_price
from tillroll.operators.merge import make_sum_rule, blend_items, merge_in_order, upsert
from tillroll.plans import staging
from tillroll.tables import CATALOGUE, TOTALS


def test_catalogue_upsert(spark):
    cases = {
        "new": (None, ("MUG", "2.000", 1), ("MUG", "2.000", 1, "inserted")),
        "untouched": (("MUG", "2.000", 1), None, ("MUG", "2.000", 1, "kept")),
        "longer": (
            ("MUG", "2.000", 1),
            ("RED MUG", "4.000", 3),
            ("RED MUG", "3.500", 4, "updated"),
        ),
        "tie": (
            ("CUP", "1.000", 1),
            ("MUG", "2.000", 2),
            ("CUP", "1.667", 3, "updated"),
        ),
        "half": (
            ("CUP", "1.000", 1),
            ("MUG", "1.001", 1),
            ("CUP", "1.001", 2, "updated"),
        ),
        "negative half": (
            ("CUP", "-1.000", 1),
            ("MUG", "-1.001", 1),
            ("CUP", "-1.001", 2, "updated"),
        ),
        "code points": (
            ("AB", "1.000", 1),
            ("\U0001f9fa\U0001f9fa", "1.000", 1),
            ("AB", "1.000", 2, "updated"),
        ),
        "no weight": (
            ("CUP", "1.000", 1),
            ("CUP", "5.000", -1),
            ("CUP", "1.000", 0, "updated"),
        ),
    }
    existing, updates, expected = (
        [(code, *case[i]) for code, case in cases.items() if case[i]] for i in range(3)
    )
    merged_df = upsert(
        *(make_df(spark, CATALOGUE.columns, rows) for rows in (existing, updates)),
        CATALOGUE.key,
        blend_items
    )
    assert tuples(merged_df.drop("old")) == to_multiset(*expected)


def test_null_and_empty_countries_are_separate_keys(spark):
    existing_df = make_df(
        spark, TOTALS.columns, [("1", "2", None, 5), ("1", "2", "", 7)]
    )
    updates_df = make_df(spark, TOTALS.columns, [("1", "2", None, -5)])
    merged_df = upsert(
        existing_df, updates_df, TOTALS.key, make_sum_rule("quantity_sum")
    )
    assert tuples(merged_df, "country", "quantity_sum", "action") == to_multiset(
        (None, 0, "updated"), ("", 7, "kept")
    )


def test_rounding_after_each_merge_is_order_dependent(spark):
    prices = ["1.000", "1.001", "1.000"]
    rows = [("early", "A", price, 1, step) for step, price in enumerate(prices)]
    rows += [("late", "A", price, 1, step) for step, price in enumerate(sorted(prices))]
    merged_item = merge_in_order(
        ("description", "unit_price", "instances"), "step", blend_items
    )
    merged_df = (
        make_df(spark, CATALOGUE.columns | {"step": "int"}, rows)
        .groupBy("stock_code")
        .agg(merged_item["unit_price"])
    )
    assert tuples(merged_df) == to_multiset(("early", "1.001"), ("late", "1.000"))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**9), 10**9), st.integers(1, 10**15), st.integers(-1, 1)
        ),
        min_size=1,
    )
)
@example([(5, 10**15, -1), (5, 10**15, 0), (-5, 10**15, 1)])
def test_mean_price_is_exact_near_half_up_rounding_boundary(spark, cases):
    rows = [
        (Decimal(mean * count + offset).scaleb(-4), count)
        for mean, count, offset in cases
    ]
    totals_df = make_df(spark, {"total": "decimal(32,4)", "count": "bigint"}, rows)
    for total, count, mean in totals_df.select(
        "*", mean_price(col("total"), col("count"))
    ).collect():
        thousandths = math.floor(abs(Fraction(total)) * 1000 / count + Fraction(1, 2))
        assert mean * 1000 == (thousandths if total >= 0 else -thousandths)
