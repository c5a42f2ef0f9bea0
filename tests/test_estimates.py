"""Tests that validate sketches and samples against exact counts."""

import math
import random
from collections import Counter

from tests.support import (
    make_history_df,
    line,
    make_lines_df,
    run_sql,
    make_sale,
    tuples,
)
from tillroll.quality.profiling import KEY_FIELDS, find_heavy_hitters
from tillroll.quality.queries import approx_heavy_keys
from tillroll.quality.rejects import sample_by_country
from tillroll.reports import queries


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total_rows = 40_000
    invoice_numbers = (
        [None] * 13_000 + ["just heavy"] * 80 + ["light"] * 39 + [""] * 500
    )
    invoice_numbers += map(str, range(total_rows - len(invoice_numbers)))
    lines = [
        line(invoice_no=invoice_no)
        for invoice_no in random.Random(1).sample(invoice_numbers, total_rows)
    ]
    exact_counts = Counter((name, row[name]) for row in lines for name in KEY_FIELDS)
    approx_counts = {
        (name, value): count
        for name, value, count in find_heavy_hitters(
            make_lines_df(spark, *lines)
        ).collect()
    }
    assert approx_counts.keys() == {
        key for key, count in exact_counts.items() if count >= 0.002 * total_rows
    }
    assert all(
        abs(count - exact_counts[key]) <= 0.001 * total_rows
        for key, count in approx_counts.items()
    )


def test_sample_data_heavy_hitters_are_within_error_bounds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    count_queries = (
        f"SELECT '{name}' AS name, {name} AS text, count(*) FROM invoice_lines GROUP BY 2"
        for name in KEY_FIELDS
    )
    table = run_sql(data_dir, " UNION ALL ".join(count_queries))
    exact_counts = {
        (name, value): count for name, value, count in zip(*table.to_pydict().values())
    }
    total_rows = sum(exact_counts.values()) / len(KEY_FIELDS)

    approx_counts = {
        (name, value): count
        for name, value, count in approx_heavy_keys(spark, data_dir).collect()
    }
    assert approx_counts.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.002 * total_rows
    }
    assert all(
        exact_counts[key] >= 0.001 * total_rows >= abs(count - exact_counts[key])
        for key, count in approx_counts.items()
    )


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark):
    stratum_sizes = {None: 3, "": 25} | {f"Land {i}": 200 for i in range(20)}
    rows = [
        make_sale(id=1000 * i + n, country=country)
        for i, country in enumerate(stratum_sizes)
        for n in range(stratum_sizes[country])
    ]
    sample_df = sample_by_country(make_history_df(spark, rows))
    assert tuples(sample_df) == tuples(
        sample_by_country(make_history_df(spark, rows[::-1]).repartition(3))
    )
    assert tuples(sample_df, "country", "stratum_rows", "weight") == {
        (country, size, size / min(size, 25)): min(size, 25)
        for country, size in stratum_sizes.items()
    }
    relative_positions = [
        (row.id % 1000 + 0.5) / row.stratum_rows for row in sample_df.collect()
    ]
    assert abs(
        sum(relative_positions) / len(relative_positions) - 0.5
    ) < 1.2 / math.sqrt(len(relative_positions))
