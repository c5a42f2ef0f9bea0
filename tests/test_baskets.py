import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    to_multiset,
    dense_page_rank,
    make_history_df,
    run_sql,
    make_sale,
    tuples,
)
from tillroll.baskets import affinity, duplicates, queries
from tillroll.statements import statement


def make_invoices_df(spark, baskets):
    """Build a history DataFrame with one invoice per basket. Row IDs start at 100 times the basket index."""
    rows = [
        make_sale(
            id=100 * basket_index + item_index,
            invoice_no=str(basket_index),
            customer_id=str(basket_index % 2),
            stock_code=str(code),
        )
        for basket_index, basket in enumerate(baskets)
        for item_index, code in enumerate(basket)
    ]
    return make_history_df(spark, rows)


def test_finds_similar_invoices_among_recurring_order_variants(spark):
    rng = random.Random(3)
    base_order = set(range(12))
    baskets = [base_order] * 9 + [
        base_order - {rng.randrange(12)} | {rng.randrange(20, 26)} for _ in range(25)
    ]
    baskets += [
        set(range(50, 62)),
        set(range(50, 65)),
        set(range(50, 66)),
        set(range(70, 79)),
        set(range(70, 79)),
    ]
    expected = {
        (100 * i, 100 * j, len(a & b), len(a & b) / len(a | b), i % 2 == j % 2)
        for (i, a), (j, b) in combinations(enumerate(baskets), 2)
        if min(len(a), len(b)) >= 10 and 5 * len(a & b) >= 4 * len(a | b)
    }
    actual = tuples(
        duplicates.find_similar_invoices(make_invoices_df(spark, baskets), piece_rows=4)
    )
    assert actual <= to_multiset(*expected)
    assert len(actual) >= 0.99 * len(expected)
    assert all(pair in actual for pair in expected if pair[3] == 1)


def test_near_duplicate_invoices_against_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = [
        tuple(row.values())
        for row in run_sql(data_dir, statement("all_similar_invoices")).to_pylist()
    ]
    actual = tuples(queries.near_duplicate_invoices(spark, data_dir))
    assert actual <= to_multiset(*expected)
    assert len(actual) >= 0.95 * len(expected) > 0


def test_subsets_of_recurring_order_are_frequent_itemsets(spark):
    order = "abcdefg"
    itemsets_df = affinity.find_frequent_itemsets(
        make_invoices_df(spark, [order] * 300 + ["abx"] * 4 + ["y"] * 600)
    )
    subsets = [codes for size in range(2, 8) for codes in combinations(order, size)]
    assert tuples(itemsets_df) == to_multiset(
        *(
            (",".join(subset), len(subset), 304 if subset == ("a", "b") else 300)
            for subset in subsets
        )
    )


def test_hub_item_has_highest_centrality(spark):
    history_df = make_invoices_df(
        spark, [["hub", "a", "a"], ["hub", "b"], ["hub", "b"], ["alone"]]
    )
    ranks = affinity.compute_item_centrality(history_df).orderBy("score").collect()
    assert [(row.stock_code, row.neighbour_count) for row in ranks] == [
        ("alone", 0),
        ("a", 1),
        ("b", 1),
        ("hub", 2),
    ]
    assert ranks[0].score == pytest.approx(0.15 / (4 - 0.85))
    assert sum(row.score for row in ranks) == pytest.approx(1)


def test_item_centrality_matches_dense_page_rank(spark, archive):
    basket_items = run_sql(archive, statement("basket_items")).to_pandas()
    incidence_matrix = pd.crosstab(basket_items.basket, basket_items.stock_code)
    weights = incidence_matrix.T.to_numpy(float) @ incidence_matrix.to_numpy(float)
    np.fill_diagonal(weights, 0)

    actual = (
        queries.item_centrality(spark, archive)
        .toPandas()
        .set_index("stock_code")
        .sort_index()
    )
    assert list(actual.index) == list(incidence_matrix.columns)
    assert list(actual.neighbour_count) == list((weights > 0).sum(axis=0))
    assert list(actual.score) == pytest.approx(dense_page_rank(weights), rel=1e-8)


def test_groups_stock_codes_transitively_ignoring_blank_descriptions(spark):
    items = [
        ("4", "red  mug"),
        ("3", " RED MUG"),
        ("3", "Straße"),
        ("2", "STRASSE"),
        ("1", " "),
        ("5", ""),
    ]
    history_df = make_history_df(
        spark, [make_sale(stock_code=code, description=text) for code, text in items]
    )
    assert tuples(duplicates.group_relisted_items(history_df)) == to_multiset(
        ("1", "1", 1), ("2", "2", 3), ("3", "2", 3), ("4", "2", 3), ("5", "5", 1)
    )
