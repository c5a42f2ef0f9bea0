"""Compare the generic operators with brute-force implementations on random data with one hot key."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    to_multiset,
    dense_page_rank,
    make_df,
    session_settings,
    tuples,
)
from tillroll.operators.asof import asof_join
from tillroll.operators.cooccurrence import Cooccurrence, TaskLimits
from tillroll.operators.graph import connected_components, page_rank
from tillroll.operators.itemsets import mine_frequent_sets
from tillroll.operators.ranking import compute_lower_medians, compute_running_sums

# Limits low enough that a few hundred rows require multiple tiles, each split across multiple tasks.
TINY_TASK_LIMITS = TaskLimits(max_width=16, min_width=4, increments=500)


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def as_on_large_data(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def generate_random_groups(rng, num_items=40):
    codes = [f"{i:05d}" for i in range(num_items)]
    frequent_codes = set(codes[:5])
    small_groups = [
        set(rng.sample(codes, rng.randint(1, 6)))
        | (frequent_codes if i % 3 == 0 else set())
        for i in range(150)
    ]
    return [*small_groups, set(codes)]


def make_cooccurrence(spark, groups, **options):
    rows = [
        (group_id, code) for group_id, group in enumerate(groups) for code in group
    ] * 2
    return Cooccurrence(
        make_df(spark, {"group": "int", "stock_code": "string"}, rows),
        ["group"],
        **options,
    )


@pytest.mark.usefixtures("as_on_large_data")
def test_running_sums_accumulate_across_range_partitions(spark, rng):
    amounts = [Decimal(rng.randint(-999, 999)) / 100 for _ in range(500)]
    df = make_df(
        spark,
        {"at": "int", "amount": "decimal(10,4)"},
        rng.sample(list(enumerate(amounts)), 500),
    )
    running_sums_df, totals = compute_running_sums(
        df, ["at"], place=lit(1), so_far=col("amount")
    )
    actual = [
        (row.place, row.so_far) for row in running_sums_df.orderBy("at").collect()
    ]
    assert actual == list(enumerate(accumulate(amounts), 1))
    assert totals == {"place": 500, "so_far": sum(amounts)}


def test_lower_medians(spark, rng):
    values = {
        str(size): [Decimal(rng.randint(-30, 30)) / 8 for _ in range(size)]
        for size in (*range(1, 20), 400)
    }
    df = make_df(
        spark,
        {"key": "string", "value": "decimal(10,4)"},
        [(k, v) for k in values for v in values[k]],
    )
    actual = {
        key: (count, median)
        for key, count, median in compute_lower_medians(df, "key", "value").collect()
    }
    assert actual == {
        key: (len(group), statistics.median_low(group)) for key, group in values.items()
    }


def test_asof_join(spark, rng):
    def generate_keyed_timestamps(count):
        start = datetime(2023, 1, 1)
        return [
            (rng.choice("aaabcd"), start + timedelta(hours=5 * rng.randrange(80)))
            for _ in range(count)
        ]

    events = sorted(set(generate_keyed_timestamps(60)))
    probes = [
        *generate_keyed_timestamps(200),
        (None, datetime(2024, 1, 1)),
        ("a", None),
    ]
    schema = {"key": "string", "time": "timestamp_ntz"}
    joined_df = asof_join(
        make_df(spark, schema, probes), make_df(spark, schema, events), ["key"], "time"
    )

    def get_latest_event_time(key, time):
        return max(
            (
                event_time
                for event_key, event_time in events
                if event_key == key and time and event_time <= time
            ),
            default=None,
        )

    assert tuples(joined_df, "key", "time", "latest.time") == to_multiset(
        *((*probe, get_latest_event_time(*probe)) for probe in probes)
    )


@pytest.mark.parametrize(
    ("task_size", "items"),
    [(TaskLimits(), 40), (TINY_TASK_LIMITS, 40), (TaskLimits(), 3000)],
)
def test_pair_counts(spark, rng, task_size, items):
    groups = generate_random_groups(rng, items)[: None if items < 100 else -1]
    cooccurrence = make_cooccurrence(spark, groups, task_size=task_size)
    expected = Counter(pair for group in groups for pair in permutations(group, 2))
    actual = tuples(
        cooccurrence.labelled(cooccurrence.pair_counts(least=2)),
        "stock_code",
        "other_code",
        "shared",
    )
    assert actual == to_multiset(
        *((*pair, count) for pair, count in expected.items() if count >= 2)
    )


def test_group_count_includes_groups_with_only_infrequent_items(spark):
    cooccurrence = make_cooccurrence(spark, [{"a", "b"}, {"a"}, {"c"}], least_rows=3)
    assert cooccurrence.group_count == 3
    assert tuples(cooccurrence.items, "stock_code", "groups") == to_multiset(("a", 2))


@pytest.mark.parametrize("task_size", [TaskLimits(), TINY_TASK_LIMITS])
def test_nearest_neighbours_break_ties_by_stock_code(spark, rng, task_size):
    groups = generate_random_groups(rng)
    item_counts = Counter(code for group in groups for code in group)
    neighbours = defaultdict(list)
    for (code, other_code), pair_count in Counter(
        pair for group in groups for pair in permutations(group, 2)
    ).items():
        if pair_count >= 2:
            neighbours[code].append(
                (-Fraction(pair_count**2, item_counts[other_code]), other_code)
            )
    expected = [
        (code, rank, other_code)
        for code in neighbours
        for rank, (_, other_code) in enumerate(sorted(neighbours[code])[:3], 1)
    ]
    neighbours_df = make_cooccurrence(spark, groups, task_size=task_size).closest(
        top=3, least=2
    )
    assert tuples(neighbours_df, "stock_code", "rank", "other_code") == to_multiset(
        *expected
    )


@pytest.mark.usefixtures("as_on_large_data")
def test_mines_frequent_itemsets_of_every_size(spark, rng):
    *small_groups, all_codes = generate_random_groups(rng)
    subsets = (
        codes
        for group in small_groups
        for size in range(2, 12)
        for codes in combinations(sorted(group), size)
    )
    expected = {
        codes: support + 1
        for codes, support in Counter(subsets).items()
        if support + 1 >= 7
    }
    actual = mine_frequent_sets(
        make_cooccurrence(
            spark, [*small_groups, all_codes], task_size=TINY_TASK_LIMITS
        ),
        least=7,
    ).collect()
    assert to_multiset(
        *((tuple(codes), support) for codes, support in actual)
    ) == to_multiset(*expected.items())
    assert max(map(len, expected)) >= 6


def test_connected_components_follow_long_chains(spark, rng):
    nodes = rng.sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    ring = nodes[290:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
    ]
    roots_df = connected_components(
        make_df(spark, {"node": "int", "other": "int"}, edges * 2)
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert tuples(roots_df) == to_multiset(*expected)


def test_page_rank_matches_dense_reference(spark, rng):
    num_nodes = 60
    weights = np.zeros((num_nodes, num_nodes))
    for a, b in [
        *pairwise(range(20)),
        *(rng.sample(range(20, 50), 2) for _ in range(60)),
        (50, 51),
    ]:
        weights[a, b] = weights[b, a] = rng.choice([1, 2, 1000])

    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    ranks = page_rank(
        make_df(spark, {"node": "int"}, [(node,) for node in range(num_nodes)]),
        make_df(spark, {"node": "int", "other": "int", "weight": "bigint"}, edges),
    )
    ranks = ranks.orderBy("node").collect()
    assert [row.score for row in ranks] == pytest.approx(
        dense_page_rank(weights), rel=1e-8
    )
    assert [row.neighbour_count for row in ranks] == (weights > 0).sum(axis=0).tolist()
