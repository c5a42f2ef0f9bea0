import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, create_map, lit

from tests.llm.corpus import (
    document,
    make_documents_df,
    has_extras,
    make_edge_case_documents,
    generate_prose,
    words_of,
)
from tests.support import get_physical_plan, session_settings, tuples
from tillroll.llm.mixing import round_robin_weights, build_mix_schedule, mix_sources
from tillroll.llm.queries import source_mix, training_mix_config


def make_corpus(docs_per_source):
    """Generate the given number of ten-word documents for each source, with ids shuffled across sources."""
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    random.Random(1).shuffle(sources)
    return [
        document(doc_id, generate_prose(doc_id, 10), source=source)
        for doc_id, source in enumerate(sources)
    ]


def test_assigns_targets_in_code_point_order_and_redistributes_excess(spark, folder_of):
    # Weights are 5, 2, 1, 5, 2. With a 6,000-word budget, Z is exhausted first, then U+1D11E after one redistribution.
    input_rows = make_corpus({"Z": 10, "a": 100, "￮": 70, "𝄞": 120, None: 100})
    mix_df = source_mix(spark, folder_of(input_rows))
    assert not any(node in get_physical_plan(mix_df) for node in ("Python", "Arrow"))
    targets, sampled_words = {}, Counter()
    for row in mix_df.collect():
        targets[input_rows[row.doc_id]["source"]] = row.target
        sampled_words[input_rows[row.doc_id]["source"]] += row.taken
        assert row.taken in (0, 10, 20)
    assert targets == pytest.approx(
        {"Z": 200, "a": 1360, "￮": 680, "𝄞": 2400, None: 1360}
    )
    assert sampled_words == targets


def test_schedule_uses_weighted_fair_queuing_up_to_budget(spark):
    input_rows = make_edge_case_documents(300) + [
        document(n, generate_prose(n, 1 + n % 17), source=f"s{n % 4}")
        for n in range(300)
    ]
    rows = (
        build_mix_schedule(
            make_documents_df(spark, input_rows), **training_mix_config()
        )
        .sort("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(2 * len(input_rows)))
    assert [row.finish_time for row in rows] == sorted(row.finish_time for row in rows)

    cumulative_words = Counter()
    non_empty = [row for row in rows if row.size]
    for row in non_empty:
        cumulative_words[row.source] += row.size
        assert row.finish_time == cumulative_words[row.source] / row.target
    budget = 1.5 * sum(len(words_of(row["text"])) for row in input_rows)
    assert [row.in_mix for row in non_empty] == [
        total <= budget for total in accumulate(row.size for row in non_empty)
    ]
    assert not any(row.in_mix for row in rows if not row.size)
    scheduled_ids = [
        row.doc_id for row in rows if row.source == "s1" and row.epoch == 0
    ]
    assert scheduled_ids != sorted(scheduled_ids)

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed = (
            mix_sources(
                make_documents_df(spark, input_rows[::-1]), **training_mix_config()
            )
            .sort("position")
            .collect()
        )
    expected = [
        (row.doc_id, row.size, row.epoch, row.position) for row in rows if row.in_mix
    ]
    assert [
        (doc.doc_id, len(words_of(doc.text)), epoch, position)
        for doc, epoch, position in mixed
    ] == expected
    assert all(has_extras(row.document) for row in mixed)


def test_selects_all_weighted_documents_when_budget_exceeds_available_data(spark):
    input_rows = make_corpus({"a": 3, "b": 2, None: 2})
    input_rows += [
        document(50, generate_prose(0, 30_000), source="a"),
        document(51, "", source="c"),
    ]
    weight = create_map(lit("a"), lit(1), lit("b"), lit(0), lit("c"), lit(1))[
        col("source")
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, input_rows), weight, budget=9, max_epochs=3
    )
    assert tuples(mixed_df, "document.source", "epoch") == {
        ("a", 0): 4,
        ("a", 1): 4,
        ("a", 2): 4,
    }


def test_handles_empty_input(spark):
    assert mix_sources(
        make_documents_df(spark, []), round_robin_weights(1), budget=1, max_epochs=1
    ).isEmpty()
