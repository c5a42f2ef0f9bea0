import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    document,
    make_documents_df,
    has_extras,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    words_of,
)
from tests.support import assert_matches_sql, tuples
from tillroll.llm import jaccard
from tillroll.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_pairs
from tillroll.llm.queries import near_duplicate_groups
from tillroll.llm.shingles import SimilarityConfig


def generate_similar_texts(seed, vocab_size):
    """Generate distinct texts by slightly mutating earlier ones, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocab_size)]
    texts = [rng.choices(words, k=rng.randint(1, 70)) for _ in range(12)]
    for _ in range(300):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text[position : position + rng.randint(0, 2)] = rng.choices(
                words, k=rng.randint(1, 2)
            )
        texts.append(text)
    rng.shuffle(texts)
    return list(dict.fromkeys(map(" ".join, texts)))


def brute_force_similar_pairs(texts, similarity):
    def get_shingles(words):
        starts = range(max(len(words) - similarity.width + 1, 1))
        return {tuple(words[start : start + similarity.width]) for start in starts}

    pairs = combinations(enumerate(get_shingles(words_of(text)) for text in texts), 2)
    overlaps = (
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in pairs
    )
    return [
        overlap
        for overlap in overlaps
        if 100 * overlap[2] >= similarity.percent * overlap[3]
    ]


@pytest.mark.parametrize(
    ("similarity", "vocabulary"),
    [(SimilarityConfig(), 1000), (SimilarityConfig(2, 85), 9)],
)
def test_components_match_brute_force(spark, similarity, vocabulary):
    texts = generate_similar_texts(1, vocabulary)
    component_ids = list(range(len(texts)))
    for left_id, right_id, _, _ in brute_force_similar_pairs(texts, similarity):
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [low if label == high else label for label in component_ids]
    components_df = jaccard_components(
        make_documents_df(spark, make_documents(texts)), similarity
    )
    assert tuples(components_df, "doc_id", "component_id") == Counter(
        enumerate(component_ids)
    )
    assert 20 < len(set(component_ids)) < 250


def test_pairs_match_brute_force_when_frequent_shingles_are_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TEXTS_PER_CELL", 3)
    texts = generate_similar_texts(2, 30)
    similarity = SimilarityConfig(3, 60)
    pairs_df = jaccard_pairs(
        make_documents_df(spark, make_documents(texts * 2)), similarity
    )
    assert tuples(pairs_df) == Counter(brute_force_similar_pairs(texts, similarity))


def test_handles_edge_cases_and_threshold_boundary(spark, folder_of):
    words = [f"w{i}" for i in range(104)]
    spans = (words, words[:79], words[26:])
    short_texts = ["Two Words", "two\twords", "two words more", "É", "é", "", None]
    sf_dir = folder_of(
        make_edge_case_documents()
        + make_documents(
            [*map(" ".join, spans), *short_texts, generate_prose("long", 29_000)]
        )
    )
    groups_df = near_duplicate_groups(spark, sf_dir)
    assert_matches_sql(groups_df, sf_dir, "near_duplicate_groups")
    actual = {
        row.doc_id: (row.n_shingles, row.component_id) for row in groups_df.collect()
    }
    expected = [
        (100, 0),
        (75, 0),
        (74, 2),
        (1, 3),
        (1, 3),
        (1, 5),
        (1, 6),
        (1, 7),
        (0, 8),
        (0, 9),
    ]
    assert [actual[doc_id] for doc_id in range(10)] == expected
    assert actual[9006][1] == 10


def test_keeps_one_document_from_large_duplicate_group(spark):
    base_text = generate_prose("base", 120)
    duplicates = [
        *make_documents([f"{base_text} {i}" for i in range(400)] + [base_text] * 400),
        document(None, base_text),
    ]
    rows = drop_near_duplicates(
        make_documents_df(spark, make_edge_case_documents(500) + duplicates)
    ).collect()
    expected = {
        (row["doc_id"], row["text"])
        for row in make_edge_case_documents(500) + duplicates[:1]
    }
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert all(map(has_extras, rows))


def test_handles_empty_input(spark, folder_of):
    assert near_duplicate_groups(spark, folder_of([])).isEmpty()


def test_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_dir), sample_dir, "near_duplicate_groups"
    )
