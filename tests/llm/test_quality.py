import math
import unicodedata
from collections import Counter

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
from tests.support import assert_matches_sql, get_physical_plan
from tillroll.llm.quality import QualityRules, fit_references, evaluate_quality
from tillroll.llm.queries import document_quality

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
REFERENCE_DOCS = [
    document(seed, generate_prose(seed, 300, lang), lang)
    for seed in range(20)
    for lang in ("en", "de", "ru")
]

# Deliberately low-quality text generated for these tests.
UPPERCASE_TEXT = "!! ".join(words_of(generate_prose("junk", 150).upper()))
MARKUP_TEXT = "### ".join(words_of(generate_prose("junk", 150)))
KEYWORD_TEXT = " ".join(
    word for word in words_of(generate_prose("junk", 400)) if len(word) > 5
)


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(make_documents_df(spark, REFERENCE_DOCS))


def collect_quality_results(spark, texts, references, rules=QualityRules()):
    return (
        evaluate_quality(
            make_documents_df(spark, make_documents(texts)), references, rules
        )
        .sort("document.doc_id")
        .collect()
    )


def distance(counts, reference_probs):
    observed_probs = [count / sum(counts) for count in counts]
    terms = (
        x * math.log2(2 * x / (p + q))
        for p, q in zip(observed_probs, reference_probs, strict=True)
        for x in (p, q)
        if x
    )
    return math.sqrt(sum(terms) / 2)


def character_class(character):
    category = unicodedata.category(character)
    is_punctuation = character in ".,;:'\"()" or category == "Pd"
    class_matches = (
        category in ("Ll", "Lo"),
        character in " \n",
        category == "Lu",
        category[0] == "N",
        is_punctuation,
        True,
    )
    return class_matches.index(True)


def test_quality_counts_at_thresholds(spark):
    distinct_words = [f"w{i}" for i in range(60)]
    half_repeated = distinct_words[:13] * 2 + distinct_words[13:39]
    texts = [
        "a# b\n\n \na# b\n \na# b\r\n<𝄞>",
        "x x x x",
        *map(" ".join, (distinct_words[:49], distinct_words[:50])),
    ]
    rows = collect_quality_results(
        spark, [*texts, " ".join(half_repeated), " ".join(half_repeated[:-1])], []
    )
    assert [rows[0][name] for name in COUNT_COLUMNS] == [7, 12, 5, 1, 6, True]
    assert rows[1].n_repeat_words == 4
    assert [(row.n_words, row.n_repeat_words, row.kept) for row in rows[2:]] == [
        (49, 0, False),
        (50, 0, True),
        (52, 26, True),
        (51, 26, False),
    ]


def test_references_and_jensen_shannon_distances_match_definitions(spark, references):
    german_counts = Counter(
        word
        for row in REFERENCE_DOCS
        if row["lang"] == "de"
        for word in words_of(row["text"])
    )
    reference = references[0]
    assert (
        reference.words
        == sorted(german_counts, key=lambda word: (-german_counts[word], word))[:12]
    )
    assert reference.word_shares[0] == german_counts["der"] / german_counts.total()

    text = generate_prose("new", 200, "de") + " 1984 - $5\n"
    (row,) = collect_quality_results(spark, [text], references)
    class_counts = Counter(map(character_class, text))
    word_counts = Counter(words_of(text))
    top_word_counts = [word_counts[word] for word in reference.words]
    assert row.nearest_lang == "de"
    assert row.class_distance == pytest.approx(
        distance(
            [class_counts[class_id] for class_id in range(6)], reference.class_shares
        )
    )
    assert row.word_distance == pytest.approx(
        distance(
            [*top_word_counts, word_counts.total() - sum(top_word_counts)],
            reference.word_shares,
        )
    )


def test_rejects_low_quality_text_and_keeps_prose_in_each_language(spark, references):
    texts = [
        UPPERCASE_TEXT,
        MARKUP_TEXT,
        KEYWORD_TEXT,
        *(generate_prose("new", 70, lang) for lang in ("en", "de", "ru")),
    ]
    rows = collect_quality_results(spark, texts, references)
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [False] * 3 + [True] * 3


def test_skips_distance_checks_below_minimum_lengths(spark, references):
    rules = QualityRules(min_class_length=len(UPPERCASE_TEXT) + 1, min_word_length=151)
    assert [
        row.kept
        for row in collect_quality_results(
            spark, [UPPERCASE_TEXT, UPPERCASE_TEXT + "!"], references, rules
        )
    ] == [True, False]


def test_references_are_robust_to_many_low_quality_documents(spark, references):
    low_quality_docs = make_documents([UPPERCASE_TEXT, "spam " * 200] * 30)
    assert (
        fit_references(make_documents_df(spark, REFERENCE_DOCS + low_quality_docs))
        == references
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_references(make_documents_df(spark, REFERENCE_DOCS), max_languages=2)


def test_edge_case_documents(spark, folder_of, references):
    data_dir = folder_of(make_edge_case_documents())
    assert_matches_sql(
        document_quality(spark, data_dir).select("doc_id", *COUNT_COLUMNS),
        data_dir,
        "quality_counts",
    )
    rows = evaluate_quality(
        make_documents_df(spark, make_edge_case_documents()), references
    ).collect()
    assert all(
        has_extras(row.document) and row.kept == (row.n_words >= 50) for row in rows
    )


def test_empty_input(spark, folder_of):
    assert document_quality(spark, folder_of([])).isEmpty()


def test_sample_data_matches_quality_labels(spark, sample_dir):
    quality_df = document_quality(spark, sample_dir)
    assert not any(
        node in get_physical_plan(quality_df) for node in ("Python", "Arrow")
    )
    assert_matches_sql(
        quality_df.select("doc_id", *COUNT_COLUMNS), sample_dir, "quality_counts"
    )
    labelled_df = quality_df.filter("not base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_counts_are_exact_with_32_bit_hash_collisions_and_unicode_whitespace(spark):
    # With 400,000 distinct n-grams, about 20 pairs collide on 32 bits of their hashes.
    distinct_words_text = " ".join(map(str, range(400_000)))
    unicode_text = "x".join(map(chr, range(0x3100)))
    quality_df = evaluate_quality(
        make_documents_df(
            spark, make_documents([f"{distinct_words_text} 7 8 9 10", unicode_text])
        ),
        [],
    )
    counts = {
        row.document.doc_id: (row.n_words, row.n_repeat_words)
        for row in quality_df.collect()
    }
    assert counts == {0: (400_004, 8), 1: (len(words_of(unicode_text)), 4)}
