import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    has_extras,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import tuples
from tillroll.llm.prefix_free import TextBuffer
from tillroll.llm.queries import read_documents, repeated_passages
from tillroll.llm.repeats import remove_repeats


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and remaining bytes of each text by counting every window of `length` bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[offset : offset + length]
        for content in encoded_texts
        for offset in range(len(content) - length + 1)
    )
    for content in encoded_texts:
        duplicate_mask = np.zeros(len(content), bool)
        for offset in range(len(content) - length + 1):
            if window_counts[content[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield tuple(map(tuple, spans.tolist())), np.frombuffer(content, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def generate_texts_with_repeats(seed, length, count=40):
    """Generate texts from random words, short repeating patterns and roughly window-sized slices of a shared source."""
    rng = random.Random(seed)
    source = generate_prose("source", 3 * length, "de")

    def generate_segment():
        start = rng.randrange(len(source))
        size = rng.randint(length // 2, 2 * length)
        pattern = generate_prose(rng.random(), 1)[: rng.randint(1, 6)]
        return rng.choice(
            [source[start : start + size]] * 3
            + [(pattern * size)[:size], generate_prose(rng.random(), size // 6)]
        )

    return [
        "".join(generate_segment() for _ in range(rng.randint(1, 4)))
        for _ in range(count)
    ]


def assert_matches_brute_force(spark, documents, length, **options):
    rows = remove_repeats(
        make_documents_df(spark, documents), length, **options
    ).collect()
    assert len(rows) == len(documents) and all(has_extras(row.document) for row in rows)
    expected = list(
        brute_force_remove_repeats([row.document.text for row in rows], length)
    )
    assert [(tuple(map(tuple, row.spans)), row.kept) for row in rows] == expected
    return {row.document.doc_id: [tuple(span) for span in row.spans] for row in rows}


@pytest.mark.parametrize("seed", range(5))
def test_prefix_free_suffix_sort_matches_naive_sort(seed):
    encoded_texts = [
        text.encode() for text in generate_texts_with_repeats(seed, 200, count=12)
    ] + [b"\0" * 30, b"\0", b"\xff" * 9]
    encoded_texts += encoded_texts[:2]
    suffixes = [
        content[offset:] for content in encoded_texts for offset in range(len(content))
    ]
    positions = np.flatnonzero(
        np.random.default_rng(seed).random(len(suffixes)) < 1 / (1 + seed)
    )
    sorted_positions = TextBuffer(encoded_texts).sort_suffixes(positions)
    assert [suffixes[position] for position in sorted_positions] == sorted(
        suffixes[position] for position in positions
    )


def test_edge_cases_match_brute_force(spark):
    passage = generate_prose("passage", 300)
    exact_length = passage[:400]
    too_short = passage[500:899]
    split_passage = passage[1000:1500]
    edge_cases = [
        f"<{exact_length}>",
        f"[{exact_length}]",
        f"<{too_short}>",
        f"[{too_short}]",
        split_passage[:250],
        split_passage[250:],
        split_passage,
    ]
    edge_cases += ["z" * 400, "y" * 401]
    long_doc_excerpt = generate_prose("long", 30_000)[130_900:131_400]
    spans = assert_matches_brute_force(
        spark,
        make_edge_case_documents()
        + make_documents(
            [*edge_cases, long_doc_excerpt, *generate_texts_with_repeats(1, 400)]
        ),
        400,
    )
    assert [spans[doc_id] for doc_id in range(9)] == [[(1, 401)]] * 2 + [[]] * 6 + [
        [(0, 401)]
    ]
    assert spans[9006] == [(130_900, 131_400)]


def test_splitting_skewed_cores_preserves_results(spark):
    notices = generate_prose("notice", 20), generate_prose("short notice", 20)[:30]
    texts_with_notices = [
        f"{generate_prose(i, 6)}{notices[i % 2]}{generate_prose(-i, 6)}"
        for i in range(1, 200)
    ]
    assert_matches_brute_force(
        spark,
        make_documents(texts_with_notices + generate_texts_with_repeats(2, 50)),
        50,
        max_entries_per_core=2,
    )


def test_empty_input(spark, folder_of):
    assert repeated_passages(spark, folder_of([])).isEmpty()


def test_sample_data_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    doc_ids, texts = zip(
        *read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, text, (spans, remaining_bytes) in zip(
            doc_ids, texts, brute_force_remove_repeats(texts, 400)
        )
    )
    assert tuples(repeated_passages(spark, data_dir)) == expected
