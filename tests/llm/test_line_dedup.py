import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    document,
    make_documents_df,
    has_extras,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    words_of,
)
from tillroll.llm.batches import SLICE_BYTES
from tillroll.llm.line_dedup import dedupe_lines
from tillroll.llm.line_variants import hash_line_words, is_within_edit_distance
from tillroll.llm.queries import deduplicated_lines


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def edited_words(first, second, max_edits):
    """Yield the edited words on each side for every alignment of two word lists within ``max_edits`` edits."""
    if first == second:
        yield [], []
    if first and first[:1] == second[:1]:
        yield from edited_words(first[1:], second[1:], max_edits)
    for a, b in [(1, 1), (1, 0), (0, 1)] if max_edits else []:
        for left, right in edited_words(first[a:], second[b:], max_edits - 1):
            yield first[:a] + left, second[:b] + right


def are_near_duplicates(first, second, max_edits, min_near_words):
    def is_minor_edit(words, edited):
        max_edited_chars = (
            (len(words) - len(edited)) * len("".join(words)) // min_near_words
        )
        return len(words) >= min_near_words or len("".join(edited)) <= max_edited_chars

    if levenshtein(first, second) > max_edits:
        return False
    if len(first) == len(second) > 1 and sum(map(levenshtein, first, second)) == 1:
        return True
    return any(
        is_minor_edit(first, a) and is_minor_edit(second, b)
        for a, b in edited_words(first, second, max_edits)
    )


def brute_force_line_dedup(texts, max_edits, min_near_words):
    seen_lines = []
    for text in texts:
        retained_lines = []
        exact_lines = []
        near_lines = []
        for line_no, line in enumerate(text.split("\n")):
            words = words_of(line)
            if words and words in seen_lines:
                exact_lines.append(line_no)
            elif words and any(
                are_near_duplicates(words, other, max_edits, min_near_words)
                for other in seen_lines
            ):
                near_lines.append(line_no)
            else:
                retained_lines.append(line)
            seen_lines.append(words)
        yield "\n".join(retained_lines), exact_lines, near_lines


def generate_mutated_texts(seed):
    """Generate texts with many near-duplicate lines by randomly mutating lines drawn from a three-word vocabulary."""
    rng = random.Random(seed)
    lines = [rng.choices("abc", k=rng.randint(0, 16)) for _ in range(60)]
    for _ in range(300):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(line))
            line[position : position + rng.randint(0, 1)] = rng.choices(
                "abcdefgh", k=rng.randint(0, 1)
            )
        lines.append(line)
    rng.shuffle(lines)
    return [
        "\n".join(rng.choice([" ", "\t "]).join(line) for line in lines[start::30])
        for start in range(30)
    ]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_matches_brute_force(spark, max_edits):
    texts = generate_mutated_texts(max_edits)
    rows = (
        dedupe_lines(make_documents_df(spark, make_documents(texts)), max_edits)
        .sort("document.doc_id")
        .collect()
    )
    assert [row[1:] for row in rows] == list(
        brute_force_line_dedup(texts, max_edits, 6)
    )
    assert sum(len(row.near_lines) for row in rows) > 30


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force_on_short_lines_with_varying_word_lengths(spark, max_edits):
    rng = random.Random(max_edits)
    vocabulary = ["a", "é", "ab", "aéb", "𝄞b", "abcde", "abcdefghi", "abcdéfghi"]
    texts = [
        "\n".join(
            " ".join(rng.choices(vocabulary, k=rng.randint(0, 7))) for _ in range(12)
        )
        for _ in range(25)
    ]
    rows = (
        dedupe_lines(make_documents_df(spark, make_documents(texts)), max_edits)
        .sort("document.doc_id")
        .collect()
    )
    assert [row[1:] for row in rows] == list(
        brute_force_line_dedup(texts, max_edits, 6)
    )


def test_detects_short_near_duplicates_but_ignores_coincidental_overlap(
    spark, folder_of
):
    near_lines_by_text = {
        "\n".join(f"Page {page} of 240" for page in range(1, 241)): list(range(1, 240)),
        "we do it all so wholeheartedly\nwe do it all so": [1],
        "see documentation/part1\nsee documentation/part2": [1],
        "Posted by administration\nPosted by Ann\nPosted by Eve": [2],
        "Yes\nNo\nGo\nThe end\nThe beginning\nMy beginning": [],
    }
    rows = (
        deduplicated_lines(spark, folder_of(make_documents(near_lines_by_text)))
        .sort("doc_id")
        .collect()
    )
    assert [row.near_lines for row in rows] == list(near_lines_by_text.values())


def test_preserves_short_text_in_every_slice_of_large_batch():
    texts = ["word " * (SLICE_BYTES // 4), "Read more", "word " * 6] * 2
    batches = hash_line_words(
        [pa.record_batch({"line": range(len(texts)), "text": texts})], min_near_words=6
    )
    assert (
        pa.Table.from_batches(batches)["short_text"].to_pylist()
        == [None, b"Read more", None] * 2
    )


@given(
    st.lists(st.integers(0, 2), max_size=7),
    st.lists(st.integers(0, 2), max_size=7),
    st.integers(0, 3),
)
def test_edit_distance_check_matches_levenshtein(first, second, max_edits):
    assert is_within_edit_distance(np.array(first), np.array(second), max_edits) == (
        levenshtein(first, second) <= max_edits
    )


def test_handles_edge_cases_and_many_templated_lines(spark):
    shared_line = generate_prose("shared", 9)
    long_line = generate_prose("long", 30_000)
    extra_rows = [
        *make_documents(
            f"This page was visited {i} times so far\nok" for i in range(2000)
        ),
        document(9100, f"{long_line} more\nstays"),
        document(None, f"{shared_line}\nafter every id"),
        document(9101, f"{shared_line}\n\n{shared_line}"),
    ]
    input_rows = make_edge_case_documents() + extra_rows
    rows = dedupe_lines(make_documents_df(spark, input_rows)).collect()
    assert len(rows) == len(input_rows) and all(
        has_extras(row.document) for row in rows
    )
    changed = {
        row.document.doc_id: row[1:] for row in rows if row.text != row.document.text
    }
    assert changed == dict.fromkeys(range(1, 2000), ("", [1], [0])) | {
        9100: ("stays", [], [0]),
        9101: (f"{shared_line}\n", [2], []),
        None: ("after every id", [0], []),
    }


def test_deduplicates_short_lines_and_preserves_blank_lines(spark, folder_of):
    texts = ["Menu\n\nRead more\nMenu", " Menu\r\n\nRead\tmore\n \nContact"]
    rows = (
        deduplicated_lines(spark, folder_of(make_documents(texts)))
        .sort("doc_id")
        .collect()
    )
    assert [row[1:] for row in rows] == [
        ("Menu\n\nRead more", [3], []),
        ("\n \nContact", [0, 2], []),
    ]


def test_handles_empty_input(spark, folder_of):
    result_df = deduplicated_lines(spark, folder_of([]))
    assert (
        result_df.columns == ["doc_id", "text", "exact_lines", "near_lines"]
        and result_df.isEmpty()
    )
