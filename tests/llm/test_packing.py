import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import tuples
from tillroll.llm import tokens
from tillroll.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from tillroll.llm.queries import packed_sequences, read_documents
from tillroll.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path


def reference_bin_packing(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        available_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= available_capacity
        ]
        if pairs and len(current_bin) > 1:
            unpacked.append(current_bin.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                unpacked.remove(length)
            unpacked.sort(reverse=True)
        yield Counter(current_bin)


def pack_bins(lengths, capacity):
    patterns = best_two_fit(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [pattern for pattern, repeats in patterns for _ in range(repeats)]


def reference_token_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = np.array(ids[start : start + max_length], "<u4")
            yield row["doc_id"], piece_index, start, len(
                piece_tokens
            ), piece_tokens.tobytes()


def validate_sequence_lengths(rows, capacity):
    """Assert that pieces are contiguous and within capacity, then return the piece length counts per sequence."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        sequences[row.sequence_id].append(row)
    assert list(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return [Counter(piece.length for piece in pieces) for pieces in sequences.values()]


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert pack_bins([4, 4, 3, 3, 3, 3], 10) == [Counter([4, 3, 3])] * 2


@given(st.lists(st.tuples(st.integers(1, 24), st.integers(1, 7)), max_size=8))
def test_histogram_packing_matches_reference(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    assert pack_bins(lengths, 24) == list(reference_bin_packing(lengths, 24))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_reference_tokenizer_on_edge_cases(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 5)
    edge_case_texts = [
        "a " * 63,
        "a " * 64,
        "It's <|endoftext|>x <|ENDOFTEXT|> ΟΔΟΣ ́e   12,5!, don't.",
        "　",
    ]
    input_rows = make_edge_case_documents() + make_documents(edge_case_texts)
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, input_rows),
        resolve_tokenizer_path(name),
        64,
        end_id=0,
        by_word=by_word,
    )
    assert tuples(pieces_df) == Counter(reference_token_pieces(input_rows, name, 64))


@pytest.fixture(scope="module")
def word_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    return tokenizer, tokens._WordEncoder(tokenizer)


def assert_same_token_ids(tokenizer, encoder, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.binary())).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
        for text in texts
    ]


@given(
    st.lists(
        st.text(
            st.characters(max_codepoint=255)
            | st.sampled_from(" .,'s")
            | st.characters(codec="utf-8")
        )
    )
)
def test_cached_word_encoding_matches_full_text_encoding(word_tokenizer, texts):
    assert_same_token_ids(*word_tokenizer, [text.encode() for text in texts])


def test_invalid_utf8_is_encoded_as_replacement_characters(word_tokenizer):
    # These bytes are corrupted on purpose.
    assert_same_token_ids(
        *word_tokenizer, [b"caf\xc3 \xa9 caf\xc3\xa9. caf\xe9,", b"\xff", b" ", b""]
    )


def test_full_word_cache_stays_bounded_and_preserves_token_ids(
    word_tokenizer, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    for seed in range(20):
        assert_same_token_ids(
            *word_tokenizer, [generate_prose(seed, 60, "de").encode()]
        )
        assert len(word_tokenizer[1]._words) < 160


def test_sequences_contain_every_piece_at_its_offset_on_edge_cases(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, make_edge_case_documents(900)),
        resolve_tokenizer_path("word_bpe_49k.json"),
        300,
        0,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            dict.fromkeys(("rank", "row", "abreast", "offset"), lit("x"))
        ),
        300,
    )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == tuples(pieces_df) and {
        row.rank for row in rows
    } == {"x"}
    assert validate_sequence_lengths(rows, 300) == list(
        reference_bin_packing([row.length for row in rows], 300)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    pieces_df = (
        spark.range(1)
        .selectExpr("id as doc_id", "0 as piece")
        .withColumn("length", lit(length).cast("long"))
    )
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(pieces_df, 10)


def test_handles_empty_input(spark, folder_of):
    assert packed_sequences(spark, folder_of([])).isEmpty()


def test_packing_is_near_optimal_on_sample_data(spark, sample_dir):
    rows = packed_sequences(spark, sample_dir).collect()
    expected = reference_token_pieces(
        read_documents(spark, sample_dir).collect(), "word_bpe_49k.json", 2048
    )
    assert Counter(row[:5] for row in rows) == Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert (
        len(validate_sequence_lengths(rows, 2048))
        <= math.ceil(sum(row.length for row in rows) / 2048) + 2
    )
