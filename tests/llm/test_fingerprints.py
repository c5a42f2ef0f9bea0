import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpus import (
    make_documents_df,
    has_extras,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    words_of,
)
from tests.support import get_physical_plan
from tillroll.llm.fingerprints import OrderMinHash, fingerprint_documents


def chained_hash(*values):
    """Compute Spark's xxhash64 over multiple byte strings as an unsigned integer."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def reference_fingerprint(units, scheme):
    """Compute the fingerprint by brute force, applying every permutation to every (k-mer, occurrence) pair."""
    starts = range(max(len(units) - scheme.k + 1, 1))
    kmers = [
        chained_hash(*(unit.encode() for unit in units[start : start + scheme.k]))
        for start in starts
    ]
    occurrences, hash_ring = Counter(), []
    for position, kmer in enumerate(kmers):
        hash_ring.append(
            chained_hash(
                struct.pack("<Q", kmer >> 32 << 32),
                struct.pack("<i", occurrences[kmer >> 32]),
            )
        )
        hash_ring[-1] = hash_ring[-1] >> 32 << 32 | position
        occurrences[kmer >> 32] += 1
    digest = ""
    for i in range(scheme.tuples):
        ring_offset = i * 2**64 // scheme.tuples - 2**63
        smallest = sorted(
            starts, key=lambda position: (hash_ring[position] - ring_offset) % 2**64
        )[: scheme.tuple_size]
        digest += f"{chained_hash(*(struct.pack('<Q', kmers[position]) for position in sorted(smallest))) >> 32:08x}"
    return digest


def compute_similarities(spark, scheme, pairs):
    fingerprints = [scheme.fingerprint(col(name)).alias(name) for name in ("a", "b")]
    df = spark.createDataFrame(
        [tuple(map(" ".join, pair)) for pair in pairs], "a string, b string"
    ).select(*fingerprints)
    return [row[0] for row in df.select(scheme.likeness(col("a"), col("b"))).collect()]


@pytest.mark.parametrize(
    ("scheme", "units"),
    [
        (OrderMinHash(), words_of),
        (
            OrderMinHash(k=4, tuple_size=3, tuples=5, unit="(?s)."),
            lambda text: text or "",
        ),
    ],
)
def test_fingerprints_match_reference_on_edge_cases(spark, scheme, units):
    input_rows = make_edge_case_documents(8000) + make_documents(
        ["a b " * 40, "a a a", "a b a b c a b"]
    )
    rows = fingerprint_documents(make_documents_df(spark, input_rows), scheme).collect()
    assert len(rows) == len(input_rows)
    for row in rows:
        assert has_extras(row.document)
        assert row.fingerprint == reference_fingerprint(
            units(row.document.text), scheme
        )


def test_similarity_decreases_with_edit_distance(spark):
    original = words_of(generate_prose(1, 900))
    other = words_of(generate_prose(2, 900))
    pairs = [
        (original, original[:prefix_len] + other[prefix_len:])
        for prefix_len in (900, 850, 600, 0)
    ]
    identical, minor_edit, major_edit, unrelated = compute_similarities(
        spark, OrderMinHash(), pairs
    )
    assert 1 == identical > minor_edit > major_edit > unrelated == 0


def test_order_and_repetition_affect_similarity_of_equal_kmer_sets(spark):
    words = [f"w{i}" for i in range(600)]
    pairs = [
        (words, words[::-1]),
        (words, random.Random(1).sample(words, 600)),
        (words, words * 4),
    ]
    reversed_, shuffled, repeated = compute_similarities(
        spark, OrderMinHash(k=1), pairs
    )
    assert reversed_ == 0 and 0.3 < shuffled < 0.7 and repeated < 0.25


def test_handles_empty_input_without_python_udfs_or_shuffle(spark, folder_of):
    result_df = fingerprint_documents(
        spark.read.parquet(f"{folder_of([])}/documents.parquet")
    )
    assert result_df.isEmpty()
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
