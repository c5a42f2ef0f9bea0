"""Word shingle sets and an initial prefix filter that prunes texts with no possible near-duplicate.

Under any global ordering, the prefixes of two similar sets share many elements. A long prefix of each
set, in hash order, is packed into blocks and shuffled once to count how many of its shingles occur in
another text's prefix. Most texts have too few matches and are pruned before the join generates pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tillroll.llm.batches import (
    hash_words,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    splitmix64,
    slice_batches,
    unpack_binary,
)
from tillroll.llm.lineage import get_shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 16 << 20
_MIN_BUCKETS = 256
_NO_TEXT = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100.")


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, and the count per text."""
    word_hashes, word_counts = hash_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than ``width`` words becomes a single shingle.
    starts = counts_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    factors = splitmix64(np.arange(width)) | np.uint64(1)
    window_hashes = sum(
        padded[offset : offset + starts[-1]] * factor
        for offset, factor in enumerate(factors)
    )

    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(counts_to_offsets(is_first)[offsets])


def count_prefix_matches(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the prefix shingles each ``text`` shares with other texts, as ``matches`` per ``text_hash``. May overcount."""
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET),
        4 * get_shuffle_partitions(texts_df.sparkSession),
        _MIN_BUCKETS,
    )
    blocks_df = texts_df.select("text_hash", "text").mapInArrow(
        partial(_bucket_prefix_shingles, similarity=similarity, buckets=buckets),
        "bucket long, shingles binary, owners binary",
    )
    counts_df = blocks_df.groupBy("bucket").applyInArrow(
        _count_matches, "text_hash long, matches long"
    )
    return counts_df.groupBy("text_hash").agg(F.sum("matches").alias("matches"))


def with_shingles(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace ``text`` and ``matches`` with the set's ``size`` and ``shingles`` (empty if it fails the prefix filter)."""
    passthrough_schema = texts_df.drop("text", "matches").schema

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], similarity.width)
            is_candidate = (
                300 * batch["matches"].fill_null(0).to_numpy()
                >= similarity.percent * sizes
            )
            offsets = counts_to_offsets(sizes * is_candidate).astype(np.int32)
            shingle_lists = pa.ListArray.from_arrays(
                offsets, shingles[np.repeat(is_candidate, sizes)].view(np.int64)
            )
            yield batch.select(passthrough_schema.names).append_column(
                "size", pa.array(sizes)
            ).append_column("shingles", shingle_lists)

    new_fields = [
        StructField("size", LongType()),
        StructField("shingles", ArrayType(LongType())),
    ]
    return texts_df.mapInArrow(
        add_shingles, StructType(passthrough_schema.fields + new_fields)
    )


def _bucket_prefix_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition prefix shingles into buckets. Hash collisions between texts only cause false positives.

    Similar sets share at least ``percent`` of the larger set. Each prefix omits two thirds of that
    percentage of its own set, so the first third of the shared shingles is in both prefixes.
    """
    for batch in slice_batches(batches):
        shingles, sizes = compute_shingle_sets(batch["text"], similarity.width)
        prefix_lengths = sizes - 2 * similarity.percent * sizes // 300
        shingles = shingles[
            concat_ranges(counts_to_offsets(sizes)[:-1], prefix_lengths)
        ]
        shingles, text_hashes = _salt_repeated_shingles(
            shingles, np.repeat(batch["text_hash"].to_numpy(), prefix_lengths)
        )
        bucket_ids = ((shingles >> np.uint64(32)) % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
        blocks = {
            "shingles": pack_binary(shingles[order].astype(np.uint32), counts),
            "owners": pack_binary(text_hashes[order], counts),
        }
        yield pa.record_batch({"bucket": nonempty_buckets.astype(np.int64)} | blocks)


def _salt_repeated_shingles(
    shingles: np.ndarray, text_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Emit each unsalted shingle only once per batch, so that boilerplate does not skew the buckets.

    Different texts that share a shingle match on a salted hash instead. A single ``_NO_TEXT``
    placeholder represents them under the original hash.
    """
    order, group_starts, is_shared = _group_by_shingle(shingles, text_hashes)
    placeholders = order[group_starts[is_shared[group_starts]]]
    unshared = order[group_starts[~is_shared[group_starts]]]
    salted = shingles.copy()
    salted[order[is_shared]] = splitmix64(shingles[order[is_shared]] + shingles.sum())
    emit_mask = np.zeros(len(shingles), bool)
    emit_mask[order[is_shared]] = emit_mask[unshared] = True
    return np.append(salted[emit_mask], shingles[placeholders]), np.append(
        text_hashes[emit_mask], np.full(len(placeholders), _NO_TEXT)
    )


def _group_by_shingle(
    shingles: np.ndarray, text_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle sort order and, in that order, the group starts and a mask of entries shared across texts."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    text_hashes = text_hashes[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    group_starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    has_multiple_texts = np.zeros(len(group_starts), bool)
    has_multiple_texts[
        group_ids[text_hashes != text_hashes[group_starts][group_ids]]
    ] = True
    return order, group_starts, has_multiple_texts[group_ids]


def _count_matches(blocks: pa.Table) -> pa.Table:
    text_hashes = unpack_binary(blocks["owners"], np.int64)
    order, _, is_shared = _group_by_shingle(
        unpack_binary(blocks["shingles"], np.uint32), text_hashes
    )
    return pa.table(
        list(np.unique(text_hashes[order[is_shared]], return_counts=True)),
        ["text_hash", "matches"],
    )
