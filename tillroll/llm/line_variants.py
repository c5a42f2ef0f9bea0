"""Hashing of lines, line segments and deletion variants on Arrow batches."""

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.batches import (
    hash_words,
    counts_to_offsets,
    counts_to_run_ids,
    pack_binary,
    concat_ranges,
    splitmix64,
    slice_batches,
)

_VARIANTS_PER_BATCH = 1 << 16


def describe_lines(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``doc_key``, line ``number``, word ``digest`` and ``segments`` of each line that contains a word."""
    for batch in slice_batches(batches):
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        line_counts = pc.list_value_length(lines).to_numpy()
        word_hashes, word_counts = hash_words(lines.flatten())
        nonempty_indices = np.flatnonzero(word_counts)
        starts = counts_to_offsets(word_counts)[nonempty_indices]
        word_counts = word_counts[nonempty_indices]
        spans = zip(starts.tolist(), (starts + word_counts).tolist())
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"].take(
                    counts_to_run_ids(line_counts)[nonempty_indices]
                ),
                "number": concat_ranges(np.zeros_like(line_counts), line_counts)[
                    nonempty_indices
                ].astype(np.int32),
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(word_hashes[start:end])
                        for start, end in spans
                    ],
                    pa.binary(),
                ),
                "segments": _segment_hashes(
                    word_hashes, starts, word_counts, max_edits
                ),
            }
        )


def _segment_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, word_counts: np.ndarray, max_edits: int
) -> pa.ListArray:
    """Return each line's distinct segment hashes. Any two lines within ``max_edits`` share at least one.

    The shorter line has ``max_edits + 1`` disjoint segments, so by the pigeonhole principle one is unedited.
    In the other line, it is a prefix (first segment), a suffix (last) or slightly shifted (any other).
    Lines with too few words to split get empty segments, which all such lines share.
    """
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes)])
    hash_columns = []
    for length_diff in range(max_edits + 1):
        segment_length = (word_counts - length_diff) // (max_edits + 1)
        segment_offsets = [
            (0, np.zeros_like(word_counts)),
            (max_edits, word_counts - segment_length),
        ]
        for segment in range(1, max_edits):
            segment_offsets += [
                (segment, segment * segment_length + shift)
                for shift in range(-max_edits, max_edits + 1)
            ]
        for segment, offset in segment_offsets:
            is_valid = (
                (word_counts > length_diff)
                & (offset >= 0)
                & (offset + segment_length <= word_counts)
            )
            segment_sum = prefix_sums.take(
                starts + offset + segment_length, mode="clip"
            ) - prefix_sums.take(starts + offset, mode="clip")
            hash_columns.append(
                np.where(
                    is_valid,
                    splitmix64(segment_sum + np.uint64(segment)) | np.uint64(1),
                    np.uint64(0),
                )
            )
    sorted_hashes = np.sort(np.stack(hash_columns, axis=1), axis=1)
    is_distinct = np.diff(sorted_hashes, axis=1, prepend=np.uint64(0)) != 0
    return pa.ListArray.from_arrays(
        counts_to_offsets(is_distinct.sum(axis=1)).astype(np.int32),
        sorted_hashes[is_distinct].view(np.int64),
    )


def hash_line_words(
    batches: Iterator[pa.RecordBatch], min_near_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each ``line`` with the packed hashes of its ``words``, plus ``short_text`` if under ``min_near_words``."""
    for batch in slice_batches(batches):
        word_hashes, word_counts = hash_words(batch["text"])
        short_text = (
            batch["text"]
            .take(
                pa.array(
                    np.arange(len(word_counts)), mask=word_counts >= min_near_words
                )
            )
            .cast(pa.binary())
        )
        yield pa.record_batch(
            {
                "line": batch["line"],
                "words": pack_binary(word_hashes, word_counts),
                "short_text": short_text,
            }
        )


def deletion_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int, min_near_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield a ``variant`` hash and its ``gaps`` for each way to delete up to ``max_edits`` words from a ``line``.

    Gaps encode the deletion positions within the variant, with a distinct value per deletion even when
    positions coincide. The edit distance between two lines with the same variant is at most the size of
    the union of their gaps: a shared gap is a substitution, and any other is an insertion.
    """
    generate_short_variants = partial(
        _generate_short_line_variants,
        max_edits=max_edits,
        min_near_words=min_near_words,
    )
    for batch in batches:
        for deleted in range(max_edits + 1):
            chunks, row_count = [], 0
            for line, packed_words, text in zip(
                *(batch[name].to_pylist() for name in ("line", "words", "short_text"))
            ):
                words = np.frombuffer(packed_words, np.uint64)
                for variants, gaps in (
                    generate_short_variants(words, text, deleted)
                    if text
                    else _generate_deletion_variants(words, deleted)
                ):
                    chunks.append((np.full(len(variants), line), variants, gaps))
                    if (row_count := row_count + len(variants)) >= _VARIANTS_PER_BATCH:
                        yield _build_variant_batch(chunks, max_edits)
                        chunks, row_count = [], 0
            if chunks:
                yield _build_variant_batch(chunks, max_edits)


def _generate_short_line_variants(
    words: np.ndarray, text: bytes, deleted: int, max_edits: int, min_near_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a short line's word-deletion variants that keep enough characters, and its single-character deletions."""
    decoded_words = [word.decode(errors="surrogateescape") for word in text.split()]
    word_lengths = np.fromiter(map(len, decoded_words), np.int64)
    for variants, gaps in _generate_deletion_variants(words, deleted):
        deleted_chars = word_lengths[gaps + np.arange(deleted)].sum(axis=1)
        within_limit = (
            deleted_chars * min_near_words
            <= (len(words) - deleted) * word_lengths.sum()
        )
        yield variants[within_limit], gaps[within_limit]
    if deleted in (0, max_edits) and len(decoded_words) > 1:
        code_points = np.fromiter(map(ord, " ".join(decoded_words)), np.int64)
        # Make the code points negative so that character hashes do not collide with the position multipliers.
        for variants, gaps in _generate_deletion_variants(
            splitmix64(~code_points), min(deleted, 1)
        ):
            in_word = (code_points[gaps] != ord(" ")).all(axis=1)
            # A character deletion uses the whole edit budget, so no second character can differ.
            yield variants[in_word], gaps[in_word].repeat(max_edits, axis=1)


def _generate_deletion_variants(
    words: np.ndarray, deleted: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield variant hashes and gaps. Each hash is a position-weighted sum of word hashes, computed from prefix sums."""
    word_count = len(words)
    multipliers = splitmix64(np.arange(word_count)) | np.uint64(1)
    prefix_sums = np.zeros((deleted + 1, word_count + 1), np.uint64)
    for shift in range(deleted + 1):
        np.cumsum(
            words[shift:] * multipliers[: word_count - shift],
            out=prefix_sums[shift, shift + 1 :],
        )
    deletion_sets = combinations(range(word_count), deleted)
    while chunk := list(islice(deletion_sets, _VARIANTS_PER_BATCH)):
        positions = np.fromiter(chain.from_iterable(chunk), np.int64).reshape(
            len(chunk), deleted
        )
        variants = np.full(len(chunk), prefix_sums[deleted, word_count])
        for shift, position in enumerate(positions.T):
            variants += (
                prefix_sums[shift, position] - prefix_sums[shift + 1, position + 1]
            )
        yield variants, positions - np.arange(deleted)


def _build_variant_batch(
    chunks: list[tuple[np.ndarray, ...]], max_edits: int
) -> pa.RecordBatch:
    lines, variants, gaps = (np.concatenate(column) for column in zip(*chunks))
    gaps *= max_edits
    for i in range(1, gaps.shape[1]):
        gaps[:, i] = np.maximum(gaps[:, i], gaps[:, i - 1] + 1)
    gap_lists = pa.ListArray.from_arrays(
        np.arange(len(gaps) + 1, dtype=np.int32) * gaps.shape[1], gaps.ravel()
    )
    return pa.record_batch(
        {"line": lines, "variant": variants.view(np.int64), "gaps": gap_lists}
    )


def verified_lines(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidates, yielding each ``line`` whose ``words`` are within ``max_edits`` of ``earlier_words``."""
    for batch in batches:
        pairs = zip(batch["words"].to_pylist(), batch["earlier_words"].to_pylist())
        is_match = [
            is_within_edit_distance(
                *(np.frombuffer(words, np.uint64) for words in pair), max_edits
            )
            for pair in pairs
        ]
        yield batch.select(["line"]).filter(pa.array(is_match, pa.bool_()))


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if not mismatches.size:
        return abs(len(left) - len(right)) <= max_edits
    left = left[mismatches[0] :]
    right = right[mismatches[0] :]
    suffix_pairs = (left[1:], right[1:]), (left[1:], right), (left, right[1:])
    return max_edits > 0 and any(
        is_within_edit_distance(*suffixes, max_edits - 1) for suffixes in suffix_pairs
    )
