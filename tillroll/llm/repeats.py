"""Exact substring deduplication across a corpus (Lee et al., 2022), using prefix-free parsing.

A byte window is a duplicate if its suffix shares a prefix of that length with an adjacent suffix in
the corpus's suffix order. The order is built in shards, and only for unresolved candidates:

1. Rolling-hash triggers split each text into phrases. A *piece* is a phrase plus the trailing bytes
   needed to complete its windows. Its *core* starts at the trigger and is contained in all of those
   windows, so equal windows always belong to pieces with equal cores.
2. Identical pieces are grouped into one dictionary entry. If an entry occurs more than once, all of
   its windows are duplicates. If its core is unique, none are.
3. The remaining entries are hash-partitioned into shards by core. Each shard derives its suffix order
   from the suffix arrays of its phrases and parse (``prefix_free.py``) and compares adjacent suffixes.

A skewed core with too many entries for one task, such as the boundary of a licence text, is processed
recursively with shorter phrases and longer cores. In the base case, a core is a whole window.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tillroll.llm.batches import concat_ranges
from tillroll.llm.columns import bind_once, document_key, text_or_empty, document_struct
from tillroll.llm.lineage import (
    CheckpointFn,
    scratch_tables,
    get_shuffle_partitions,
    materialise,
)
from tillroll.llm.lookup import filter_duplicate_keys, join_edits, join_requests
from tillroll.llm.prefix_free import TRIGGER_BYTES, TextBuffer

_PARSE_BYTES = 1 << 17
_SHARD_BYTES = 1 << 20
_NARROWING = 16

# ``base`` is a text's byte offset in its document, and ``start`` is that of a run of ``count`` windows.
_RUNS_SCHEMA = "doc_key struct<id:long,hash:long>, start long, count long"
_PIECES_SCHEMA = f"{_RUNS_SCHEMA}, base long, core long, digest long"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, max_entries_per_core: int = 8192
) -> DataFrame:
    """Return each ``document`` with the duplicate ``spans`` in its UTF-8 text and the remaining bytes (``kept``).

    A byte is removed if it is part of a ``min_bytes`` substring that also occurs elsewhere, in the
    same document or another. All occurrences are removed; they may overlap but never cross documents.
    Spans are maximal, sorted ``[start, end)`` byte ranges and may split a multi-byte character.
    ``max_entries_per_core`` bounds memory use per task and does not affect the result.

    Null or empty texts yield no spans and no bytes. Long texts are not truncated. A duplicate row
    counts as another occurrence. Ids do not affect matching, so they may be null or duplicated.
    Empty input returns no rows.
    """
    if min_bytes < TRIGGER_BYTES or max_entries_per_core < 1:
        raise ValueError(
            f"min_bytes must be at least {TRIGGER_BYTES}, and max_entries_per_core at least 1."
        )
    texts_df = docs.select(
        document_key(), expr("0L as base"), text_or_empty().cast("binary").alias("text")
    )
    reach = min(2 * min_bytes // 3, min_bytes - TRIGGER_BYTES + 1)
    with scratch_tables(docs.sparkSession) as checkpoint:
        duplicates_df = _find_repeated_windows(
            texts_df, min_bytes, reach, max_entries_per_core, checkpoint
        )
        run_span = _make_span(col("start"), col("start") + col("count") + min_bytes - 1)
        spans_df = duplicates_df.groupBy("doc_key").agg(
            collect_set(run_span).alias("spans")
        )
        merged_spans_df = materialise(
            spans_df.select("doc_key", _merge_spans(col("spans")).alias("spans"))
        )

    def remove_spans(content: Column) -> Column:
        starts = concat(array(lit(0)), col("spans.end").cast("array<int>"))
        ends = concat(col("spans.start").cast("array<int>"), array(F.length(content)))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )
        return concat_ws("", parts).cast("binary")

    remaining_bytes = bind_once(
        coalesce("document.text", lit("")).cast("binary"), remove_spans
    )
    spans = coalesce("spans", array().cast(merged_spans_df.schema["spans"].dataType))
    joined_df = join_edits(
        docs.select(document_key(), document_struct()), merged_spans_df
    )
    return joined_df.select("document", spans.alias("spans")).withColumn(
        "kept", remaining_bytes
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Sorting starts and ends separately removes nesting but preserves coverage."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return coalesce(
                get(sorted_spans, index - 1)["end"] < get(sorted_spans, index)["start"],
                lit(True),
            )

        starts = F.filter(sorted_spans["start"], lambda _, index: has_gap_before(index))
        return zip_with(
            starts,
            F.filter(sorted_spans["end"], lambda _, index: has_gap_before(index + 1)),
            _make_span,
        )

    return bind_once(
        zip_with(sort_array(spans["start"]), sort_array(spans["end"]), _make_span),
        merge,
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _find_repeated_windows(
    texts_df: DataFrame,
    length: int,
    reach: int,
    max_entries: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Find runs of duplicate ``length``-byte windows, using phrases of at most ``reach`` bytes."""
    pieces_df = checkpoint(
        texts_df.mapInArrow(
            partial(_split_by_anchor, length=length, reach=reach), _PIECES_SCHEMA
        )
    )
    pieces_df = checkpoint(filter_duplicate_keys(pieces_df, "core", checkpoint))
    if reach == 1:
        return pieces_df.select("doc_key", "start", "count")

    first_location = F.min(struct("doc_key", "base", "start", "count"))
    entries_df = checkpoint(
        pieces_df.groupBy("core", "digest").agg(
            first_location.alias("place"), count("*").alias("copies")
        )
    )
    runs_df = pieces_df.join(
        entries_df.filter("copies > 1"), ["core", "digest"], "semi"
    ).select("doc_key", "start", "count")

    core_stats_df = entries_df.groupBy("core").agg(
        count("*").alias("entries"), F.min("copies").alias("fewest")
    )
    candidates_df = entries_df.join(
        checkpoint(core_stats_df.filter("entries > 1 and fewest = 1")), "core"
    )
    candidates_df = checkpoint(
        _extract_entry_bytes(
            checkpoint(candidates_df.select("core", "entries", "place.*")),
            texts_df,
            length,
        )
    )
    is_skewed = col("entries") > max_entries
    num_candidates, has_skew = candidates_df.agg(count("*"), bool_or(is_skewed)).first()
    num_shards = max(
        math.ceil(num_candidates * (length + reach) / _SHARD_BYTES),
        2 * get_shuffle_partitions(texts_df.sparkSession),
    )

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        return _find_adjacent_duplicates(shard, length)

    sharded_df = candidates_df.filter(~is_skewed).withColumn(
        "shard", pmod("core", lit(num_shards))
    )
    runs_df = runs_df.union(
        sharded_df.groupBy("shard").applyInArrow(find_shard_duplicates, _RUNS_SCHEMA)
    )
    if has_skew:
        skewed_df = (
            candidates_df.filter(is_skewed).select(*texts_df.columns).hint("rebalance")
        )
        runs_df = runs_df.union(
            _find_repeated_windows(
                skewed_df, length, max(reach // _NARROWING, 1), max_entries, checkpoint
            )
        )
    return runs_df


def _extract_entry_bytes(
    entries_df: DataFrame, texts_df: DataFrame, length: int
) -> DataFrame:
    """Extract each entry's bytes from its first occurrence and return them as a separate text."""

    def extract_entries(content: Column) -> Column:
        def add_text(entry: Column) -> Column:
            position = entry["start"] - col("base") + 1
            size = entry["count"] + length - 1
            return entry.withField(
                "text", content.substr(position.cast("int"), size.cast("int"))
            )

        return transform("wanted", add_text)

    pieces_df = join_requests(texts_df, entries_df, "base").select(
        "doc_key", inline(bind_once(col("text"), extract_entries))
    )
    return pieces_df.select(
        "doc_key", col("start").alias("base"), "text", "core", "entries"
    )


def _chunk_texts(
    texts: pa.Array, length: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield small groups of (row, offset, bytes) chunks, with every window contained in exactly one chunk."""
    group, group_bytes = [], 0
    for row, scalar in enumerate(texts):
        text = scalar.as_py()
        for offset in range(0, len(text) - length + 1, _PARSE_BYTES):
            chunk = text[offset : offset + _PARSE_BYTES + length - 1]
            group.append((row, offset, chunk))
            if (group_bytes := group_bytes + len(chunk)) >= _PARSE_BYTES:
                yield group
                group, group_bytes = [], 0
    if group:
        yield group


def _split_by_anchor(
    batches: Iterator[pa.RecordBatch], length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Emit one piece per run of windows with the same anchor. A window's anchor depends only on its own bytes."""
    for batch in batches:
        base_offsets = batch["base"].to_numpy()
        for group in _chunk_texts(batch["text"], length):
            rows, offsets, chunks = zip(*group)
            texts = TextBuffer(chunks)
            anchors = texts.anchors(reach)
            window_ends = texts.offsets[1:] - length + 1
            anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            bounds = np.unique(
                np.concatenate([anchor_changes, texts.offsets[:-1], window_ends])
            )
            chunk_ids = texts.owners(bounds[:-1])
            in_bounds = bounds[:-1] < window_ends[chunk_ids]
            starts = bounds[:-1][in_bounds]
            counts = np.diff(bounds)[in_bounds]
            chunk_ids = chunk_ids[in_bounds]
            cores = _hash_spans(texts.data, anchors[starts], length - reach + 1)
            first_indices = _merge_periodic_pieces(starts, cores, chunk_ids, reach)
            starts = starts[first_indices]
            cores = cores[first_indices]
            chunk_ids = chunk_ids[first_indices]
            counts = np.add.reduceat(counts, first_indices)
            row_indices = np.array(rows)[chunk_ids]
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"].take(row_indices),
                    "start": base_offsets[row_indices]
                    + np.array(offsets)[chunk_ids]
                    + starts
                    - texts.offsets[chunk_ids],
                    "count": counts,
                    "base": base_offsets[row_indices],
                    "core": cores,
                    "digest": _hash_spans(texts.data, starts, counts + length - 1),
                }
            )


def _merge_periodic_pieces(
    starts: np.ndarray, cores: np.ndarray, chunk_ids: np.ndarray, reach: int
) -> np.ndarray:
    """Group adjacent pieces with the same core, up to ``reach`` bytes, and return each group's first index.

    Periodic text such as "abababab" produces one such piece per period. The first piece of a run is
    not merged: the run's windows may duplicate each other, so the core must still occur twice.
    """
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (cores[1:] != cores[:-1]) | (chunk_ids[1:] != chunk_ids[:-1])
    group_ids = (starts - np.maximum.accumulate(starts * is_run_start) - 1) // reach
    return np.flatnonzero(is_run_start | (np.diff(group_ids, prepend=0) != 0))


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    spans = zip(starts.tolist(), (starts + sizes).tolist())
    return np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans], np.uint64
    ).view(np.int64)


def _find_adjacent_duplicates(shard: pa.Table, length: int) -> pa.Table:
    """Find the runs of windows in a shard that match the previous or next window in suffix order."""
    texts = TextBuffer(shard["text"].to_pylist())
    suffix_array = texts.sort_suffixes(
        concat_ranges(texts.offsets[:-1], texts.lengths - length + 1)
    )
    matches = texts.agree(suffix_array[:-1], suffix_array[1:], length)
    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[suffix_array[matches]] = is_duplicate[suffix_array[matches + 1]] = True
    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    row_indices = texts.owners(starts)
    doc_offsets = (
        shard["base"].to_numpy()[row_indices] + starts - texts.offsets[row_indices]
    )
    return pa.table(
        {
            "doc_key": shard["doc_key"].take(row_indices),
            "start": doc_offsets,
            "count": ends - starts,
        }
    )
