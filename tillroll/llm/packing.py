"""Sequence packing with the best-two-fit bin packing algorithm (Friesen and Langston, 1991).

Each sequence is filled greedily, longest piece first. Its smallest piece is then replaced by the two
unpacked pieces that best fill the resulting space, if that reduces the unused capacity.

Pieces of equal length are interchangeable, so the algorithm runs on a length histogram whose size is
bounded by the capacity. This is equivalent to a single pass over the whole corpus and avoids a partly
filled sequence per partition. Each piece is then assigned a position from its rank in length order.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)

from tillroll.llm.batches import counts_to_offsets
from tillroll.llm.lineage import materialise
from tillroll.llm.prefix_sums import PrefixSums
from tillroll.runtime import create_local_dataframe

_SLOT_COLUMNS = dict.fromkeys(
    (
        "slot_length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "first_offset",
        "abreast",
    ),
    "bigint",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row from ``tokenize_into_pieces`` a ``sequence_id`` and ``offset``, both contiguous from 0.

    Only ``doc_id``, ``piece`` and ``length`` are required. Other columns pass through, but an existing
    ``sequence_id`` or ``offset`` is overwritten. Pieces of equal length are assigned in order of id and
    piece number, nulls first, and duplicate rows each get their own position. Raises ``ValueError`` if
    a length is null or not between 1 and ``capacity``. Empty input gives empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = materialise(
        pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
    )
    if not pieces.filter(
        isnull("length") | ~col("length").between(1, capacity)
    ).isEmpty():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count

    # Each pattern nearly exhausts one of its lengths, so the capacity also bounds the number of slots.
    slots = broadcast(
        create_local_dataframe(
            pieces.sparkSession, _SLOT_COLUMNS, list(_generate_slots(histogram))
        )
    )
    ranked_pieces = PrefixSums(pieces, ("length", "doc_id", "piece"), "length").attach(
        pieces, "rank", "before"
    )
    return ranked_pieces.join(
        slots, expr("length = slot_length and rank >= first_rank and rank < end_rank")
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div abreast as sequence_id",
        "first_offset + (rank - first_rank) % abreast * length as offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its pieces' ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    output_cols = {
        "doc_ids": col("pieces.doc_id"),
        "lengths": col("pieces.length"),
        "ids": token_ids,
    }
    return sequences.withColumns(output_cols).drop("pieces")


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of consecutive sequences that use it.

    ``histogram[n]`` counts the pieces of length n, and its last index is the capacity.
    """
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    while remaining.any():
        pattern, free_space, unpacked = Counter(), capacity, remaining.copy()
        while (fitting_lengths := np.flatnonzero(unpacked[: free_space + 1])).size:
            length = int(fitting_lengths[-1])
            pattern[length] = min(int(unpacked[length]), free_space // length)
            unpacked[length] -= pattern[length]
            free_space -= pattern[length] * length

        required, min_length = pattern.copy(), min(pattern)
        if (
            free_space
            and pattern.total() > 1
            and sum(pair := _find_best_fit_pair(unpacked, free_space + min_length))
            > min_length
        ):
            required.update(pair)
            pattern = required - Counter([min_length])

        # The pattern repeats while every piece used to derive it, including any swapped out, is still available.
        repeats = 1 + min(
            (int(remaining[length]) - required[length]) // count
            for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= repeats * count
        yield pattern, repeats


def _find_best_fit_pair(unpacked: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two piece lengths that best fill ``free_space``, or ``()``. Ties go to the most balanced pair."""
    lengths = np.flatnonzero(unpacked[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    pair_sums = np.where(
        (longer > shorter) | (unpacked[shorter] > 1), shorter + longer, 0
    )
    return (
        (int(shorter[pair_sums.argmax()]), int(longer[pair_sums.argmax()]))
        if pair_sums.any()
        else ()
    )


def _generate_slots(histogram: np.ndarray) -> Iterator[dict[str, int]]:
    """Yield slots mapping rank ranges to consecutive sequences, with ``abreast`` equal-length pieces per sequence."""
    next_rank = counts_to_offsets(histogram).tolist()
    sequence_id = 0
    for pattern, repeats in best_two_fit(histogram):
        offset = 0
        for length, pieces_per_sequence in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += repeats * pieces_per_sequence
            yield dict(
                zip(
                    _SLOT_COLUMNS,
                    (
                        length,
                        first_rank,
                        next_rank[length],
                        sequence_id,
                        offset,
                        pieces_per_sequence,
                    ),
                    strict=True,
                )
            )
            offset += length * pieces_per_sequence
        sequence_id += repeats
