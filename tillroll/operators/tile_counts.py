"""Executor-side code for ``cooccurrence``: compute one tile of the item-by-item matrix from Arrow batches.

All rows in a task belong to one tile. Each row is a group, with its items in the tile's two blocks as
``left`` and ``right``. Item index ``n`` maps to block ``n % blocks``, at position ``n // blocks``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Maximum number of elements in a temporary array.
_CHUNK_SIZE = 4_000_000
# Approximate number of dense multiply-adds that take as long as one scatter-add.
_DENSE_SPEEDUP = 200


@dataclass
class _Side:
    """One side of a batch of groups in CSR layout: item positions in the block and each group's start offset."""

    positions: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, items: pa.ListArray, blocks: int) -> "_Side":
        offsets = items.offsets.to_numpy().astype(np.int64)
        return cls(
            items.flatten().to_numpy().astype(np.int64) // blocks, offsets - offsets[0]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    def indicator(self, first: int, count: int, width: int) -> np.ndarray:
        """Build a binary group-by-item matrix for up to ``count`` groups, starting at index ``first``."""
        offsets = self.starts[first : first + count + 1]
        matrix = np.zeros((len(offsets) - 1, width), np.float32)
        matrix[
            np.repeat(np.arange(len(matrix)), np.diff(offsets)),
            self.positions[offsets[0] : offsets[-1]],
        ] = 1
        return matrix


def _add_groups(counts: np.ndarray, left: _Side, right: _Side) -> None:
    """Update ``counts`` in place, using matrix multiplication for dense batches and scatter-add for sparse ones."""
    width, num_groups = len(counts), len(left.sizes)
    if int(left.sizes @ right.sizes) * _DENSE_SPEEDUP > num_groups * width * width:
        step = max(1, _CHUNK_SIZE // width)
        for start in range(0, num_groups, step):
            counts += (
                left.indicator(start, step, width).T
                @ right.indicator(start, step, width)
            ).astype(np.int64)
        return

    right_sizes = np.repeat(right.sizes, left.sizes)
    right_offsets = np.repeat(right.starts[:-1], left.sizes)
    step = max(1, _CHUNK_SIZE // int(right.sizes.max(initial=1)))
    for start in range(0, len(left.positions), step):
        chunk = slice(start, start + step)
        lengths = right_sizes[chunk]
        right_idx = np.arange(lengths.sum()) + np.repeat(
            right_offsets[chunk] - lengths.cumsum() + lengths, lengths
        )
        np.add.at(
            counts.reshape(-1),
            np.repeat(left.positions[chunk] * width, lengths)
            + right.positions[right_idx],
            1,
        )


def _count_tile(
    batches: Iterator[pa.RecordBatch], blocks: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (counts, row items, column items, column group counts) for the tile and, if off-diagonal, its transpose."""
    counts = np.zeros((width, width), np.int64)
    group_counts = np.zeros((2, width), np.int64)
    tile = None
    for batch in filter(len, batches):
        tile = batch["left_block"][0].as_py(), batch["right_block"][0].as_py()
        sides = _Side.of(batch["left"], blocks), _Side.of(batch["right"], blocks)
        _add_groups(counts, *sides)
        group_counts += [np.bincount(side.positions, minlength=width) for side in sides]
    if tile is None:
        return
    left_items, right_items = (
        np.arange(width, dtype=np.int32) * blocks + block for block in tile
    )
    if tile[0] == tile[1]:
        np.fill_diagonal(counts, 0)
    else:
        yield counts.T, right_items, left_items, group_counts[0]
    yield counts, left_items, right_items, group_counts[1]


def _build_cell_batch(
    items: np.ndarray, other_items: np.ndarray, shared: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"item": items, "other": other_items, "shared": shared})


def frequent_cells(
    batches: Iterator[pa.RecordBatch], blocks: int, width: int, least: int
) -> Iterator[pa.RecordBatch]:
    """Yield the cells with a count of ``least`` or more."""
    for counts, items, other_items, _ in _count_tile(batches, blocks, width):
        rows, columns = np.nonzero(counts >= least)
        yield _build_cell_batch(
            items[rows], other_items[columns], counts[rows, columns]
        )


def closest_cells(
    batches: Iterator[pa.RecordBatch], blocks: int, width: int, least: int, top: int
) -> Iterator[pa.RecordBatch]:
    """Yield each row's ``top`` cells by cosine similarity with count >= ``least``, breaking ties by lowest item."""
    for counts, items, other_items, other_group_counts in _count_tile(
        batches, blocks, width
    ):
        # This score ranks a row the same as cosine similarity, and its single division keeps ties exact.
        scores = np.where(
            counts >= least, counts * counts / np.maximum(other_group_counts, 1), 0.0
        )
        for _ in range(top):
            best_columns = scores.argmax(axis=1)
            rows = np.flatnonzero(scores[np.arange(width), best_columns])
            columns = best_columns[rows]
            scores[rows, columns] = 0.0
            yield _build_cell_batch(
                items[rows], other_items[columns], counts[rows, columns]
            )
