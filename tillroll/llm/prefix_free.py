"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

Text is split into phrases at triggers: eight-byte windows whose rolling hash is at or below a
threshold. Adjacent phrases overlap on the trigger, so no phrase suffix is a proper prefix of
another. Text suffixes can therefore be sorted by their phrase suffix, with ties broken by the
phrases that follow. The primary sort key comes from the dictionary of distinct phrases and the
tie-breaker from the parse. For repetitive text, both are much shorter than the text itself.
"""

from collections.abc import Sequence

import numpy as np

from tillroll.llm.batches import counts_to_offsets

TRIGGER_BYTES = 8

_MEAN_PHRASE_BYTES = 96
_HASH_MASK = np.uint64(0xFFFFFFFF00000000)
_TRIGGER_LIMIT = np.uint64(2**64 // _MEAN_PHRASE_BYTES) & _HASH_MASK


class TextBuffer:
    """Byte strings concatenated into one buffer. Positions are byte offsets into ``data``."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"".join([*texts, bytes(TRIGGER_BYTES)])
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = counts_to_offsets(self.lengths)
        # A one-byte stride makes this uint64 view an eight-byte sliding window over the buffer.
        self._octets = np.ndarray(self.offsets[-1], "<u8", self.data, strides=(1,))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def anchors(self, reach: int) -> np.ndarray:
        """Return each position's anchor: the first trigger in the next ``reach`` positions, else the first minimum hash."""
        ranks = np.maximum(self._hashes(), _TRIGGER_LIMIT)
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        scratch, window_size = np.empty_like(ranks), 1
        while window_size < reach:
            step = min(window_size, reach - window_size)
            np.minimum(ranks[:-step], ranks[step:], out=scratch[:-step])
            scratch[-step:] = ranks[-step:]
            ranks, scratch, window_size = scratch, ranks, window_size + step
        return ranks.astype(np.uint32)

    def sort_suffixes(self, positions: np.ndarray) -> np.ndarray:
        """Sort positions lexicographically by the text suffix starting at each. All texts must be non-empty."""
        starts, ends, is_last = self._parse()
        phrases = [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        dictionary = sorted(set(phrases))
        parse = np.fromiter(
            map({phrase: rank for rank, phrase in enumerate(dictionary)}.get, phrases),
            np.int64,
        )
        parse_ranks = compute_suffix_ranks(
            parse, np.diff(np.flatnonzero(is_last), prepend=-1)
        )
        next_ranks = np.where(is_last, 0, np.roll(parse_ranks, -1))

        phrase_indices = np.searchsorted(starts, positions, side="right") - 1
        is_needed = np.bincount(parse[phrase_indices], minlength=len(dictionary)) > 0
        entries = TextBuffer(
            [dictionary[rank] for rank in np.flatnonzero(is_needed).tolist()]
        )
        entry_ranks = compute_suffix_ranks(
            np.frombuffer(entries.data, np.uint8, entries.offsets[-1]), entries.lengths
        )
        entry_starts = entries.offsets[counts_to_offsets(is_needed)[parse]]
        phrase_suffix_ranks = entry_ranks[
            entry_starts[phrase_indices] + positions - starts[phrase_indices]
        ]
        return positions[
            np.argsort(
                phrase_suffix_ranks * (next_ranks.max() + 1)
                + next_ranks[phrase_indices]
            )
        ]

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of the position pairs whose next ``length`` bytes are equal."""
        matches = np.arange(len(left))
        # Compare back to front, since adjacent suffixes in sort order are most likely to differ at the end.
        for offset in [*range(length - TRIGGER_BYTES, 0, -TRIGGER_BYTES), 0]:
            matches = matches[
                self._octets[left[matches] + offset]
                == self._octets[right[matches] + offset]
            ]
        return matches

    def _hashes(self) -> np.ndarray:
        hashes = self._octets * np.uint64(0x9E3779B97F4A7C15)
        hashes &= _HASH_MASK
        return hashes

    def _parse(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return phrase start offsets, end offsets and a mask marking the last phrase of each text."""
        triggers = np.flatnonzero(self._hashes() <= _TRIGGER_LIMIT)
        triggers = triggers[
            triggers + TRIGGER_BYTES <= self.offsets[self.owners(triggers) + 1]
        ]
        starts = np.union1d(self.offsets[:-1], triggers)
        next_starts = np.append(starts[1:], self.offsets[-1])
        is_last = next_starts == self.offsets[self.owners(starts) + 1]
        return (
            starts,
            np.where(is_last, next_starts, next_starts + TRIGGER_BYTES),
            is_last,
        )


def compute_suffix_ranks(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings by prefix doubling.

    Ranks start at 1. Suffixes stop at string boundaries, and equal suffixes share a rank.
    """
    suffix_lengths = np.repeat(counts_to_offsets(lengths)[1:], lengths) - np.arange(
        len(symbols)
    )
    ranks = symbols.astype(np.int64) + 1
    num_ranks = 0
    prefix_length = 1
    while True:
        pairs = ranks * (ranks.max() + 1) + np.where(
            suffix_lengths > prefix_length, np.roll(ranks, -prefix_length), 0
        )
        distinct_pairs, ranks = np.unique(pairs, return_inverse=True)
        ranks = ranks + 1
        prefix_length = 2 * prefix_length
        if len(distinct_pairs) == num_ranks or prefix_length >= lengths.max():
            return ranks
        num_ranks = len(distinct_pairs)
