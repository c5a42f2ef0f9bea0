"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019), as column expressions.

Each k-mer of a text is tagged with its occurrence number, so that duplicates count. A random permutation
selects the smallest few, and these are hashed in text order. Two texts match on such a tuple
only if they share its k-mers in the same order. Unlike plain MinHash, the fraction of matching
tuples therefore drops when passages are reordered, as well as when they are edited.

The tagged k-mers are hashed onto a ring, and each permutation starts at a different point on it. One
sort then serves all permutations, so a text of n k-mers takes O(n log n) time and no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.columns import (
    WORD_PATTERN,
    bind_once,
    typed_literal,
    count_below,
    indices,
    document_struct,
    words,
)

# A long with the hash in its upper 32 bits and the position in its lower 32 sorts much faster than a struct.
_POSITION_MASK = 2**32 - 1
_HASH_MASK = ~_POSITION_MASK
_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``tuples`` hashes, each over ``tuple_size`` k-mers of ``k`` tokens.

    ``unit`` is the regex for a token: words by default, or ``(?s).`` for characters.
    """

    k: int = 2
    tuple_size: int = 2
    tuples: int = 64
    unit: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.tuples) < 1:
            raise ValueError("k, tuple_size and tuples must be at least 1.")

    def fingerprint(self, text: Column) -> Column:
        """Return eight hex digits per tuple. A null text, or one with fewer than ``k`` tokens, counts as a single k-mer."""

        def build_signature(kmers: Column) -> Column:
            by_kmer = sort_array(transform(kmers, _entry))
            return bind_once(
                bind_once(by_kmer, _build_hash_ring),
                lambda ring: self._tuple_hashes(kmers, ring),
            )

        return lower(
            array_join(
                bind_once(
                    bind_once(words(text, self.unit), self._kmers), build_signature
                ),
                "",
            )
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprint columns as the fraction of matching tuples, from 0 to 1."""

        def tuples_match(start: Column) -> Column:
            length = lit(_DIGITS)
            return left.cast("binary").substr(start, length) == right.cast(
                "binary"
            ).substr(start, length)

        starts = sequence(lit(1), lit(self.tuples * _DIGITS), lit(_DIGITS))
        return size(F.filter(starts, tuples_match)) / self.tuples

    def _kmers(self, tokens: Column) -> Column:
        starts = indices(greatest(size(tokens) - self.k + 1, lit(1)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(tokens, start + offset) for offset in range(self.k))
            ),
        )

    def _tuple_hashes(self, kmers: Column, ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            offsets = indices(least(size(ring), lit(self.tuple_size)))
            positions = transform(
                offsets,
                lambda offset: _extract_position(ring[(start + offset) % size(ring)]),
            )
            ordered_kmers = transform(
                sort_array(positions), lambda position: kmers[position]
            )
            return lpad(
                F.hex(shiftrightunsigned(xxhash64(ordered_kmers), 32)), _DIGITS, "0"
            )

        points = typed_literal(
            [i * 2**64 // self.tuples - 2**63 for i in range(self.tuples)],
            "array<bigint>",
        )
        return transform(
            transform(points, lambda point: count_below(ring, point)), hash_tuple
        )


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each ``document`` with the ``fingerprint`` of its full, untruncated text.

    The fingerprint depends only on the text, so identical texts and duplicate rows match regardless of
    other columns. Null and empty texts share one fingerprint. Empty input yields an empty result.
    """
    return docs.select(
        document_struct(), hasher.fingerprint(col("text")).alias("fingerprint")
    )


def _entry(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(_HASH_MASK).bitwiseOR(position.cast("long"))


def _extract_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK).cast("int")


def _build_hash_ring(by_kmer: Column) -> Column:
    """Rehash entries with their occurrence numbers and sort by the new hash. Input must be sorted by k-mer and position."""

    def rehash_entry(entry: Column, index: Column) -> Column:
        kmer = entry.bitwiseAND(_HASH_MASK)
        occurrence = when(
            get(by_kmer, index - 1) >= kmer, index - count_below(by_kmer, kmer)
        ).otherwise(0)
        return _entry(xxhash64(kmer, occurrence), entry.bitwiseAND(_POSITION_MASK))

    return sort_array(transform(by_kmer, rehash_entry))
