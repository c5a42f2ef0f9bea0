"""Tokenize documents into chunks of token ids with a pretrained tokenizer."""

import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tillroll.llm.batches import pack_binary, slice_batches
from tillroll.llm.columns import text_or_empty

_ID_BYTES = 4
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_TEXT_BATCH_BYTES = 4 << 20
_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f"^[{_LATIN_LETTERS}]+[.,]?$")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``max_length`` tokens.

    Each output row has the ``doc_id``, the ``piece`` index, its token offset (``start``), its
    ``length`` and its ``ids`` as little-endian unsigned 32-bit integers. The tokenizer file is read
    on the driver and broadcast to the executors. ``by_word`` caches token ids per word, which is
    several times faster and is correct for tokenizers that discard whitespace.

    Null or empty text yields one piece containing only ``end_id``. Every row is tokenized, including
    duplicates and rows with a null id. Other columns are ignored, and empty input yields empty output.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1.")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def split_ids(doc_id: int | None, ids: bytes) -> Iterator[dict[str, object]]:
        for index, start in enumerate(range(0, len(ids) // _ID_BYTES, max_length)):
            chunk = ids[start * _ID_BYTES : (start + max_length) * _ID_BYTES]
            yield {
                "doc_id": doc_id,
                "piece": index,
                "start": start,
                "length": len(chunk) // _ID_BYTES,
                "ids": chunk,
            }

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordEncoder(tokenizer).encode if by_word else partial(_encode, tokenizer)
        )
        for batch in slice_batches(batches, _TEXT_BATCH_BYTES):
            rows = zip(batch["doc_id"].to_pylist(), encode(batch["text"]).to_pylist())
            pieces = [
                piece
                for doc_id, ids in rows
                for piece in split_ids(doc_id, ids + _pack_ids([end_id]))
            ]
            yield pa.RecordBatch.from_pylist(pieces, _PIECES_SCHEMA)

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(tokenize, from_arrow_schema(_PIECES_SCHEMA))


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Return the packed token ids for each text in a binary array."""
    decoded = (
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    )
    return pa.array(
        [
            _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in decoded
        ],
        pa.binary(),
    )


def _encode_distinct(
    values: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


class _WordEncoder:
    """Encodes the distinct words in a batch of texts, using a bounded cache of token ids.

    Normalisation and pre-tokenization dominate the cost of a cache miss. Words of Latin letters skip
    both and go straight to the tokenizer's model, provided this fast path gives the same ids on sample words.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        self._encode_fully = partial(_encode, tokenizer)
        self._words = self._ids = pa.array([], pa.binary())
        self._spelling = _build_letter_translation(tokenizer)
        sample_words = pa.array(
            [f"{_LATIN_LETTERS},", f"{_LATIN_LETTERS[::-1]}."], pa.binary()
        )
        if self._encode_new(sample_words) != self._encode_fully(sample_words):
            self._spelling = None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text in a binary array."""
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        ids = _encode_distinct(words.flatten().view(pa.binary()), self._recall)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _recall(self, words: pa.Array) -> pa.Array:
        cached_ids = self._ids.take(pc.index_in(words, self._words))
        new_words = words.filter(cached_ids.is_null())
        new_ids = self._encode_new(new_words)
        is_cacheable = pc.less_equal(
            pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
        )
        # The earliest entries include the common words, so a full cache evicts only its newer half.
        retain_count = (
            _REMEMBERED_WORDS // 2
            if len(self._words) >= _REMEMBERED_WORDS
            else len(self._words)
        )
        self._words = pa.concat_arrays(
            [self._words[:retain_count], new_words.filter(is_cacheable)]
        )
        self._ids = pa.concat_arrays(
            [self._ids[:retain_count], new_ids.filter(is_cacheable)]
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        if self._spelling is None:
            return self._encode_fully(words)
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), _PLAIN_WORD_PATTERN.pattern
        )
        plain_words = words.view(pa.string()).filter(is_plain)
        is_other = pc.invert(is_plain)
        letter_ids = _encode_distinct(
            pc.ascii_rtrim(plain_words, ".,"), self._encode_letters
        )
        punct_ids = _encode_distinct(
            pc.utf8_ltrim(plain_words, _LATIN_LETTERS).view(pa.binary()),
            self._encode_fully,
        )
        ids = pc.replace_with_mask(
            words, is_plain, pc.binary_join_element_wise(letter_ids, punct_ids, b"")
        )
        return pc.replace_with_mask(
            ids, is_other, self._encode_fully(words.filter(is_other))
        )

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        normalised = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spelling)
            .split(" ")[: len(words)]
        )
        ids, counts = [], []
        for tokens in map(self._model.tokenize, normalised):
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return pack_binary(np.array(ids, "<u4"), np.array(counts, np.int64))


def _build_letter_translation(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each Latin letter to its normalised, pre-tokenized form.

    Return None if the tokenizer lacks either step, or if an added token could occur inside a plain word.
    """
    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    if None in (tokenizer.normalizer, tokenizer.pre_tokenizer) or any(
        map(_PLAIN_WORD_PATTERN.fullmatch, added)
    ):
        return None

    def normalise_letter(letter: str) -> str:
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(part for part, _ in parts)

    return {ord(letter): normalise_letter(letter) for letter in _LATIN_LETTERS}
