"""Language identification with a convolutional network over windows of bytes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from tillroll.llm.batches import (
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    slice_batches,
    unpack_binary,
)
from tillroll.llm.byte_network import PADDING_ID, ByteNetwork
from tillroll.llm.lineage import scratch_tables

UNDETERMINED = "und"

_WINDOWS_PER_PASS = 8192


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture, training hyperparameters and sampling limits.

    Training samples about ``examples_per_language`` distinct texts per language, capped at ``max_examples``
    in total. Each text contributes one excerpt of at most ``example_chars`` characters, from any offset.
    """

    examples_per_language: int = 1000
    max_examples: int = 20_000
    example_chars: int = 1500
    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    dimensions: int = 8
    steps: int = 400
    batch_size: int = 48
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork
    window_bytes: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities as a byte-weighted mean over its windows, or zeros if null."""
        byte_texts = _ByteTexts(texts, self.window_bytes)
        # Windows overlap so that the filters cover every position once.
        stride = self.window_bytes - self.network.span + 1
        window_counts = -(-byte_texts.lengths // stride)
        text_indices = counts_to_run_ids(window_counts)
        starts = concat_ranges(np.zeros_like(window_counts), window_counts) * stride
        weights = (
            np.minimum(byte_texts.lengths[text_indices] - starts, stride)
            / byte_texts.lengths[text_indices]
        )
        mean_probs = np.zeros((len(texts), len(self.languages)))
        for chunk_start in range(0, len(text_indices), _WINDOWS_PER_PASS):
            chunk = slice(chunk_start, chunk_start + _WINDOWS_PER_PASS)
            window_probs = self.network.probabilities(
                byte_texts.windows(text_indices[chunk], starts[chunk])
            )
            np.add.at(
                mean_probs, text_indices[chunk], window_probs * weights[chunk, None]
            )
        return mean_probs


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a network on a bounded, deterministic sample of ``text`` and ``lang``; no other column is read.

    Rows with a null language or no letters are skipped, and duplicate texts count once.
    If there are no examples, the model has no languages.
    """
    examples = _sample_examples(labelled_docs, config).sort_by(
        [("lang", "ascending"), ("text", "ascending")]
    )
    languages, lang_offsets, lang_counts = np.unique(
        examples["lang"].to_numpy(), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork(
        len(languages), config.widths, config.filters_per_width, config.dimensions, rng
    )

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        byte_texts = _ByteTexts(examples["text"].combine_chunks(), config.window_bytes)
        window_bytes = config.window_bytes
        while True:
            labels = rng.integers(len(languages), size=config.batch_size)
            text_indices = lang_offsets[labels] + rng.integers(lang_counts[labels])
            windows = byte_texts.windows(
                text_indices,
                rng.integers(
                    np.maximum(byte_texts.lengths[text_indices] - window_bytes // 2, 1)
                ),
            )
            # Randomly truncate some windows to simulate short texts.
            windows[
                np.arange(window_bytes)
                >= rng.integers(window_bytes // 16, 2 * window_bytes, (len(labels), 1))
            ] = PADDING_ID
            yield windows, labels

    if len(languages) > 1:
        network.train(
            generate_batches(),
            np.linspace(config.learning_rate, 0, config.steps, endpoint=False),
        )
    return LanguageModel(tuple(languages), network, config.window_bytes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with the most likely language of its full text (``lang_pred``) and its ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken by language name. Predictions depend only on the text: duplicate rows and
    null ids each get an output row, and other columns are ignored. Empty input gives empty output.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            probs = (
                model.probabilities(batch["text"])
                if model.languages
                else np.zeros((len(batch), 1))
            )
            scores = probs.max(axis=1).round(5)
            predictions = labels.take(
                np.where(scores > 0, probs.argmax(axis=1), len(model.languages))
            )
            yield pa.record_batch(
                [batch["doc_id"], predictions, scores], ["doc_id", "lang_pred", "score"]
            )

    texts = docs.select(
        col("doc_id").cast("long"), when(_has_letter(), col("text")).alias("text")
    )
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_examples(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample examples by hash, without shuffling unsampled texts or moving a whole language to one partition.

    Scaling a text's hash by the number of texts in its language approximates its rank within that language.
    """
    valid_docs = labelled_docs.filter(col("lang").isNotNull() & _has_letter())
    hashed_docs = valid_docs.select(
        "lang", "text", xxhash64(lit(config.seed), "text").alias("draw")
    )
    start = 1 + pmod(
        "draw", greatest(length("text") - config.example_chars + 1, lit(1))
    )
    excerpt = substring("text", start.cast("int"), config.example_chars).alias("text")
    with scratch_tables(labelled_docs.sparkSession) as checkpoint:
        hashes = checkpoint(hashed_docs.select("lang", "draw").distinct())
        sampled_hashes = (
            hashes.join(checkpoint(hashes.groupBy("lang").count()), "lang")
            .withColumn("turn", (col("draw") / 2.0**64 + 0.5) * col("count"))
            .filter(col("turn") <= config.examples_per_language)
            .sort("turn", "lang")
            .limit(config.max_examples)
        )
        return (
            hashed_docs.join(broadcast(sampled_hashes), ["lang", "draw"], "semi")
            .select("lang", excerpt)
            .distinct()
            .toArrow()
        )


class _ByteTexts:
    """Lower-cased, UTF-8 encoded texts that can be sliced into fixed-length windows."""

    def __init__(self, texts: pa.Array, window_bytes: int):
        encoded = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary())
        self.lengths = pc.binary_length(encoded).to_numpy()
        self._offsets = counts_to_offsets(self.lengths)
        self._windows = sliding_window_view(
            np.pad(unpack_binary(encoded, np.uint8), (0, window_bytes)), window_bytes
        )

    def windows(self, text_indices: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the window for each text index and start offset, padded past the end of the text."""
        windows = self._windows[self._offsets[text_indices] + starts].astype(np.int16)
        windows[
            np.arange(windows.shape[1])
            >= (self.lengths[text_indices] - starts)[:, None]
        ] = PADDING_ID
        return windows
