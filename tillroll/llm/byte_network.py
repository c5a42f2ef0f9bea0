"""A small convolutional classifier of byte windows (after Kim, 2014), in NumPy.

The network consists of a byte embedding, 1D convolutions of several widths, global max pooling
over the window, and a softmax output layer.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING_ID = 256

# Small enough that all activations of a batch fit in the CPU cache.
_WINDOW_BATCH_SIZE = 16


class ByteNetwork:
    """Byte-level CNN. All filters are stored in one matrix, zero-padded to the largest filter width."""

    def __init__(
        self,
        classes: int,
        widths: Sequence[int],
        filters: int,
        dimensions: int,
        rng: np.random.Generator,
    ):
        def init_weights(*shape: int, fan_in: int | np.ndarray) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)

        filter_sizes = np.repeat(widths, filters) * dimensions
        self.span = max(widths)
        self._mask = np.arange(self.span * dimensions)[:, None] < filter_sizes
        self.weights = {
            "embedding": init_weights(PADDING_ID + 1, dimensions, fan_in=4),
            "filters": init_weights(*self._mask.shape, fan_in=filter_sizes)
            * self._mask,
            "filter_bias": np.zeros(len(filter_sizes), np.float32),
            "output": init_weights(
                len(filter_sizes), classes, fan_in=len(filter_sizes)
            ),
            "output_bias": np.zeros(classes, np.float32),
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
        pooled = [
            self._responses(windows[start : start + _WINDOW_BATCH_SIZE])[1].max(axis=0)
            for start in starts
        ]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        patches, activations = self._responses(windows)
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_pooled = (grad_logits @ self.weights["output"].T) * (features > 0)
        grad_activations = np.zeros_like(activations)
        np.put_along_axis(
            grad_activations,
            activations.argmax(axis=0)[None],
            grad_pooled[None],
            axis=0,
        )
        grad_activations = grad_activations.reshape(len(patches), -1)
        byte_ids = (
            sliding_window_view(windows, self.span, axis=1)
            .transpose(1, 0, 2)
            .ravel()
            .astype(np.intp)
        )
        grad_embedded = (grad_activations @ self.weights["filters"].T).reshape(
            len(byte_ids), -1
        )
        return {
            "embedding": np.stack(
                [
                    np.bincount(byte_ids, column, PADDING_ID + 1)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            "filters": (patches.T @ grad_activations) * self._mask,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per batch of windows and labels, using the corresponding learning rate."""
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= (
                    learning_rate * first_moments[name] / (1 - 0.9**step) / denominator
                )

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the convolution outputs, the latter shaped (position, window, filter)."""
        embedding = self.weights["embedding"]
        filters = self.weights["filters"]
        embedded = embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(filters), axis=1)[
            :, :: embedding.shape[1]
        ]
        patches = np.ascontiguousarray(patches.transpose(1, 0, 2)).reshape(
            -1, len(filters)
        )
        return patches, (patches @ filters).reshape(-1, len(windows), filters.shape[1])

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
