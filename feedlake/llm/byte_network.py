"""A small byte-level CNN with multiple filter widths, max pooling and a softmax output."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from feedlake.llm.batches import (
    to_ragged_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_DIM = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
PAD_ID = 256

BATCH_WINDOWS = 32
LEARNING_RATE = 0.02


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows. Return the windows, their row indices and lengths without padding or overlap.

    Consecutive windows overlap so that the filters cover every byte n-gram of the text.
    """
    data, offsets = to_ragged_bytes(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    row_indices = offsets_to_row_indices(lengths_to_offsets(window_counts))
    starts = offsets[row_indices] + WINDOW_BYTES * concat_ranges(0, window_counts)
    width = WINDOW_BYTES + MAX_FILTER_WIDTH - 1
    remaining = offsets[row_indices + 1] - starts
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts].astype(np.int16)
    windows[np.arange(width) >= remaining[:, None]] = PAD_ID
    return windows, row_indices, np.minimum(remaining, WINDOW_BYTES)


class ByteNetwork:
    """Byte-level CNN classifier. Filters are stored as columns of one matrix, with narrower filters zero-padded."""

    def __init__(self, num_classes: int, rng: np.random.Generator):
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self._in_filter = (
            np.arange(MAX_FILTER_WIDTH * EMBEDDING_DIM)[:, None]
            < widths * EMBEDDING_DIM
        )
        self.embeddings = rng.normal(0, 1, (PAD_ID + 1, EMBEDDING_DIM)).astype(
            np.float32
        )
        self.filters = (
            rng.normal(0, 0.1, self._in_filter.shape).astype(np.float32)
            * self._in_filter
        )
        self.thresholds = np.zeros(len(widths), np.float32)
        self.outputs = rng.normal(0, 0.1, (len(widths), num_classes)).astype(np.float32)
        self.biases = np.zeros(num_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.thresholds,
            self.outputs,
            self.biases,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.empty((len(windows), len(self.thresholds)), np.float32)
        for start in range(0, len(windows), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            pooled[batch] = self._convolve(windows[batch])[2].max(axis=0)
        return self._classify(pooled)[1]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimise the cross-entropy with Adam, using class-balanced sampling."""
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels), (steps, BATCH_WINDOWS), p=sample_weights / sample_weights.sum()
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.parameters] for _ in range(2)
        )
        for step, batch in enumerate(batches, 1):
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = self.gradients(windows[batch], labels[batch])
            for param, gradient, m, v in zip(
                self.parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients in ``parameters`` order. Pooling backpropagates only to the argmax."""
        ngrams, embedded, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        batch_idx = np.arange(len(windows))[:, None]
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[batch_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.outputs.T * (features > 0)
        grad_filters = (
            np.einsum("nfi,nf->if", embedded[max_positions, batch_idx], grad_pooled)
            * self._in_filter
        )
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_DIM
        )
        byte_ids = ngrams[max_positions, batch_idx].ravel()
        grad_embeddings = np.stack(
            [np.bincount(byte_ids, column, PAD_ID + 1) for column in grad_inputs.T],
            axis=1,
        )
        return [
            grad_embeddings,
            grad_filters,
            -grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the feature maps, indexed by position and window."""
        ngrams = sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)
        embedded = self.embeddings.take(ngrams, axis=0).reshape(
            WINDOW_BYTES, len(windows), -1
        )
        feature_maps = (
            embedded.reshape(-1, MAX_FILTER_WIDTH * EMBEDDING_DIM) @ self.filters
        )
        return ngrams, embedded, feature_maps.reshape(WINDOW_BYTES, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled - self.thresholds, 0)
        logits = features @ self.outputs + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
