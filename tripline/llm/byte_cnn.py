"""A small convolutional network over byte windows (based on Kim, 2014), implemented in NumPy.

The layers are a byte embedding, convolutions with several kernel widths, global max pooling,
and a softmax that outputs class probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
KERNEL_WIDTHS = (2, 3, 5)
PADDING_ID = 256

_EMBEDDING_DIM = 8
_FILTERS_PER_WIDTH = 16
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# All filters share one matrix sized for the widest kernel. The mask zeroes the unused weights.
_KERNEL_MASK = np.arange(_MAX_KERNEL_WIDTH).repeat(_EMBEDDING_DIM)[:, None] < np.repeat(
    KERNEL_WIDTHS, _FILTERS_PER_WIDTH
)
_WINDOWS_PER_CHUNK = 16


def extract_windows(
    byte_values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row per span, truncated or right-padded to `WINDOW_BYTES` bytes."""
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    in_bounds = positions < ends[:, None]
    return np.where(
        in_bounds, byte_values.take(positions, mode="clip"), np.intp(PADDING_ID)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteCNN(NamedTuple):
    """The weights of the network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> ByteCNN:
        """Create a network with randomly initialized weights."""
        n_inputs, n_filters = _KERNEL_MASK.shape
        weights = (
            rng.normal(0, 0.5, (PADDING_ID + 1, _EMBEDDING_DIM)),
            rng.normal(0, n_inputs**-0.5, (n_inputs, n_filters)) * _KERNEL_MASK,
            np.zeros(n_filters),
            rng.normal(0, 0.1 * n_filters**-0.5, (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, shaped (position, window, filter) for fast pooling."""
        patches = sliding_window_view(windows.T, _MAX_KERNEL_WIDTH, axis=0)
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(len(patches), len(windows), -1)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_CHUNK):
            chunk = slice(start, start + _WINDOWS_PER_CHUNK)
            pooled[chunk] = self._responses(windows[chunk]).max(axis=0)
        return _softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteCNN:
        """Compute mean cross-entropy gradients, which flow only through max-pooled positions."""
        feature_maps = self._responses(windows)
        rows = np.arange(len(windows))
        features = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        grad_logits = _softmax(features @ self.output + self.output_bias)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        max_positions = feature_maps.argmax(axis=0)[:, :, None] + np.arange(
            _MAX_KERNEL_WIDTH
        )
        max_patches = windows[rows[:, None, None], max_positions]
        inputs = self.embedding[max_patches].reshape(*grad_pooled.shape, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        grad_embedding = [
            np.bincount(max_patches.ravel(), column, PADDING_ID + 1)
            for column in grad_inputs.T
        ]
        return ByteCNN(
            np.stack(grad_embedding, axis=1),
            np.einsum("wfi,wf->if", inputs, grad_pooled) * _KERNEL_MASK,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: np.ndarray,
    ) -> None:
        """Train in place with Adam (Kingma and Ba, 2015), one step per learning rate and batch."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            for param, grad, m, v in zip(
                self, self.gradients(*batch), first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                denom = np.sqrt(v / (1 - 0.99**step)) + 1e-8
                param -= lr * m / (1 - 0.9**step) / denom
