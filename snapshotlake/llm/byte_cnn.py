"""A small NumPy CNN classifier for fixed-length byte windows (based on Kim, 2014).

The model applies a byte embedding, convolutional filters of several widths, max-over-time pooling,
and a softmax layer that outputs class probabilities.
"""

import io
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from snapshotlake.llm.texts import Texts, sizes_to_bounds, concat_ranges, sum_by_text

WINDOW_BYTES = 128

_FILTER_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_SPAN = max(_FILTER_WIDTHS)
_PADDING = 0

_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_ADAM_DECAYS = (0.9, 0.999)


@dataclass(frozen=True)
class ByteCNN:
    """Weights of a byte-level CNN. Narrower filters are zero-padded to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> "ByteCNN":
        """Initialize a model with small random weights."""
        mask = _filter_mask()
        weights = [
            rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.1, (mask.shape[1], num_classes)),
            np.zeros(num_classes),
        ]
        return cls(*(param.astype(np.float32) for param in weights))

    @classmethod
    def trained(
        cls, texts: Texts, labels: np.ndarray, steps: int, seed: int = 0
    ) -> "ByteCNN":
        """Train a model on labels 0, 1, ... using Adam and class-balanced window sampling."""
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels)
        model = cls.untrained(len(class_counts), rng)
        weights = list(vars(model).values())
        moments = [np.zeros((2, *param.shape), np.float32) for param in weights]
        sample_probs = 1 / (len(class_counts) * class_counts[labels])
        for step, rows in enumerate(
            rng.choice(len(texts), (steps, _BATCH_WINDOWS), p=sample_probs)
        ):
            gradients = model.gradients(_sample_windows(texts, rows, rng), labels[rows])
            beta1, beta2 = _ADAM_DECAYS
            step_size = _LEARNING_RATE * (1 - step / steps)
            step_size *= (1 - beta2 ** (step + 1)) ** 0.5 / (1 - beta1 ** (step + 1))
            for param, grad, (exp_avg, exp_avg_sq) in zip(
                weights, gradients, moments, strict=True
            ):
                exp_avg += (1 - beta1) * (grad - exp_avg)
                exp_avg_sq += (1 - beta2) * (grad**2 - exp_avg_sq)
                param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        return model

    @classmethod
    def from_bytes(cls, data: bytes) -> "ByteCNN":
        """Deserialize a model saved by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the weights as a NumPy ``.npz`` archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def classify(self, texts: Texts) -> np.ndarray:
        """Predict each text's class probabilities as the length-weighted mean over its windows."""
        lengths = np.diff(texts.bounds)
        counts = -(-lengths // WINDOW_BYTES)
        starts = (
            np.repeat(texts.bounds[:-1], counts)
            + concat_ranges(0, counts) * WINDOW_BYTES
        )
        window_lengths = np.minimum(
            np.repeat(texts.bounds[1:], counts) - starts, WINDOW_BYTES
        )
        probs = np.empty((len(starts), len(self.output_bias)), np.float32)
        for batch_start in range(0, len(starts), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            probs[batch] = self.probabilities(
                _extract_windows(texts, starts[batch], window_lengths[batch])
            )
        totals = sum_by_text(probs * window_lengths[:, None], sizes_to_bounds(counts))
        return totals / np.maximum(lengths, 1)[:, None]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for a byte matrix with one window per column."""
        _, feature_maps = self._convolve(windows)
        return self._decide(feature_maps.max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy for each weight array, in field order."""
        patches, feature_maps = self._convolve(windows)
        max_features = feature_maps.max(axis=0)
        pooled, grad_logits = self._decide(max_features)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        # Max pooling routes the gradient to the argmax positions, split evenly across ties.
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)
        grad_maps = (feature_maps == max_features).astype(feature_maps.dtype)
        grad_maps *= grad_pooled / grad_maps.sum(axis=0)
        grad_maps_flat = grad_maps.reshape(len(patches), -1)
        grad_patches = self.filters @ grad_maps_flat.T
        grad_patches = grad_patches.reshape(_SPAN, _EMBEDDING_SIZE, WINDOW_BYTES, -1)
        grad_inputs = np.zeros((_EMBEDDING_SIZE, *windows.shape), feature_maps.dtype)
        for offset in range(_SPAN):
            grad_inputs[:, offset : offset + WINDOW_BYTES] += grad_patches[offset]
        grad_embeddings = [
            np.bincount(windows.ravel(), grad.ravel(), 256) for grad in grad_inputs
        ]
        return [
            np.column_stack(grad_embeddings),
            (patches.T @ grad_maps_flat) * _filter_mask(),
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and the feature maps of shape (position, window, filter)."""
        patches = self.embeddings.take(
            sliding_window_view(windows, _SPAN, axis=0), axis=0
        )
        patches = patches.reshape(-1, _SPAN * _EMBEDDING_SIZE)
        return patches, (patches @ self.filters).reshape(
            WINDOW_BYTES, windows.shape[1], -1
        )

    def _decide(self, max_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_features + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_mask() -> np.ndarray:
    """Return a mask of each filter's receptive field, by position and embedding dimension."""
    positions = np.repeat(np.arange(_SPAN), _EMBEDDING_SIZE)
    return positions[:, None] < np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)


def _extract_windows(
    texts: Texts, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one column per window, padded so a filter can be applied at the last byte."""
    offsets = np.arange(WINDOW_BYTES + _SPAN - 1)[:, None]
    return np.where(
        offsets < lengths, texts.data.take(starts + offsets, mode="clip"), _PADDING
    )


def _sample_windows(
    texts: Texts, rows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one window per row, truncating about half so the model also learns short texts."""
    sizes = texts.bounds[rows + 1] - texts.bounds[rows]
    target_lengths = rng.integers(_SPAN, 2 * WINDOW_BYTES, len(rows)).clip(
        max=WINDOW_BYTES
    )
    lengths = np.minimum(target_lengths, sizes)
    return _extract_windows(
        texts, texts.bounds[rows] + rng.integers(sizes - lengths + 1), lengths
    )
