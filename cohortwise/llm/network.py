"""A byte-level convolutional classifier in NumPy: filters of several widths, max pooling and softmax."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

# Learning rate and first- and second-moment decay rates for Adam (Kingma and Ba, 2015).
_LEARNING_RATE = 0.03
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99


@dataclass(frozen=True)
class ByteNetwork:
    """A convolutional network whose input has one byte window per row.

    Each bank in ``filters`` has shape (width, 256, n_filters). Bytes are one-hot encoded, so convolution reduces to
    summing one row lookup per offset.
    """

    filters: tuple[np.ndarray, ...]
    bias: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def random(
        cls,
        widths: Sequence[int],
        n_filters: int,
        n_classes: int,
        rng: np.random.Generator,
    ) -> Self:
        """Create a network with randomly initialised weights."""
        n_features = len(widths) * n_filters
        filters = tuple(
            0.1 * rng.standard_normal((width, 256, n_filters), np.float32)
            for width in widths
        )
        weights = 0.1 * rng.standard_normal((n_features, n_classes), np.float32)
        return cls(
            filters,
            np.zeros(n_features, np.float32),
            weights,
            np.zeros(n_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable arrays, in the same order as :meth:`gradients`."""
        return [*self.filters, self.bias, self.weights, self.intercept]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each class for each window."""
        pooled = np.hstack(
            [activations.max(axis=0) for activations in self._convolved(windows)]
        )
        return self._softmax(np.maximum(pooled + self.bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        feature_maps = list(self._convolved(windows))
        hidden = np.maximum(
            np.hstack([activations.max(axis=0) for activations in feature_maps])
            + self.bias,
            0,
        )
        logits_grad = (
            self._softmax(hidden) - np.eye(len(self.intercept))[labels]
        ) / len(labels)
        pooled_grad = logits_grad @ self.weights.T * (hidden > 0)
        filter_grads = [np.zeros(bank.shape) for bank in self.filters]
        for bank_grad, activations, upstream_grad in zip(
            filter_grads, feature_maps, np.hsplit(pooled_grad, len(filter_grads))
        ):
            max_positions = activations.argmax(axis=0)
            for offset, offset_grad in enumerate(bank_grad):
                np.add.at(
                    offset_grad,
                    (
                        np.take_along_axis(windows, max_positions + offset, axis=1),
                        np.arange(offset_grad.shape[1]),
                    ),
                    upstream_grad,
                )
        return [
            *filter_grads,
            pooled_grad.sum(axis=0),
            hidden.T @ logits_grad,
            logits_grad.sum(axis=0),
        ]

    def train(
        self, batches: Iterator[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train in place with Adam on ``steps`` batches of windows and labels, with linear learning rate decay."""
        first_moments, second_moments = (
            [np.zeros(param.shape) for param in self.parameters] for _ in range(2)
        )
        for step in range(1, steps + 1):
            bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
            step_size = _LEARNING_RATE * bias_correction * (1 - (step - 1) / steps)
            for param, grad, first_moment, second_moment in zip(
                self.parameters,
                self.gradients(*next(batches)),
                first_moments,
                second_moments,
            ):
                first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _convolved(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each filter bank's feature map, indexed by position, window and filter."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        for bank in self.filters:
            n_positions = len(columns) - len(bank) + 1
            activations = bank[0].take(columns[:n_positions], axis=0)
            for offset in range(1, len(bank)):
                activations += bank[offset].take(
                    columns[offset : offset + n_positions], axis=0
                )
            yield activations

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden.astype(np.float64) @ self.weights + self.intercept
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
