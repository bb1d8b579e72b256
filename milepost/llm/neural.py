"""Shared NumPy utilities for the small neural networks."""

import numpy as np

Weights = dict[str, np.ndarray]


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Initialise float32 weights from a normal distribution."""
    return (scale * rng.standard_normal(shape)).astype(np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities along ``axis``."""
    probs = np.exp(logits - logits.max(axis, keepdims=True))
    probs /= probs.sum(axis, keepdims=True)
    return probs


def sum_by_row(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum vectors by row index (scatter-add), giving the gradient of an embedding lookup."""
    row_indices = row_indices.ravel().astype(np.intp)
    columns = values.reshape(len(row_indices), values.shape[-1]).T
    sums = [np.bincount(row_indices, column, n_rows) for column in columns]
    return np.stack(sums, axis=1).astype(values.dtype)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._n_steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step using the given gradients."""
        self._n_steps += 1
        learning_rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
