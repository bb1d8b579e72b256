"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small
classifier is then trained on the partition labels to generalise them to the whole space.
"""

from dataclasses import dataclass

import numpy as np

from milepost.llm.arrays import ranks_in_runs
from milepost.llm.neural import Adam, Weights, random_weights, softmax

IMBALANCE = 0.1

_GRAPH_DEGREE = 10
_ROWS_PER_BATCH = 512
_SWEEPS = 30
_HIDDEN_SIZE = 128
_TRAINING_STEPS = 600
_ROWS_PER_STEP = 256
_LEARNING_RATE = 0.01


def neighbour_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each unit vector and its ``degree`` nearest neighbours, unordered."""
    k = min(degree + 1, len(points))
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    neighbours = [
        np.argpartition(batch @ points.T, -k)[:, -k:].copy() for batch in batches
    ]
    return np.vstack(neighbours)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Partition a graph with a small edge cut, keeping partition sizes within ``IMBALANCE``.

    Equal-sized partitions from recursive bisection are refined by label propagation: nodes move to
    the partition with most of their neighbours, highest gain first, subject to both size limits.
    """
    labels = np.zeros(len(points), np.int64)
    for label, indices in enumerate(_bisect(points, np.arange(len(points)), n_parts)):
        labels[indices] = label
    nodes = np.arange(len(points))
    sources = np.repeat(nodes, graph.shape[1])
    targets = graph.ravel()
    sources, targets = sources[sources != targets], targets[sources != targets]
    sources, targets = np.append(sources, targets), np.append(targets, sources)
    mean_size = len(points) / n_parts
    for _ in range(_SWEEPS):
        votes = np.bincount(
            sources * n_parts + labels[targets], minlength=len(nodes) * n_parts
        )
        votes = votes.reshape(len(nodes), n_parts)
        best_labels = votes.argmax(1)
        gains = votes[nodes, best_labels] - votes[nodes, labels]
        # Only a random half of the nodes may move per sweep, so neighbours do not oscillate.
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(nodes)) < 0.5))
        sizes = np.bincount(labels, minlength=n_parts)
        for parts, slack in (
            (best_labels, (1 + IMBALANCE) * mean_size - sizes),
            (labels, sizes - (1 - IMBALANCE) * mean_size),
        ):
            candidates = candidates[np.lexsort((-gains[candidates], parts[candidates]))]
            candidates = candidates[
                ranks_in_runs(parts[candidates]) + 1 <= slack[parts[candidates]]
            ]
        labels[candidates] = best_labels[candidates]
    return labels


def _bisect(points: np.ndarray, indices: np.ndarray, n_parts: int) -> list[np.ndarray]:
    """Recursively split points into equal-sized groups along the first principal component."""
    if n_parts == 1:
        return [indices]
    centred = points[indices] - points[indices].mean(0)
    direction = centred[0]
    for _ in range(10):
        direction = centred.T @ (centred @ direction)
        direction /= np.linalg.norm(direction) or 1
    indices = indices[np.argsort(centred @ direction, kind="stable")]
    n_left = n_parts // 2
    left, right = np.split(indices, [len(indices) * n_left // n_parts])
    return _bisect(points, left, n_left) + _bisect(points, right, n_parts - n_left)


@dataclass
class Router:
    """An MLP with one hidden layer that predicts which partitions contain a vector's neighbours."""

    weights: Weights

    @classmethod
    def fit(cls, points: np.ndarray, n_parts: int) -> "Router":
        """Partition unit vectors and train on the labels of each vector and its neighbours."""
        rng = np.random.default_rng(0)
        points = points.astype(np.float32)
        router = cls(
            {
                "hidden": random_weights(rng, 1, points.shape[1], _HIDDEN_SIZE),
                "hidden_bias": np.zeros(_HIDDEN_SIZE, np.float32),
                "output": np.zeros((_HIDDEN_SIZE, n_parts), np.float32),
                "output_bias": np.zeros(n_parts, np.float32),
            }
        )
        if n_parts == 1:
            return router
        graph = neighbour_graph(points, _GRAPH_DEGREE)
        neighbour_labels = partition_graph(points, graph, n_parts, rng)[graph]
        optimiser = Adam(router.weights)
        for step in range(_TRAINING_STEPS):
            batch_indices = rng.integers(len(points), size=_ROWS_PER_STEP)
            gradients = router._gradients(
                points[batch_indices], neighbour_labels[batch_indices]
            )
            optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
        return router

    @property
    def n_parts(self) -> int:
        """The number of partitions."""
        return len(self.weights["output_bias"])

    def logits(self, points: np.ndarray) -> np.ndarray:
        """Return the partition logits for each unit vector."""
        return (
            self._hidden(points) @ self.weights["output"] + self.weights["output_bias"]
        )

    def _hidden(self, points: np.ndarray) -> np.ndarray:
        return np.maximum(
            points @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )

    def _gradients(self, points: np.ndarray, neighbour_labels: np.ndarray) -> Weights:
        hidden = self._hidden(points)
        d_logits = softmax(self.logits(points), axis=1)
        rows = np.arange(len(points))[:, None]
        np.subtract.at(
            d_logits,
            (rows, neighbour_labels),
            np.float32(1 / neighbour_labels.shape[1]),
        )
        d_hidden = d_logits @ self.weights["output"].T * (hidden > 0)
        return {
            "hidden": points.T @ d_hidden,
            "hidden_bias": d_hidden.sum(0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(0),
        }
