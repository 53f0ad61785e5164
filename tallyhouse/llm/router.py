"""Learn a partition of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut.
A small neural network is then trained to predict which partitions contain a vector's neighbours.
"""

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import positions_in_runs

_GRAPH_DEGREE = 16
_MAX_IMBALANCE = 1.1
_REFINEMENT_ROUNDS = 12
_CHUNK_ROWS = 512

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 1000
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that routes L2-normalized vectors to partitions."""

    weights: list[np.ndarray]

    @property
    def n_partitions(self) -> int:
        return len(self.weights[-1])

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalized log probability of each partition for each vector."""
        return _forward(
            self.weights, _l2_normalize(resize_vectors(vectors, len(self.weights[0])))
        )[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


SINGLE_PARTITION = Router([np.zeros((1, 1)), np.zeros(1)] * 2)


def fit_router(sample: np.ndarray, n_partitions: int, seed: int = 0) -> Router:
    """Partition the sample's k-NN graph and train a router on it. Requires at least two rows."""
    rng = np.random.default_rng(seed)
    graph = build_neighbour_graph(sample, min(_GRAPH_DEGREE, len(sample) - 1))
    unit_vectors = _l2_normalize(sample)
    labels = partition_graph(
        graph, _balanced_kmeans(unit_vectors, n_partitions, rng), n_partitions
    )
    neighbourhood_labels = np.column_stack([labels, labels[graph]])
    soft_labels = np.zeros((len(sample), n_partitions), np.float32)
    np.add.at(
        soft_labels,
        (np.arange(len(sample))[:, None], neighbourhood_labels),
        1 / neighbourhood_labels.shape[1],
    )
    return Router(_train(unit_vectors, soft_labels, rng))


def resize_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim`` dimensions."""
    return np.pad(vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))])


def build_neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return each vector's top ``degree`` neighbour indices by inner product, excluding itself."""
    scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
    graph = []
    for start in range(0, len(scaled), _CHUNK_ROWS):
        products = scaled[start : start + _CHUNK_ROWS] @ scaled.T
        np.fill_diagonal(products[:, start:], -np.inf)
        graph.append(products.argpartition(-degree, axis=1)[:, -degree:].copy())
    return np.vstack(graph)


def partition_graph(
    graph: np.ndarray, labels: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Reduce the edge cut of a balanced partitioning with size-constrained label propagation."""
    nodes = np.arange(len(graph))[:, None]
    best_labels = labels
    for _ in range(_REFINEMENT_ROUNDS):
        votes = np.zeros((len(graph), n_partitions), np.float32)
        np.add.at(votes, (nodes, labels[graph]), 1)
        np.add.at(votes, (graph, labels[nodes]), 1)
        # Break ties in favour of the current partition so that neighbours do not oscillate.
        votes[nodes, labels[nodes]] += 0.5
        labels = _assign_balanced(votes)
        best_labels = min(
            best_labels,
            labels,
            key=lambda candidate: (candidate[graph] != candidate[nodes]).sum(),
        )
    return best_labels


def _assign_balanced(scores: np.ndarray) -> np.ndarray:
    """Greedily assign each row to its best partition with spare capacity, highest scores first."""
    n_rows, n_partitions = scores.shape
    capacity = np.full(n_partitions, math.ceil(_MAX_IMBALANCE * n_rows / n_partitions))
    labels = np.empty(n_rows, np.int64)
    unassigned = np.arange(n_rows)
    while len(unassigned):
        masked_scores = np.where(capacity > 0, scores[unassigned], -np.inf)
        candidates = masked_scores.argmax(axis=1)
        order = np.lexsort((-masked_scores.max(axis=1), candidates))
        unassigned = unassigned[order]
        candidates = candidates[order]
        accepted = positions_in_runs(candidates) < capacity[candidates]
        labels[unassigned[accepted]] = candidates[accepted]
        capacity -= np.bincount(candidates[accepted], minlength=n_partitions)
        unassigned = unassigned[~accepted]
    return labels


def _balanced_kmeans(
    unit_vectors: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Run balanced spherical k-means to seed graph partitioning with compact clusters."""
    centroids = unit_vectors[rng.choice(len(unit_vectors), n_partitions, replace=False)]
    for _ in range(_REFINEMENT_ROUNDS):
        labels = _assign_balanced(unit_vectors @ centroids.T)
        np.add.at(centroids, labels, unit_vectors)
        centroids = _l2_normalize(centroids)
    return labels


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    norms = np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    return (scaled / norms).astype(np.float32)


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(
    inputs: np.ndarray, soft_labels: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Minimise cross-entropy on ``soft_labels`` with Adam, decaying the learning rate to zero."""
    shapes = [(inputs.shape[1], _HIDDEN_UNITS), _HIDDEN_UNITS]
    shapes += [(_HIDDEN_UNITS, soft_labels.shape[1]), soft_labels.shape[1]]
    weights = [0.1 * rng.standard_normal(shape, np.float32) for shape in shapes]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )

    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(inputs), size=_BATCH_ROWS)
        hidden, logits = _forward(weights, inputs[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels[batch]
        )
        grad_hidden = (grad_logits @ weights[2].T) * (hidden > 0)
        grads = [
            inputs[batch].T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

        learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        learning_rate *= math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
