"""A conditional random field (CRF) on a graph with cycles, with inference by loopy belief propagation.

A node's potential is the sum of its feature weights. An edge adds the non-negative coupling for its kind when both
endpoints have the same label (a Potts model). This makes each message linear in the number of labels, not quadratic.
"""

from typing import NamedTuple

import numpy as np

# Fixed so that a document's labels don't depend on the rest of its batch. Evidence propagates one edge per iteration.
BP_ITERATIONS = 24
DAMPING = 0.25

TRAINING_STEPS = 100
LEARNING_RATE, MEMORY = 0.4, 0.8
WEIGHT_DECAY = 0.02
MIN_FEATURE_COUNT = 3


class Graph(NamedTuple):
    """CRF input graph. `features` and their `scales` have one row per node. `edges` has two rows of node indices."""

    features: np.ndarray
    scales: np.ndarray
    edges: np.ndarray
    edge_kinds: np.ndarray


class Model(NamedTuple):
    """CRF parameters. `weights` has a row for each of the sorted `features`, then a zero row for unknown features."""

    features: np.ndarray
    weights: np.ndarray
    couplings: np.ndarray

    def knows(self, features: np.ndarray) -> np.ndarray:
        return _lookup_feature_rows(self.features, features) < len(self.features)

    def potentials(self, features: np.ndarray, scales: np.ndarray) -> np.ndarray:
        """Return the log potential of each node and label."""
        return _compute_potentials(
            self.weights, _lookup_feature_rows(self.features, features), scales
        )


def compute_marginals(
    potentials: np.ndarray, edges: np.ndarray, couplings: np.ndarray
) -> np.ndarray:
    """Return each node's label probabilities, given one coupling per edge. Exact on trees, approximate with cycles."""
    messages = np.zeros((2 * edges.shape[1], potentials.shape[1]))
    for _ in range(BP_ITERATIONS):
        messages, _ = _update_messages(potentials, edges, couplings, messages)
    return _softmax(_compute_beliefs(potentials, edges, messages))


def train(graph: Graph, labels: np.ndarray, n_labels: int, n_edge_kinds: int) -> Model:
    """Maximize likelihood with RMSProp, using belief propagation marginals in the gradient (Sutton and McCallum)."""
    features, counts = np.unique(graph.features[graph.scales > 0], return_counts=True)
    features = features[counts >= MIN_FEATURE_COUNT]
    rows = _lookup_feature_rows(features, graph.features)
    weights = np.zeros((len(features) + 1, n_labels))
    couplings = np.zeros(n_edge_kinds)
    weight_mean_squares = np.ones_like(weights)
    coupling_mean_squares = np.ones_like(couplings)
    messages = np.zeros((2 * graph.edges.shape[1], n_labels))
    one_hot_labels = np.eye(n_labels)[labels]
    observed_agreement = labels[graph.edges[0]] == labels[graph.edges[1]]

    # Messages are warm-started from the previous step, so one iteration per step is enough to track the weights.
    for learning_rate in np.linspace(LEARNING_RATE, 0, TRAINING_STEPS, endpoint=False):
        potentials = _compute_potentials(weights, rows, graph.scales)
        edge_couplings = couplings[graph.edge_kinds]
        messages, cavities = _update_messages(
            potentials, graph.edges, edge_couplings, messages
        )
        errors = one_hot_labels - _softmax(
            _compute_beliefs(potentials, graph.edges, messages)
        )
        feature_gradients = (graph.scales[:, :, None] * errors[:, None, :]).reshape(
            -1, n_labels
        )
        gradient = (
            _scatter_add(rows.ravel(), feature_gradients, len(weights))
            - WEIGHT_DECAY * weights
        )
        weights += learning_rate * _rmsprop_scale(gradient, weight_mean_squares)
        weights[-1] = 0

        chance_agreement = np.multiply(*np.split(cavities, 2)).sum(axis=1)
        expected_agreement = (
            np.exp(edge_couplings)
            * chance_agreement
            / (1 + np.expm1(edge_couplings) * chance_agreement)
        )
        gradient = np.bincount(
            graph.edge_kinds, observed_agreement - expected_agreement, n_edge_kinds
        )
        couplings = np.maximum(
            couplings + learning_rate * _rmsprop_scale(gradient, coupling_mean_squares),
            0,
        )
    return Model(features, weights, couplings)


def _update_messages(
    potentials: np.ndarray,
    edges: np.ndarray,
    couplings: np.ndarray,
    messages: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return updated log messages (forward edges, then reverse) and each sender's belief excluding its receiver."""
    reverse_messages = np.roll(messages, edges.shape[1], axis=0)
    cavities = _softmax(
        _compute_beliefs(potentials, edges, messages)[edges.ravel()] - reverse_messages
    )
    new_messages = np.log1p(np.tile(np.expm1(couplings), 2)[:, None] * cavities)
    return DAMPING * messages + (1 - DAMPING) * new_messages, cavities


def _compute_beliefs(
    potentials: np.ndarray, edges: np.ndarray, messages: np.ndarray
) -> np.ndarray:
    return potentials + _scatter_add(edges[::-1].ravel(), messages, len(potentials))


def _lookup_feature_rows(
    known_features: np.ndarray, features: np.ndarray
) -> np.ndarray:
    rows = known_features.searchsorted(features)
    return np.where(
        np.append(known_features, np.uint64(0))[rows] == features,
        rows,
        len(known_features),
    )


def _compute_potentials(
    weights: np.ndarray, rows: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    return np.einsum("nf,nfl->nl", scales, weights[rows])


def _rmsprop_scale(gradient: np.ndarray, mean_squares: np.ndarray) -> np.ndarray:
    mean_squares += (1 - MEMORY) * (gradient**2 - mean_squares)
    return gradient / np.sqrt(mean_squares + 1e-4)


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(indices, column, size) for column in values.T], axis=1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
