"""A skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to the linear chain of adjacent tokens, a skip edge connects each token to the next
similar token in its document. All skip edges share one potential, which propagates labels from
mentions with informative context to mentions without it. The graph has cycles, so marginals are
estimated with loopy belief propagation. Label 0 is the background label.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tablewright.llm.arrays import offsets_to_row_indices

# Directions to a token's four neighbours. ``direction ^ 1`` gives the opposite direction.
BEFORE, AFTER, EARLIER_MENTION, LATER_MENTION = DIRECTIONS = range(4)
NO_NEIGHBOR = -1
TOLERANCE = 1e-3
MAX_SWEEPS = 200
TRAINING_SWEEPS = 12


@dataclass(frozen=True)
class TokenGraph:
    """Token features and the edges between tokens.

    ``features[template, token]`` is a row index into the weights, and
    ``neighbours[direction, token]`` is a token index.
    """

    features: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(
        cls, features: np.ndarray, keys: np.ndarray, offsets: np.ndarray
    ) -> "TokenGraph":
        """Build the graph for the documents delimited by ``offsets``.

        Tokens with the same non-zero key are considered similar.
        """
        doc_indices = offsets_to_row_indices(offsets)
        neighbours = np.full((len(DIRECTIONS), len(keys)), NO_NEIGHBOR, np.int32)
        left = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
        neighbours[AFTER, left], neighbours[BEFORE, left + 1] = left + 1, left

        mentions = np.flatnonzero(keys)
        mentions = mentions[np.argsort(keys[mentions], kind="stable")]
        earlier, later = mentions[:-1], mentions[1:]
        is_similar = (keys[earlier] == keys[later]) & (
            doc_indices[earlier] == doc_indices[later]
        )
        is_skip_edge = is_similar & (later > earlier + 1)
        earlier = earlier[is_skip_edge]
        later = later[is_skip_edge]
        neighbours[LATER_MENTION, earlier], neighbours[EARLIER_MENTION, later] = (
            later,
            earlier,
        )
        return cls(features, neighbours)


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF with log-potentials for feature-label pairs, chain edges and skip edges."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenGraph, np.ndarray]],
        n_features: int,
        n_labels: int,
        n_steps: int,
        learning_rate: float = 0.3,
    ) -> "SkipChainCrf":
        """Maximize the likelihood with AdaGrad, cycling through the (graph, labels) batches."""
        shapes = [(n_features, n_labels), (n_labels, n_labels), (n_labels, n_labels)]
        parameters = [np.zeros(shape, np.float32) for shape in shapes]
        accumulators = [np.ones(shape) for shape in shapes]
        model = cls(*parameters)
        for step in range(n_steps if batches else 0):
            rows, *gradients = model._gradients(*batches[step % len(batches)])
            for param, acc, index, gradient in zip(
                parameters, accumulators, (rows, ..., ...), gradients
            ):
                acc[index] += gradient**2
                param[index] += learning_rate * gradient / np.sqrt(acc[index])
        return model

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return self._propagate(graph, MAX_SWEEPS)[0]

    def _potentials(self) -> np.ndarray:
        """Return the edge potentials, indexed by [direction, sender label, receiver label]."""
        return np.exp(
            [self.chain.T, self.chain, self.skip.T, self.skip], dtype=np.float64
        )

    def _propagate(
        self, graph: TokenGraph, max_sweeps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run belief propagation and return the beliefs and the incoming messages by direction.

        Messages are initialized as if every token had the background label. After that, a token
        sends messages only when its belief changes, so the work is concentrated around entities
        and each document's result is independent of the others.
        """
        scores = sum(self.weights.take(rows, axis=0) for rows in graph.features)
        evidence = np.exp(np.clip(scores - scores[:, :1], -60, 60), dtype=np.float64)
        potentials = self._potentials()
        incoming = np.empty((len(DIRECTIONS), *evidence.shape))
        for direction in DIRECTIONS:
            incoming[direction] = _normalize(potentials[direction ^ 1, :1])
            incoming[direction, graph.neighbours[direction] == NO_NEIGHBOR] = 1.0

        beliefs = _normalize(evidence * incoming.prod(axis=0))
        senders = np.flatnonzero(beliefs[:, 0] < 1 - TOLERANCE)
        for _ in range(max_sweeps):
            if not len(senders):
                break
            outgoing = _normalize(
                (beliefs[senders] / incoming[:, senders]) @ potentials
            )
            directions, indices = np.nonzero(
                graph.neighbours[:, senders] != NO_NEIGHBOR
            )
            receivers = graph.neighbours[directions, senders[indices]]
            outgoing = outgoing[directions, indices]
            changed = (
                np.abs(outgoing / incoming[directions ^ 1, receivers] - 1).max(axis=1)
                > TOLERANCE
            )
            incoming[directions[changed] ^ 1, receivers[changed]] = outgoing[changed]
            senders = np.unique(receivers[changed])
            beliefs[senders] = _normalize(
                evidence[senders] * incoming[:, senders].prod(axis=0)
            )
        return beliefs, incoming

    def _gradients(
        self, graph: TokenGraph, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the active weight rows, then each gradient (observed minus expected counts)."""
        beliefs, incoming = self._propagate(graph, TRAINING_SWEEPS)
        one_hot = np.eye(len(self.chain))[labels]
        errors = one_hot - beliefs
        error_tokens = np.flatnonzero(
            errors[np.arange(len(labels)), labels] > TOLERANCE / 10
        )
        rows, inverse = np.unique(graph.features[:, error_tokens], return_inverse=True)
        weight_gradient = np.zeros((len(rows), len(self.chain)))
        np.add.at(
            weight_gradient,
            inverse.ravel(),
            np.tile(errors[error_tokens], (len(graph.features), 1)),
        )

        def compute_edge_gradient(direction: int) -> np.ndarray:
            src = np.flatnonzero(graph.neighbours[direction] != NO_NEIGHBOR)
            dst = graph.neighbours[direction, src]
            potential = self._potentials()[direction]
            src_cavity = beliefs[src] / incoming[direction, src]
            dst_cavity = beliefs[dst] / incoming[direction ^ 1, dst]
            normalizers = ((src_cavity @ potential) * dst_cavity).sum(
                axis=1, keepdims=True
            )
            return one_hot[src].T @ one_hot[dst] - potential * (
                (src_cavity / normalizers).T @ dst_cavity
            )

        skip_gradient = compute_edge_gradient(LATER_MENTION)
        return (
            rows,
            weight_gradient,
            compute_edge_gradient(AFTER),
            (skip_gradient + skip_gradient.T) / 2,
        )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / (values @ np.ones((values.shape[-1], 1)))
