"""Binary linear-chain conditional random field (Lafferty et al., 2001), vectorised over a batch of sequences."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from epitally.llm.arrays import lengths_to_offsets, expand_ranges
from epitally.llm.optimise import minimise


@dataclass(frozen=True)
class Sequences:
    """A flattened batch of sequences, with each item's features and incoming transition type (``steps``)."""

    features: Sequence[Sequence[str]]
    steps: np.ndarray
    lengths: np.ndarray

    def by_position(self) -> list[np.ndarray]:
        """Group item indices by position within their sequence, starting from the second position."""
        positions = expand_ranges(np.zeros_like(self.lengths), self.lengths)
        return np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]

    def last_items(self) -> np.ndarray:
        """Return the index of the last item in each non-empty sequence."""
        return lengths_to_offsets(self.lengths[self.lengths > 0])[1:] - 1


@dataclass(frozen=True)
class ChainCrf:
    """Feature weights for the True label, and transition scores indexed by (type, previous label, next label)."""

    weights: dict[str, float]
    transitions: np.ndarray

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to False."""
        scores = _emission_scores(
            sum(self.weights.get(name, 0.0) for name in item)
            for item in sequences.features
        )
        backpointers = np.zeros(scores.shape, np.int64)
        indices_by_position = sequences.by_position()
        for indices in indices_by_position:
            path_scores = (
                scores[indices - 1, :, None]
                + self.transitions[sequences.steps[indices]]
            )
            backpointers[indices] = path_scores.argmax(axis=1)
            scores[indices] += path_scores.max(axis=1)
        labels = scores.argmax(axis=1)
        for indices in reversed(indices_by_position):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels.astype(bool)


def fit_crf(
    sequences: Sequences, labels: np.ndarray, step_kinds: int, penalty: float = 0.5
) -> ChainCrf:
    """Fit a CRF by minimising the negative log-likelihood plus the L2 term ``penalty * ||weights||^2 / 2``."""
    vocab: dict[str, int] = {}
    feature_ids = np.array(
        [
            vocab.setdefault(name, len(vocab))
            for item in sequences.features
            for name in item
        ],
        int,
    )
    item_ids = np.repeat(
        np.arange(len(labels)), [len(item) for item in sequences.features]
    )
    indices_by_position = sequences.by_position()
    last_indices = sequences.last_items()
    non_initial = np.concatenate([np.empty(0, int), *indices_by_position])
    sequence_ids = np.searchsorted(last_indices, np.arange(len(labels)))
    labels = labels.astype(int)
    transition_counts = np.zeros((step_kinds, 2, 2))
    np.add.at(
        transition_counts,
        (sequences.steps[non_initial], labels[non_initial - 1], labels[non_initial]),
        1,
    )
    step_kind_mask = sequences.steps[non_initial] == np.arange(step_kinds)[:, None]

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = weights[len(vocab) :].reshape(step_kinds, 2, 2)
        emissions = _emission_scores(
            np.bincount(item_ids, weights[feature_ids], len(labels))
        )
        log_potentials = transitions[sequences.steps] + emissions[:, None, :]
        forward = emissions.copy()
        backward = np.zeros(emissions.shape)
        for indices in indices_by_position:
            path_scores = forward[indices - 1, :, None] + log_potentials[indices]
            forward[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(indices_by_position):
            path_scores = log_potentials[indices] + backward[indices, None, :]
            backward[indices - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        log_partition = np.logaddexp(*forward[last_indices].T)
        backward -= log_partition[sequence_ids, None]

        errors = np.exp(forward[:, 1] + backward[:, 1]) - labels
        pair_marginals = np.exp(
            forward[non_initial - 1, :, None]
            + log_potentials[non_initial]
            + backward[non_initial, None, :]
        )
        gradient = np.append(
            np.bincount(feature_ids, errors[item_ids], len(vocab)),
            step_kind_mask @ pair_marginals.reshape(-1, 4)
            - transition_counts.reshape(-1, 4),
        )
        gold_score = emissions[:, 1] @ labels + np.sum(transitions * transition_counts)
        return (
            log_partition.sum() - gold_score + penalty * (weights @ weights) / 2,
            gradient + penalty * weights,
        )

    weights = minimise(loss, len(vocab) + 4 * step_kinds, steps=100)
    feature_weights = dict(zip(vocab, weights[: len(vocab)].tolist(), strict=True))
    return ChainCrf(feature_weights, weights[len(vocab) :].reshape(step_kinds, 2, 2))


def _emission_scores(scores: Iterable[float]) -> np.ndarray:
    positive_scores = (
        scores if isinstance(scores, np.ndarray) else np.fromiter(scores, float)
    )
    return np.column_stack([np.zeros(len(positive_scores)), positive_scores])
