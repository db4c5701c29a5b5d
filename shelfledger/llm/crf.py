"""A linear-chain conditional random field (CRF) with binary labels.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from shelfledger.llm.descent import optimize_with_adam
from shelfledger.llm.saving import load_arrays, save_arrays

TRAINING_STEPS = 120
LEARNING_RATE = 0.3
WEIGHT_DECAY = 0.5


class Item(NamedTuple):
    """A sequence element and its features. `link` is the zero-based type of the edge from the previous element."""

    features: Sequence[str]
    link: int


@dataclass(frozen=True)
class LinearChainCRF:
    """Feature `weights` score the positive label. `transitions` is indexed by link type, previous label and label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        features = list(self.weights)
        weights = list(self.weights.values())
        save_arrays(
            spark,
            folder,
            {"features": features, "weights": weights, "transitions": self.transitions},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearChainCRF:
        """Load a saved model from a folder."""
        params = {
            name: array.tolist() for name, array in load_arrays(spark, folder).items()
        }
        return cls(
            dict(zip(params["features"], params["weights"])), params["transitions"]
        )

    def decode(self, items: Sequence[Item]) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm."""
        score_false = score_true = 0.0
        backpointers = []
        for position, (features, link) in enumerate(items):
            if position:
                from_false, from_true = self.transitions[link]
                to_false = (score_false + from_false[0], score_true + from_true[0])
                to_true = (score_false + from_false[1], score_true + from_true[1])
                backpointers.append(
                    (to_false[1] > to_false[0], to_true[1] > to_true[0])
                )
                score_false = max(to_false)
                score_true = max(to_true)
            score_true += sum(map(self.weights.get, features, repeat(0.0)))
        labels = [score_true > score_false] if items else []
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit_crf(
    sequences: Sequence[tuple[Sequence[Item], Sequence[bool]]], num_link_types: int
) -> LinearChainCRF:
    """Maximize the likelihood of labeled, non-empty sequences. They are padded to the longest, so keep them short."""
    shape = (max((len(items) for items, _ in sequences), default=1), len(sequences))
    mask = np.zeros(shape, bool)
    labels = np.zeros(shape, np.intp)
    links = np.zeros(shape, np.intp)
    vocabulary: dict[str, int] = {}
    flat_indices, feature_ids = [], []
    for seq_index, (items, targets) in enumerate(sequences):
        mask[: len(items), seq_index], labels[: len(items), seq_index] = True, targets
        for position, item in enumerate(items):
            links[position, seq_index] = item.link
            flat_indices += [position * len(sequences) + seq_index] * len(item.features)
            feature_ids += [
                vocabulary.setdefault(name, len(vocabulary)) for name in item.features
            ]
    flat_indices, feature_ids = np.array(flat_indices, np.intp), np.array(
        feature_ids, np.intp
    )
    link_masks = np.stack(
        [mask[1:] & (links[1:] == link) for link in range(num_link_types)]
    ).astype(np.float64)
    observed_pairs = np.eye(4)[2 * labels[:-1] + labels[1:]].reshape(
        shape[0] - 1, shape[1], 2, 2
    )
    weights = np.zeros(len(vocabulary))
    transitions = np.zeros((num_link_types, 2, 2))

    def compute_gradients() -> list[np.ndarray]:
        scores = np.bincount(flat_indices, weights[feature_ids], mask.size).reshape(
            shape
        )
        # Padding has zero emission and transition scores, so it does not affect the marginals of real items.
        unary, pairwise = _compute_marginals(
            scores, transitions[links[1:]] * mask[1:, :, None, None]
        )
        return [
            np.bincount(
                feature_ids, (unary - labels).ravel()[flat_indices], len(weights)
            )
            + WEIGHT_DECAY * weights,
            np.tensordot(link_masks, pairwise - observed_pairs)
            + WEIGHT_DECAY * transitions,
        ]

    optimize_with_adam(
        [weights, transitions], compute_gradients, TRAINING_STEPS, LEARNING_RATE
    )
    return LinearChainCRF(dict(zip(vocabulary, weights.tolist())), transitions.tolist())


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute positive-label marginals per item and pairwise marginals per link using forward-backward."""
    emissions = np.exp(np.stack([-scores / 2, scores / 2], axis=-1))
    potentials = np.exp(transitions) * emissions[1:, :, None, :]
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for position, potential in enumerate(potentials):
        forward[position + 1] = _normalize(
            np.einsum("ci,cij->cj", forward[position], potential), -1
        )
    for position in reversed(range(len(potentials))):
        backward[position] = _normalize(
            np.einsum("cij,cj->ci", potentials[position], backward[position + 1]), -1
        )
    pairwise = forward[:-1, :, :, None] * potentials * backward[1:, :, None, :]
    return _normalize(forward * backward, -1)[..., 1], _normalize(pairwise, (-2, -1))


def _normalize(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
