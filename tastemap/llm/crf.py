"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

N_LINK_TYPES = 3


class FeatureSequence(NamedTuple):
    """Each position's feature names and the type of its link to the previous position (less than ``N_LINK_TYPES``)."""

    features: list[list[str]]
    links: list[int]


@dataclass(frozen=True)
class Crf:
    """A CRF with feature ``weights`` for label 1 and ``transitions`` indexed by link type, previous label and label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def viterbi(self, sequence: FeatureSequence) -> list[int]:
        """Return the most probable label sequence, breaking ties in favour of 0."""
        scores, backpointers = None, []
        for features, link in zip(*sequence):
            emission = sum([self.weights.get(name, 0.0) for name in features])
            if scores is None:
                scores = 0.0, emission
                continue
            from_0, from_1 = self.transitions[link]
            to_0 = (scores[0] + from_0[0], scores[1] + from_1[0])
            to_1 = (scores[0] + from_0[1], scores[1] + from_1[1])
            backpointers.append((int(to_0[1] > to_0[0]), int(to_1[1] > to_1[0])))
            scores = max(to_0), max(to_1) + emission
        labels = [] if scores is None else [int(scores[1] > scores[0])]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


class CrfLogLikelihood:
    """The log-likelihood of labelled sequences, vectorized over the whole batch.

    Sequences are concatenated into one array, and ``steps[t]`` indexes the t-th position of every
    sequence that has one, so the forward and backward passes take one array operation per step.
    """

    def __init__(
        self, sequences: Sequence[FeatureSequence], labels: Sequence[Sequence[int]]
    ):
        positions = [
            features for sequence in sequences for features in sequence.features
        ]
        self.names = sorted({name for features in positions for name in features})
        feature_index = {name: index for index, name in enumerate(self.names)}
        self.features = np.array(
            [feature_index[name] for features in positions for name in features],
            np.int64,
        )
        self.owners = np.repeat(
            np.arange(len(positions)), np.array(list(map(len, positions)), np.int64)
        )
        self.links = np.array(
            [link for sequence in sequences for link in sequence.links], np.int64
        )
        self.labels = np.array(
            [label for sequence_labels in labels for label in sequence_labels], np.int64
        )
        lengths = np.array(
            [len(sequence_labels) for sequence_labels in labels if sequence_labels],
            np.int64,
        )
        self.lasts = np.cumsum(lengths) - 1
        self.steps = [
            (self.lasts - lengths + 1 + step)[lengths > step]
            for step in range(lengths.max(initial=0))
        ]
        self.chain_of = np.repeat(np.arange(len(lengths)), lengths)
        self.n_parameters = len(self.names) + 4 * N_LINK_TYPES

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(self.names)], parameters[len(self.names) :].reshape(
            N_LINK_TYPES, 2, 2
        )

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the gradient: observed minus expected counts of features and transitions."""
        weights, transitions = self.split(parameters)
        emissions = np.zeros((len(self.labels), 2))
        emissions[:, 1] = np.bincount(
            self.owners, weights[self.features], len(self.labels)
        )
        edge_scores = transitions[self.links] + emissions[:, None, :]

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for step in self.steps[1:]:
            forward[step] = np.logaddexp.reduce(
                forward[step - 1, :, None] + edge_scores[step], axis=1
            )
        for step in reversed(self.steps[1:]):
            backward[step - 1] = np.logaddexp.reduce(
                edge_scores[step] + backward[step, None, :], axis=2
            )
        backward -= np.logaddexp.reduce(forward[self.lasts], axis=1)[
            self.chain_of, None
        ]

        residuals = self.labels - np.exp(forward[:, 1] + backward[:, 1])
        linked = np.flatnonzero(np.diff(self.chain_of) == 0) + 1
        pair_residuals = -np.exp(
            forward[linked - 1, :, None]
            + edge_scores[linked]
            + backward[linked, None, :]
        )
        pair_residuals[
            np.arange(len(linked)), self.labels[linked - 1], self.labels[linked]
        ] += 1
        transition_grads = [
            pair_residuals[self.links[linked] == link].sum(axis=0)
            for link in range(N_LINK_TYPES)
        ]
        return np.concatenate(
            [
                np.bincount(self.features, residuals[self.owners], len(weights)),
                np.ravel(transition_grads),
            ]
        )


def fit_crf(
    sequences: Sequence[FeatureSequence],
    labels: Sequence[Sequence[int]],
    l2: float = 0.1,
    n_steps: int = 100,
    learning_rate: float = 0.3,
) -> Crf:
    """Maximize the L2-regularized log-likelihood with Adam, starting from zero weights.

    With no training sequences, the model always predicts 0.
    """
    likelihood = CrfLogLikelihood(sequences, labels)
    parameters, first_moment, second_moment = np.zeros((3, likelihood.n_parameters))
    for step in range(1, n_steps + 1):
        gradient = likelihood.gradient(parameters) - l2 * parameters
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        parameters += learning_rate * (1 - step / n_steps) * direction
    weights, transitions = likelihood.split(parameters)
    return Crf(dict(zip(likelihood.names, weights.tolist())), transitions.tolist())
