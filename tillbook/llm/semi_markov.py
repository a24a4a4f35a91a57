"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation splits a token sequence into labelled segments. Label 0 is "outside": its segments are single tokens
with score 0. All other segments are scored from span-level features, and each transition between adjacent labels
also has a score. Entities have at most ``MAX_SEGMENT_TOKENS`` tokens, so inference is linear in sequence length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

OUTSIDE_LABEL = 0
MAX_SEGMENT_TOKENS = 8
NUM_FEATURES = 2**16

_EPOCHS = 5
_BATCH = 64
_LEARNING_RATE = 0.3
_ROUNDING = 1e-4

# (start token index, length in tokens, label)
Segment = tuple[int, int, int]


class Lattice(NamedTuple):
    """Candidate segments over a sequence of ``size`` tokens, each with the same number of feature indices."""

    size: int
    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def _label_sequence(entities: Sequence[Segment], size: int) -> list[int]:
    """Return the label of every segment in order, prefixed with the outside label as the start state."""
    path, position = [OUTSIDE_LABEL], 0
    for start, length, label in sorted(entities):
        path += [OUTSIDE_LABEL] * (start - position) + [label]
        position = start + length
    return path + [OUTSIDE_LABEL] * (size - position)


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with the forward-backward algorithm.

    ``scores`` and the marginals are indexed by [sequence, start, length - 1, label].
    """
    batch_size, size, _, num_labels = scores.shape
    segment_potentials = np.exp(scores)
    transition_potentials = np.exp(transitions)
    forward, backward = np.zeros(
        (2, batch_size, size + MAX_SEGMENT_TOKENS + 1, num_labels)
    )
    forward[:, 0, OUTSIDE_LABEL] = backward[:, size] = 1
    for start in range(size):
        forward[:, start + 1 : start + 1 + MAX_SEGMENT_TOKENS] += (
            forward[:, start] @ transition_potentials
        )[:, None] * segment_potentials[:, start]
    for start in reversed(range(size)):
        segment_potentials[:, start] *= backward[
            :, start + 1 : start + 1 + MAX_SEGMENT_TOKENS
        ]
        backward[:, start] = (
            segment_potentials[:, start].sum(axis=1) @ transition_potentials.T
        )
    scaled_forward = forward[:, :size] / backward[:, :1, OUTSIDE_LABEL, None]
    return (scaled_forward @ transition_potentials)[
        :, :, None
    ] * segment_potentials, transition_potentials * np.einsum(
        "rsa,rsb->ab", scaled_forward, segment_potentials.sum(axis=2)
    )


@dataclass(frozen=True)
class SemiMarkovCrf:
    """Semi-Markov CRF with parameters ``weights`` [feature index, label] and ``transitions`` [label, next label]."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, lattices: Sequence[Lattice]) -> np.ndarray:
        """Return scores [sequence, start, length - 1, label], padding each sequence with at least one outside token."""
        size = max(lattice.size for lattice in lattices) + 1
        scores = np.full(
            (len(lattices), size, MAX_SEGMENT_TOKENS, len(self.transitions)), -np.inf
        )
        for row, (_, starts, lengths, features) in zip(scores, lattices):
            for offset in range(0, len(starts), 1024):
                chunk = slice(offset, offset + 1024)
                row[starts[chunk], lengths[chunk] - 1] = self.weights[
                    features[chunk]
                ].sum(axis=1)
        scores[..., OUTSIDE_LABEL] = -np.inf
        scores[:, :, 0, OUTSIDE_LABEL] = 0
        return scores

    def _contenders(self, lattice: Lattice) -> np.ndarray:
        """Return a mask of the candidates that could appear in an optimal segmentation.

        A candidate is pruned if labelling its tokens as outside scores higher for any of its own and adjacent labels.
        """
        transitions = self.transitions
        max_gains = (transitions - transitions[:, OUTSIDE_LABEL, None]).max(axis=0) + (
            transitions - transitions[OUTSIDE_LABEL]
        ).max(axis=1)
        max_gains[OUTSIDE_LABEL] = -np.inf
        upper_bounds = (self.weights[lattice.features].sum(axis=1) + max_gains).max(
            axis=1
        )
        return (
            upper_bounds
            >= (lattice.lengths - 1) * transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
            - _ROUNDING
        )

    def decode(self, lattice: Lattice) -> list[Segment]:
        """Return the entities of the highest-scoring segmentation, predicting boundaries and labels jointly."""
        candidate_mask = self._contenders(lattice)
        if not candidate_mask.any():
            return []
        starts = lattice.starts[candidate_mask]
        lengths = lattice.lengths[candidate_mask]
        # Tokens not covered by a remaining candidate are always outside, so collapse each such run to its first token.
        positions = np.unique(
            starts[:, None]
            + np.minimum(np.arange(MAX_SEGMENT_TOKENS + 1), lengths[:, None])
        )
        pruned_lattice = Lattice(
            len(positions) - 1,
            positions.searchsorted(starts),
            lengths,
            lattice.features[candidate_mask],
        )
        return [
            (int(positions[start]), length, label)
            for start, length, label in self.viterbi(pruned_lattice)
        ]

    def viterbi(self, lattice: Lattice) -> list[Segment]:
        """Run Viterbi over every token without pruning, returning the same entities as ``decode``."""
        scores = self.scores([lattice])[0]
        best_scores = np.full(
            (len(scores) + MAX_SEGMENT_TOKENS + 1, len(self.transitions)), -np.inf
        )
        best_scores[0, OUTSIDE_LABEL] = 0
        for start, segment_scores in enumerate(scores):
            segment_scores += (best_scores[start, :, None] + self.transitions).max(
                axis=0
            )
            end_scores = best_scores[start + 1 : start + 1 + MAX_SEGMENT_TOKENS]
            np.maximum(end_scores, segment_scores, out=end_scores)

        entities, end, label = [], len(scores), OUTSIDE_LABEL
        while end:
            length = 1
            if label != OUTSIDE_LABEL:
                length = max(
                    range(1, min(MAX_SEGMENT_TOKENS, end) + 1),
                    key=lambda n: scores[end - n, n - 1, label],
                )
                entities.append((end - length, length, label))
            end -= length
            label = int((best_scores[end] + self.transitions[:, label]).argmax())
        return entities[::-1]

    def _gradients(
        self, examples: Sequence[tuple[Lattice, Sequence[Segment]]]
    ) -> tuple[np.ndarray, ...]:
        """Return active feature indices and negative log-likelihood gradients for their weights and the transitions."""
        lattices = [lattice for lattice, _ in examples]
        segment_grads, transition_grads = compute_marginals(
            self.scores(lattices), self.transitions
        )
        for row, (_, entities) in zip(segment_grads, examples):
            for start, length, label in entities:
                row[start, length - 1, label] -= 1
            for transition in pairwise(_label_sequence(entities, len(row))):
                transition_grads[transition] -= 1
        candidate_grads = np.concatenate(
            [
                row[lattice.starts, lattice.lengths - 1]
                for row, lattice in zip(segment_grads, lattices)
            ]
        )
        feature_indices, inverse = np.unique(
            np.concatenate([lattice.features for lattice in lattices]),
            return_inverse=True,
        )
        grads_by_label = [
            np.bincount(inverse.ravel(), column.repeat(inverse.shape[1]))
            for column in candidate_grads.T
        ]
        return feature_indices, np.column_stack(grads_by_label), transition_grads

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[Lattice, Sequence[Segment]]], num_labels: int
    ) -> "SemiMarkovCrf":
        """Maximise the conditional likelihood of the labelled entities using mini-batch AdaGrad."""
        model = cls(
            np.zeros((NUM_FEATURES, num_labels), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        weight_accumulator = np.full_like(model.weights, 0.1)
        transition_accumulator = np.full_like(model.transitions, 0.1)
        rng = np.random.default_rng(0)
        for _ in range(_EPOCHS):
            for batch in batched(rng.permutation(len(examples)), _BATCH):
                feature_indices, weight_grads, transition_grads = model._gradients(
                    [examples[index] for index in batch]
                )
                weight_accumulator[feature_indices] += weight_grads**2
                transition_accumulator += transition_grads**2
                model.weights[feature_indices] -= (
                    _LEARNING_RATE
                    * weight_grads
                    / np.sqrt(weight_accumulator[feature_indices])
                )
                model.transitions[:] -= (
                    _LEARNING_RATE * transition_grads / np.sqrt(transition_accumulator)
                )
        return model
