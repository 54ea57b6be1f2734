"""A linear-chain conditional random field with two states (Lafferty, McCallum and Pereira, 2001).

A label sequence scores ``features @ weights`` at each position in state 1, plus ``transitions[a, b]`` for each
transition from state a to state b. Multiple sequences are concatenated and delimited by their offsets.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence using Viterbi decoding. True represents state 1."""
        emissions = (features @ self.weights).tolist()
        states = []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        for start, end in pairwise(np.unique(offsets).tolist()):
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                to_0 = (best_0 + trans_00, best_1 + trans_10)
                to_1 = (best_0 + trans_01, best_1 + trans_11)
                backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
                best_0, best_1 = max(to_0), max(to_1) + emission
            path = [best_1 > best_0]
            for prev_states in reversed(backpointers):
                path.append(prev_states[path[-1]])
            states += reversed(path)
        return np.array(states, bool)

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-position marginals for state 1 and expected transition counts using forward-backward."""
        emissions = np.column_stack((np.zeros(len(features)), features @ self.weights))
        lengths = np.diff(offsets)
        step_indices = [
            offsets[:-1][lengths > step] + step for step in range(1, lengths.max())
        ]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in step_indices:
            forward[idx] += np.logaddexp(
                *(forward[idx - 1, a, None] + self.transitions[a] for a in (0, 1))
            )
        for idx in reversed(step_indices):
            suffix_scores = emissions[idx] + backward[idx]
            backward[idx - 1] = np.logaddexp(
                *(suffix_scores[:, b, None] + self.transitions[:, b] for b in (0, 1))
            )
        state_scores = forward + backward
        log_partition = np.logaddexp(*state_scores.T)
        idx = _indices_with_predecessor(offsets)
        suffix_scores = emissions[idx] + backward[idx] - log_partition[idx, None]
        pair_marginals = np.exp(
            forward[idx - 1, :, None] + self.transitions + suffix_scores[:, None, :]
        )
        return np.exp(state_scores[:, 1] - log_partition), pair_marginals.sum(axis=0)

    def refined(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        epochs: int = 80,
        lr: float = 0.5,
    ) -> LinearChainCRF:
        """Fit a model to labelled sequences with AdaGrad, using a Gaussian prior centred on this model."""
        if not len(labels):
            return self
        idx = _indices_with_predecessor(offsets)
        observed = np.bincount(2 * labels[idx - 1] + labels[idx], minlength=4)
        prior = np.concatenate((self.weights, self.transitions.ravel()))
        model = self
        params = prior.copy()
        grad_sq_sum = np.full(len(prior), 1e-9)
        for _ in range(epochs):
            marginals, expected = model.expectations(features, offsets)
            grad = np.concatenate(
                ((labels - marginals) @ features, observed - expected.ravel())
            ) - (params - prior)
            grad_sq_sum += grad**2
            params = params + lr * grad / np.sqrt(grad_sq_sum)
            model = LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
        return model


def _indices_with_predecessor(offsets: np.ndarray) -> np.ndarray:
    has_predecessor = np.ones(offsets[-1] + 1, bool)
    has_predecessor[offsets] = False
    return np.flatnonzero(has_predecessor)
