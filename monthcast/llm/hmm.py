"""Forward-backward recursions for a hidden Markov model, vectorised across a batch of sequences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Additive smoothing for the expected counts, so that no sequence has zero probability.
_PRIOR_COUNT = 0.5


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities ``start[state]``, ``transitions[from, to]`` and ``emissions[state, symbol]``.

    Expected counts are stored as one matrix with a row per state: its start count, then its transition counts, then
    its emission counts.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Build a model from expected counts (the Baum-Welch M-step)."""
        start, *tables = np.split(
            counts + _PRIOR_COUNT / len(counts), [1, 1 + len(counts)], axis=1
        )
        return cls(
            start.ravel() / start.sum(),
            *(table / table.sum(1, keepdims=True) for table in tables)
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        order = np.argsort(-np.diff(offsets))
        scales = np.ones(len(symbols))
        for positions, _, _, scale in self._forward(
            symbols, offsets[order], np.diff(offsets)[order]
        ):
            scales[positions] = scale
        return np.add.reduceat(np.log10(scales), offsets[:-1])

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute expected counts with a forward pass followed by backward smoothing (the Baum-Welch E-step)."""
        order = np.argsort(-np.diff(offsets))
        steps = list(self._forward(symbols, offsets[order], np.diff(offsets)[order]))
        transition_weights = np.zeros_like(self.transitions)
        for (_, _, prev_belief, _), (_, predicted, next_belief, _) in zip(
            steps[-2::-1], steps[:0:-1], strict=True
        ):
            smoothing_ratio = next_belief / predicted
            active_belief = prev_belief[:, : next_belief.shape[1]]
            transition_weights += active_belief @ smoothing_ratio.T
            active_belief *= self.transitions @ smoothing_ratio

        observations = symbols[
            np.concatenate([positions for positions, *_ in steps])
        ].astype(np.int64)
        posteriors = np.hstack([belief for _, _, belief, _ in steps])
        emission_counts = [
            np.bincount(observations, posterior, self.emissions.shape[1])
            for posterior in posteriors
        ]
        return np.column_stack(
            [
                posteriors[:, : len(order)].sum(axis=1),
                transition_weights * self.transitions,
                emission_counts,
            ]
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the positions read, the predicted and filtered beliefs, and the symbol probabilities at each step.

        Sequences must be non-empty and sorted by descending length. Beliefs are scaled to sum to 1 to avoid underflow.
        """
        predicted = self.start[:, None]
        transitions_t = self.transitions.T.copy()
        for step, active_count in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            positions = starts[:active_count] + step
            predicted = predicted[:, :active_count]
            belief = self.emissions.take(symbols[positions], axis=1)
            belief *= predicted
            scale = np.add.reduce(belief)
            belief /= scale
            yield positions, predicted, belief, scale
            predicted = transitions_t @ belief
