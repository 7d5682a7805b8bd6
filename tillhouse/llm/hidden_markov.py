"""The scaled forward-backward algorithm for hidden Markov models, following Rabiner (1989).

Sequences are processed in batches, so each time step is a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import iter_bounded_slices

# The backward pass keeps the forward values for this many positions in memory at once.
_POSITIONS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities ``start[state]``, ``transition[from, to]`` and ``emission[state, symbol]``.

    Sequences are passed as a flat ``symbols`` array with per-sequence ``starts`` and ``lengths``.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, n_states: int, unigram_probs: np.ndarray, seed: int
    ) -> HiddenMarkovModel:
        """Create a model with strong self-transitions and randomly perturbed unigram emissions."""
        noise = np.random.default_rng(seed).exponential(
            size=(n_states, len(unigram_probs))
        )
        transition = 1 + 100 * n_states * np.eye(n_states)
        return cls(
            _normalize_weights(np.ones(n_states)),
            _normalize_weights(transition),
            _normalize_weights(unigram_probs * noise),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, emission_prior: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate a model from summed ``expected_counts``, smoothed to avoid zeros (M-step)."""
        start, transition, emission = np.split(counts, [1, 1 + len(counts)], axis=1)
        return cls(
            _normalize_weights(start.ravel() + 0.1),
            _normalize_weights(transition + 0.1),
            _normalize_weights(emission + emission_prior),
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        """The count matrix shape: one row per state of start, transition and emission counts."""
        n_states, n_symbols = self.emission.shape
        return n_states, 1 + n_states + n_symbols

    def log10_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalised over all state paths."""
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(order))
        for _, _, _, scale in self._forward(symbols, starts[order], lengths[order]):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the expected start, transition and emission counts for each state (E-step)."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        counts = np.zeros(self.counts_shape)
        for batch_slice in iter_bounded_slices(lengths, _POSITIONS_PER_BATCH):
            self._count_backward(
                list(self._forward(symbols, starts[batch_slice], lengths[batch_slice])),
                counts,
            )
        return counts

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (observed, emission_probs, alpha, scale) per step. Expects longest-first order."""
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        predicted = self.start[:, None]
        for position, n_active in enumerate(active_counts):
            observed = symbols[starts[:n_active] + position]
            emission_probs = self.emission.take(observed, axis=1)
            alpha = predicted[:, :n_active] * emission_probs
            scale = alpha.sum(axis=0)
            alpha /= scale
            predicted = self.transition.T @ alpha
            yield observed, emission_probs, alpha, scale

    def _count_backward(
        self, forward_steps: list[tuple[np.ndarray, ...]], counts: np.ndarray
    ) -> None:
        """Run the backward pass, converting alphas to posteriors in place and updating ``counts``."""
        start, transition, emission = np.split(counts, [1, 1 + len(counts)], axis=1)
        weighted_beta = np.empty((len(counts), 0))
        for _, emission_probs, alpha, scale in reversed(forward_steps):
            n_continuing = weighted_beta.shape[1]
            transition += self.transition * (alpha[:, :n_continuing] @ weighted_beta.T)
            beta = self.transition @ weighted_beta
            alpha[:, :n_continuing] *= beta
            weighted_beta = emission_probs / scale
            weighted_beta[:, :n_continuing] *= beta

        observed, _, posteriors, _ = zip(*forward_steps)
        start += posteriors[0].sum(axis=1, keepdims=True)
        symbols = np.concatenate(observed, dtype=np.intp)
        for row, weights in zip(emission, np.concatenate(posteriors, axis=1)):
            row += np.bincount(symbols, weights, len(row))


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
