"""Hidden Markov model forward-backward recursions (Rabiner, 1989), vectorized over batches of sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from starmart.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums


class _PackedSequences:
    """Non-empty sequences packed in time-major order: all first symbols, then all second symbols, and so on.

    Sequences are sorted by descending length, so those active at a time step are a prefix of those active at the
    previous step. `places` maps each input position to its packed index.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.bounds = lengths_to_offsets(active_counts)
        self.places = self.bounds[concat_ranges(0, lengths)] + np.repeat(ranks, lengths)
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by `initial[state]`, `transitions[from, to]` and `emissions[symbol, state]` probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def near_unigram(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Create an initial model with high self-transition probabilities and randomly perturbed unigram emissions."""
        emissions = frequencies[:, None] * np.random.default_rng(seed).gamma(
            2.0, size=(len(frequencies), num_states)
        )
        transitions = 0.99 * np.eye(num_states) + 0.01 / num_states
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray, prior_weight: float
    ) -> HiddenMarkovModel:
        """Run the M-step, smoothing each state's emissions with `prior_weight * frequencies` pseudocounts."""
        num_states = counts.shape[1]
        emissions = counts[: -num_states - 1] + prior_weight * frequencies[:, None]
        state_probs = counts[-num_states - 1 :] + 1 / num_states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        return cls(state_probs[-1], state_probs[:-1], emissions / emissions.sum(axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence over all state paths.

        The forward variables are scaled to sum to 1 at each step, which prevents underflow at any sequence
        length. The likelihood is the product of the scaling factors.
        """
        packed = _PackedSequences(symbols, offsets)
        scales = np.empty(len(symbols))
        for step_slice, _, _, scale in self._forward(packed):
            scales[step_slice] = scale
        return segment_sums(np.log10(scales)[packed.places], offsets)

    def add_expected_counts(
        self, counts: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Run the E-step, accumulating into `counts` in place.

        `counts` has one emission row per symbol, then one transition row per source state, then an initial-state row.
        """
        packed = _PackedSequences(symbols, offsets)
        num_states = len(self.initial)
        model = self._in_single_precision
        posteriors = np.empty((num_states, len(symbols)), np.float32)
        transition_sums = np.zeros((num_states, num_states))
        weighted_backward = posteriors[:, :0]
        for step_slice, forward, emission_probs, scale in reversed(
            list(model._forward(packed))
        ):
            continuing = slice(weighted_backward.shape[1])
            backward = model.transitions @ weighted_backward
            transition_sums += forward[:, continuing] @ weighted_backward.T
            forward[:, continuing] *= backward
            posteriors[:, step_slice] = forward
            weighted_backward = emission_probs / scale
            weighted_backward[:, continuing] *= backward

        for state, weights in enumerate(posteriors):
            counts[:, state] += np.bincount(packed.symbols, weights, len(counts))
        counts[-num_states - 1 : -1] += transition_sums * self.transitions
        counts[-1] += posteriors[:, : packed.bounds[1]].sum(axis=1)

    @cached_property
    def _in_single_precision(self) -> HiddenMarkovModel:
        return HiddenMarkovModel(
            *(np.ascontiguousarray(param, np.float32) for param in astuple(self))
        )

    def _forward(
        self, packed: _PackedSequences
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each time step's slice, scaled forward variables, emission probabilities and scaling factors.

        The forward variables and emission probabilities have one row per state.
        """
        predicted = self.initial[:, None]
        for start, stop in pairwise(packed.bounds):
            emission_probs = self.emissions.take(
                packed.symbols[start:stop], axis=0
            ).T.copy()
            forward = emission_probs * predicted[:, : stop - start]
            scale = forward.sum(axis=0)
            forward /= scale
            predicted = self.transitions.T @ forward
            yield slice(start, stop), forward, emission_probs, scale
