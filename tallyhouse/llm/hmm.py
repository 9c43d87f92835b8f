"""Batched, scaled forward-backward algorithm for hidden Markov models.

Sequences are sorted by length and processed together, so each time step is one small matrix
multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: `start[state]`, `transitions[state, next]`, `emissions[symbol, state]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @property
    def counts_shape(self) -> tuple[int, int]:
        """The shape of the vertically stacked start, transition and emission counts."""
        n_symbols, n_states = self.emissions.shape
        return 1 + n_states + n_symbols, n_states

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        order, packed_symbols, step_offsets = _pack_sequences(symbols, offsets)
        totals = np.zeros(len(order))
        for _, scales in self._forward(packed_symbols, step_offsets):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(order)]

    def add_expected_counts(
        self, counts: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Run the Baum-Welch E-step, adding the expected counts to `counts` in place."""
        start_counts, transition_counts, emission_counts = split_counts(counts)
        _, packed_symbols, step_offsets = _pack_sequences(symbols, offsets)
        forward_steps = list(self._forward(packed_symbols, step_offsets))
        occupancy = np.empty((len(self.start), len(packed_symbols)))
        next_message = np.empty((0, len(self.start)))
        for start, end in reversed(list(pairwise(step_offsets))):
            forward, scales = forward_steps.pop()
            backward = np.ones_like(forward)
            backward[: len(next_message)] = next_message @ self.transitions.T
            transition_counts += self.transitions * (
                forward[: len(next_message)].T @ next_message
            )
            occupancy[:, start:end] = (forward * backward).T
            next_message = (
                backward
                * self.emissions.take(packed_symbols[start:end], axis=0)
                / scales[:, None]
            )
        start_counts += occupancy[:, : step_offsets[1]].sum(axis=1)
        for state, weights in enumerate(occupancy):
            emission_counts[:, state] += np.bincount(
                packed_symbols, weights, len(emission_counts)
            )

    def _forward(
        self, packed_symbols: np.ndarray, step_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the normalized forward probabilities and scaling factors for each time step.

        A scaling factor is the probability of the current symbol given the preceding symbols.
        """
        predicted = self.start[None, :]
        ones = np.ones(len(self.start))
        for start, end in pairwise(step_offsets.tolist()):
            forward = self.emissions.take(packed_symbols[start:end], axis=0)
            forward *= predicted[: end - start]
            scales = forward @ ones
            forward /= scales[:, None]
            yield forward, scales
            predicted = forward @ self.transitions


def split_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the start, transition and emission counts."""
    n_states = counts.shape[1]
    return counts[0], counts[1 : 1 + n_states], counts[1 + n_states :]


def _pack_sequences(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack sequences in time-major order, longest first.

    Return the sort order, the packed symbols and the offsets of the time steps.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    positions = offsets[order][concat_ranges(0, batch_sizes)] + offsets_to_row_indices(
        step_offsets
    )
    return order, symbols[positions].astype(np.intp), step_offsets
