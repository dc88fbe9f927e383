"""The forward-backward algorithm for a hidden Markov model, vectorized over a task's batch.

Sequences are sorted longest first and processed together, so each time step is one matrix product.
Scaling follows Rabiner, "A Tutorial on Hidden Markov Models" (1989).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Added to every symbol's count, split across states in proportion to overall state occupancy.
_EMISSION_PSEUDOCOUNT = 2.0
_TRANSITION_PSEUDOCOUNT = 0.01


@dataclass(frozen=True)
class Chain:
    """The parameters of a hidden Markov model.

    `initial` holds the start probabilities, `moves` the transition matrix [from, to], and
    `emissions` the emission matrix [symbol, state].
    """

    initial: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(cls, frequencies: np.ndarray, states: int, seed: int) -> "Chain":
        """Initialize a random model with paired states and rare transitions between pairs.

        Each pair quickly specializes in a language or topic, and its two states in word classes.
        """
        rng = np.random.default_rng(seed)
        pair_ids = np.arange(states) // 2
        transitions = np.where(pair_ids[:, None] == pair_ids, 1, 1e-3) * rng.uniform(
            0.1, 1, (states,) * 2
        )
        emissions = frequencies[:, None] * rng.uniform(
            0.5, 1.5, (len(frequencies), states)
        )
        return cls(
            np.full(states, 1 / states),
            _normalize(transitions, 1),
            _normalize(emissions, 0),
        )

    @classmethod
    def estimated(cls, counts: np.ndarray, frequencies: np.ndarray) -> "Chain":
        """Re-estimate the model from summed `expected_counts` (the Baum-Welch M-step).

        `counts` determines how a symbol is split across states, and `frequencies` how common it is.
        A symbol absent from the counted texts therefore keeps its overall frequency in every state.
        """
        emission_counts, transition_counts, initial_counts = np.split(
            counts, [len(frequencies), -1]
        )
        occupancy = _normalize(emission_counts.sum(axis=0) + _TRANSITION_PSEUDOCOUNT, 0)
        emissions = frequencies[:, None] * _normalize(
            emission_counts + _EMISSION_PSEUDOCOUNT * occupancy, 1
        )
        initial = _normalize(initial_counts[0] + _TRANSITION_PSEUDOCOUNT, 0)
        transitions = _normalize(transition_counts + _TRANSITION_PSEUDOCOUNT, 1)
        return cls(initial, transitions, _normalize(emissions, 0))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalized over all state paths."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        log_likelihoods = np.zeros(len(order))
        for _, _, scale in self._forward(symbols, offsets, order):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return stacked expected emission, transition and start counts, one column per state."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        steps = list(self._forward(symbols, offsets, order))
        transition_sums = np.zeros(self.moves.shape)
        weighted_beta = self.emissions[:0]
        transitions_transposed = np.ascontiguousarray(self.moves.T)
        for observations, alpha, scale in reversed(steps):
            num_continuing = len(weighted_beta)
            transition_sums += alpha[:num_continuing].T @ weighted_beta
            beta = weighted_beta @ transitions_transposed
            alpha[:num_continuing] *= beta
            weighted_beta = self.emissions.take(observations, axis=0) / scale[:, None]
            weighted_beta[:num_continuing] *= beta
        observations = np.concatenate([step[0] for step in steps]).astype(np.intp)
        posterior = np.empty(
            (len(self.initial), len(observations)), self.emissions.dtype
        )
        np.concatenate([step[1].T for step in steps], axis=1, out=posterior)
        emission_counts = [
            np.bincount(observations, weights, len(self.emissions))
            for weights in posterior
        ]
        return np.vstack(
            [
                np.stack(emission_counts, axis=1),
                transition_sums * self.moves,
                steps[0][1].sum(axis=0),
            ]
        )

    def in_single_precision(self) -> "Chain":
        return Chain(*(probs.astype(np.float32) for probs in vars(self).values()))

    def _forward(
        self, symbols: np.ndarray, offsets: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's symbols, forward probabilities and scale factors for active sequences.

        A scale factor is the probability of the symbol given the preceding ones.
        """
        starts = offsets[:-1][order]
        lengths = np.diff(offsets)[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        prior = np.tile(self.initial, (len(order), 1))
        ones = np.ones_like(self.initial)
        for step, num_active in enumerate(active_counts.tolist()):
            observations = symbols[starts[:num_active] + step]
            alpha = self.emissions.take(observations, axis=0)
            alpha *= prior[:num_active]
            scale = alpha @ ones
            alpha /= scale[:, None]
            prior = alpha @ self.moves
            yield observations, alpha, scale


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
