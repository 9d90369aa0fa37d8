"""A smoothed n-gram model as a weighted automaton with failure arcs.

A state is a history of fewer words than the model's order. Each n-gram of the training text is an
arc from its history. A word without an arc follows the failure arc to the next shorter history and
incurs the backoff weight (Allauzen, Mohri and Roark, 2003).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillwise.llm.batches import run_indices_and_offsets

_ROOT_STATE = 0
_SEGMENT_LENGTH = 128


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002): a Dirichlet prior, then fixed interpolation.

    The words observed after a history get at most ``trust`` of the probability mass, and half of
    that when the history's count equals ``prior``. The rest backs off to the next shorter history.
    """

    prior: float = 10.0
    trust: float = 0.7

    def __post_init__(self):
        if self.prior <= 0 or not 0 <= self.trust < 1:
            raise ValueError("prior must be positive, and trust from 0 to below 1")

    def per_sighting(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass per occurrence of a word, given its history's count."""
        return self.trust / (history_counts + self.prior)

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the backoff weight, the probability mass reserved for the shorter history."""
        return 1 - history_counts * self.per_sighting(history_counts)


class NgramTable(NamedTuple):
    """The n-grams of a single order above 1, with their training counts in ``seen``.

    ``history`` and ``suffix`` are the n-gram without its last and its first word respectively, as
    indices into the (n-1)-grams. A unigram's index is its symbol.
    """

    history: np.ndarray
    suffix: np.ndarray
    symbol: np.ndarray
    seen: np.ndarray


class BackoffAutomaton:
    """A backoff automaton built from unigram counts and probabilities and higher-order n-grams."""

    def __init__(
        self,
        counts: np.ndarray,
        probabilities: np.ndarray,
        ngram_tables: Sequence[NgramTable],
        smoothing: Smoothing,
    ):
        self._symbols = len(counts)
        self._memory = len(ngram_tables)
        # The root has an arc for every word, so backoff always terminates there.
        backoff_states = np.full(len(counts), _ROOT_STATE)
        state_offset = 1
        states = (
            state_offset + np.arange(len(counts)) if ngram_tables else backoff_states
        )
        arcs = [(np.arange(len(counts)), states, probabilities)]
        failure_arcs = [([_ROOT_STATE], [1.0])]

        for order, (history, suffix, symbol, ngram_counts) in enumerate(
            ngram_tables, 2
        ):
            backoff = smoothing.backoff(counts)
            failure_arcs.append((backoff_states, backoff))
            discounted_probs = ngram_counts * smoothing.per_sighting(counts)[history]
            probabilities = discounted_probs + backoff[history] * probabilities[suffix]
            arc_keys = states[history] * self._symbols + symbol
            backoff_states = states[suffix]
            state_offset += len(counts)
            states = (
                state_offset + np.arange(len(ngram_counts))
                if order <= len(ngram_tables)
                else backoff_states
            )
            observed = np.flatnonzero(ngram_counts)
            arcs.append((arc_keys[observed], states[observed], probabilities[observed]))
            counts = ngram_counts

        arc_keys, self._targets, weights = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(arc_keys)
        self._failure_targets, failure_weights = map(np.concatenate, zip(*failure_arcs))
        self._weights = np.log10(weights)
        self._failure_weights = np.log10(failure_weights)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one symbol per state and return the next states and log10 probabilities."""
        states, log_probs = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_keys = states[pending] * self._symbols + symbols[pending]
            arc_idx = self._arcs.get_indexer(arc_keys)
            has_arc = arc_idx >= 0
            matched = pending[has_arc]
            arc_idx = arc_idx[has_arc]
            pending = pending[~has_arc]
            log_probs[matched] += self._weights[arc_idx]
            states[matched] = self._targets[arc_idx]
            log_probs[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return states, log_probs

    def score(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text delimited by ``offsets``, given its first symbol.

        All texts are scored left to right in lockstep, with long ones split into parallel segments.
        A state depends only on the last few words, which each segment first reads without scoring.
        """
        text_idx, segment_idx = run_indices_and_offsets(
            -(-(np.diff(offsets) - 1) // _SEGMENT_LENGTH)
        )
        starts = offsets[text_idx] + 1 + segment_idx * _SEGMENT_LENGTH
        min_pos = offsets[text_idx] - starts
        end_pos = np.minimum(offsets[text_idx + 1] - starts, _SEGMENT_LENGTH)
        states = np.full(len(text_idx), _ROOT_STATE)
        totals = np.zeros(len(text_idx))
        for pos in range(-self._memory, end_pos.max(initial=0)):
            active = np.flatnonzero((min_pos <= pos) & (pos < end_pos))
            states[active], log_probs = self.step(
                states[active], symbols[starts[active] + pos]
            )
            if pos >= 0:
                totals[active] += log_probs
        return np.bincount(text_idx, totals, len(offsets) - 1)
