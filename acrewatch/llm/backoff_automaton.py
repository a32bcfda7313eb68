"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

A state is a history of fewer than ``order`` tokens. An n-gram seen in training is an arc, weighted with its
log-probability. If a state has no arc for the next token, its failure arc drops the oldest token of the
history and applies the backoff weight, the probability mass reserved by smoothing. The root has an arc for
every token.

Texts are streams of token ids in which 0 marks the end of a document. That token also serves as the initial
history of the next document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from acrewatch.llm.arrays import GOLDEN_RATIO_64, mix64, numbered, lengths_to_offsets

END_TOKEN = 0
_ROOT = 0
_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Parameters for converting counts to probabilities that sum to 1 in every state.

    Unigrams use additive smoothing, ``(c + added) / (N + added * (V + 1))``, with one bucket for all
    out-of-vocabulary words. Given a history seen ``h`` times, a token has probability ``(c + m * p) / (h + m)``,
    where ``p`` is its lower-order probability and ``m = prior * sqrt(h + 1)``. As in Witten-Bell smoothing,
    ``m`` grows like the number of distinct continuations, but only raw counts are needed.
    """

    order: int = 2
    added: float = 0.1
    prior: float = 16.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.added <= 0 or self.prior <= 0:
            raise ValueError(
                "The order must be at least 1, and both smoothing weights positive"
            )

    def token_probabilities(
        self, counts: np.ndarray, num_tokens: int, vocab_size: int
    ) -> np.ndarray:
        return (counts + self.added) / (num_tokens + self.added * (vocab_size + 1))


class NGrams(NamedTuple):
    """The distinct n-grams of one order in a stream. ``history`` and ``shorter`` are prefix and suffix (n-1)-gram ids."""

    keys: np.ndarray
    history: np.ndarray
    token: np.ndarray
    shorter: np.ndarray
    ending_at: np.ndarray


def extract_ngrams(
    stream: np.ndarray, token_keys: np.ndarray, order: int
) -> list[NGrams]:
    """Extract n-grams of orders 1 through ``order``, with 64-bit keys that are stable across streams.

    ``ending_at`` holds the id of the n-gram ending at each position, or -1 if it would cross a document boundary.
    """
    token_ids = np.arange(len(token_keys))
    root = np.zeros(len(token_keys), np.int64)
    levels = [NGrams(token_keys, root, token_ids, root, stream)]
    positions = np.arange(len(stream))
    while len(levels) < order:
        prev_level = levels[-1]
        # Index -1 wraps to the final end token, which also serves as the history of the first document.
        if len(levels) > 1:
            positions = positions[
                (stream[positions - 1] != END_TOKEN)
                & (prev_level.ending_at[positions - 1] >= 0)
            ]
        ngram_ids, pairs = numbered(
            prev_level.ending_at[positions - 1].astype(np.int64) << 32
            | stream[positions]
        )
        history, token = pairs >> 32, pairs & 0xFFFFFFFF
        suffix_ids = np.empty(len(pairs), np.int32)
        ending_at = np.full(len(stream), -1, np.int32)
        suffix_ids[ngram_ids], ending_at[positions] = (
            prev_level.ending_at[positions],
            ngram_ids,
        )
        levels.append(
            NGrams(
                mix64(prev_level.keys[history] * GOLDEN_RATIO_64 + token_keys[token]),
                history,
                token,
                suffix_ids,
                ending_at,
            )
        )
    return levels


@dataclass(frozen=True)
class Automaton:
    """A backoff automaton with arcs indexed by state and token. All weights are base-10 logarithms."""

    order: int
    arcs: pd.Index
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    @staticmethod
    def _arc_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (states << 32 | tokens).view(np.uint64) * GOLDEN_RATIO_64

    @classmethod
    def build(
        cls,
        levels: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        prior: float,
    ) -> Automaton:
        """Build the part of the model needed for these n-grams from training counts and unigram probabilities."""
        # State ids of order k start at state_offsets[k]; order 0 is the root.
        state_offsets = lengths_to_offsets(
            np.array([1, *(len(level.keys) for level in levels[:-1])])
        )
        arcs = []
        weights = []
        targets = []
        failure_weights = [[0.0]]
        failure_targets = [[_ROOT]]
        probs = unigram_probs
        for order, (level, count) in enumerate(zip(levels, counts), start=1):
            if order > 1:
                history_counts = counts[order - 2]
                mass = prior * np.sqrt(history_counts + 1)
                probs = (count + mass[level.history] * probs[level.shorter]) / (
                    history_counts + mass
                )[level.history]
                failure_weights.append(np.log10(mass / (history_counts + mass)))
                failure_targets.append(
                    state_offsets[order - 2] + levels[order - 2].shorter
                )
            ngram_ids = np.flatnonzero((count > 0) | (order == 1))
            target = (
                state_offsets[order] + ngram_ids
                if order < len(levels)
                else state_offsets[order - 1] + level.shorter[ngram_ids]
            )
            if len(levels) > 1:
                target[level.token[ngram_ids] == END_TOKEN] = (
                    state_offsets[1] + END_TOKEN
                )
            arcs.append(
                cls._arc_keys(
                    state_offsets[order - 1] + level.history[ngram_ids],
                    level.token[ngram_ids],
                )
            )
            weights.append(np.log10(probs[ngram_ids]))
            targets.append(target)
        arcs, *tables = map(
            np.concatenate, (arcs, weights, targets, failure_weights, failure_targets)
        )
        return cls(len(levels), pd.Index(arcs), *tables)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and accumulated weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc_ids = self.arcs.get_indexer(
                self._arc_keys(states[pending], tokens[pending])
            )
            matched = pending[arc_ids >= 0]
            pending = pending[arc_ids < 0]
            arc_ids = arc_ids[arc_ids >= 0]
            weights[matched] += self.arc_weight[arc_ids]
            states[matched] = self.arc_target[arc_ids]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return states, weights

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Compute the log-probability of every token in one left-to-right pass.

        The stream is split into lanes that are processed in lockstep. A state depends on at most ``order - 1``
        tokens, so overlapping the lanes by that many puts each in the correct state at its first token.
        """
        overlap = self.order - 1
        num_lanes = -(-len(stream) // _LANE_TOKENS)
        padded = np.full(overlap + num_lanes * _LANE_TOKENS, END_TOKEN, np.int64)
        padded[overlap : overlap + len(stream)] = stream
        states = np.full(num_lanes, _ROOT)
        weights = np.empty((overlap + _LANE_TOKENS, num_lanes))
        for position in range(len(weights)):
            states, weights[position] = self.step(
                states, padded[position::_LANE_TOKENS][:num_lanes]
            )
        return weights[overlap:].T.ravel()[: len(stream)]
