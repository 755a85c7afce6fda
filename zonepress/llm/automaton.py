"""Generalised suffix automaton (Blumer et al., 1985) that accepts every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from zonepress.llm.arrays import find, counts_to_group_ids, concat_ranges

ROOT_STATE = 0
# Long runs are split into lanes that advance in lockstep, so each step vectorises over many elements.
LANE_LENGTH = 128


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton stored as flat arrays, with at most two states and three transitions per input symbol.

    ``moves`` holds the sorted transition keys (``state << 32 | symbol``), ``targets`` their target states and ``links``
    the suffix links. A state represents the suffixes of one substring whose length is greater than
    ``lengths[links[state]]`` and at most ``lengths[state]``.
    """

    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[Iterable[int]]) -> SuffixAutomaton:
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = ROOT_STATE
            for symbol in sequence:
                state = builder.extend(state, symbol)
        keys = np.fromiter(
            (
                state << 32 | symbol
                for state, edges in enumerate(builder.out)
                for symbol in edges
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for edges in builder.out for target in edges.values()), np.int32
        )
        order = np.argsort(keys)
        links = np.array(builder.links, np.int32).clip(min=ROOT_STATE)
        return cls(
            keys[order], targets[order], links, np.array(builder.lengths, np.int32)
        )

    def longest_matches(
        self, symbols: np.ndarray, run_starts: np.ndarray, run_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Scan runs of symbols and return the state and length of the longest match ending at each position.

        Every lane starts at the root state. A second pass extends matches that cross a lane boundary until they end,
        so each symbol is read at most twice regardless of match length.
        """
        states = np.zeros(len(symbols), np.int64)
        lengths = np.zeros(len(symbols), np.int64)
        if not len(self.moves):
            return states, lengths
        n_lanes = -(-run_lengths // LANE_LENGTH)
        run_ids = counts_to_group_ids(n_lanes)
        lane_offsets = concat_ranges(0, n_lanes) * LANE_LENGTH
        pos = starts = run_starts[run_ids] + lane_offsets
        end = ends = np.minimum(
            starts + LANE_LENGTH, (run_starts + run_lengths)[run_ids]
        )
        state = length = np.zeros(len(starts), np.int64)
        while len(pos):
            index, has_transition = find(self.moves, state << 32 | symbols[pos])
            consumed = has_transition | (state == ROOT_STATE)
            state = np.where(
                has_transition, self.targets[index], self.links[state]
            ).astype(np.int64)
            length = np.where(has_transition, length + 1, self.lengths[state])
            states[pos], lengths[pos] = state, length
            active = pos + consumed < end
            pos = (pos + consumed)[active]
            end = end[active]
            state = state[active]
            length = length[active]
        for lane in map(
            range, starts[lane_offsets > 0].tolist(), ends[lane_offsets > 0].tolist()
        ):
            for pos in lane:
                state, length = self._read(
                    states.item(pos - 1), lengths.item(pos - 1), symbols.item(pos)
                )
                if length == lengths.item(pos):
                    break
                states[pos], lengths[pos] = state, length
        return states, lengths

    def _read(self, state: int, length: int, symbol: int) -> tuple[int, int]:
        """Consume one symbol and return the state and length of the resulting longest match."""
        while True:
            key = state << 32 | symbol
            index = self.moves.searchsorted(key)
            if index < len(self.moves) and self.moves.item(index) == key:
                return self.targets.item(index), length + 1
            if state == ROOT_STATE:
                return ROOT_STATE, 0
            state = self.links.item(state)
            length = self.lengths.item(state)

    def shortened(self, length: int) -> np.ndarray:
        """Map each state to the state of its suffix of ``length`` symbols, or to itself if it is shorter."""
        states = np.where(
            self.lengths[self.links] >= length,
            self.links,
            np.arange(len(self.links), dtype=np.int32),
        )
        while (states[states] != states).any():
            states = states[states]
        return states


class _AutomatonBuilder:
    def __init__(self):
        self.out = [{}]
        self.links = [-1]
        self.lengths = [0]

    def extend(self, state: int, symbol: int) -> int:
        """Append a symbol to the sequence ending in ``state`` and return the resulting state."""
        if symbol in self.out[state]:
            return self._follow(state, symbol)
        new_state = self._add({}, ROOT_STATE, self.lengths[state] + 1)
        while state >= 0 and symbol not in self.out[state]:
            self.out[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._follow(state, symbol)
        return new_state

    def _follow(self, state: int, symbol: int) -> int:
        """Return a transition's target state, cloning it first if it also represents longer substrings."""
        target = self.out[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self.links[target] = self._add(
            dict(self.out[target]), self.links[target], self.lengths[state] + 1
        )
        while state >= 0 and self.out[state].get(symbol) == target:
            self.out[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.out.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.out) - 1
