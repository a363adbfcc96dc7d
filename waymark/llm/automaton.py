"""An Aho-Corasick automaton over integer symbols, stored in flat arrays that are cheap to broadcast.

See Aho and Corasick, "Efficient String Matching" (1975). Each state takes 16 bytes regardless of
alphabet size, so whole words can be used as symbols. Negative symbols never match any pattern.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

LANE_SYMBOLS = 128


@dataclass(frozen=True)
class Automaton:
    """A multi-pattern matcher with states numbered in breadth-first order from the root, 0.

    Attributes:
        levels: The first state at each depth.
        links: Each state's incoming edge, packed as ``parent << 32 | symbol`` so the array is sorted.
        failures: Each state's longest proper suffix that is also a state.
        outputs: Each state's longest suffix (including itself) that is a pattern, or 0 if none.
    """

    levels: np.ndarray
    links: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Build an automaton whose patterns are the given non-empty slices of ``symbols``.

        Returns the automaton and the final state of each pattern.
        """
        final_states = np.zeros(len(starts), np.int64)
        links, levels = [np.array([-1])], [0, 1]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            link_keys = final_states[active] << 32 | symbols[starts[active] + depth]
            new_links, link_indices = np.unique(link_keys, return_inverse=True)
            final_states[active] = levels[-1] + link_indices
            links.append(new_links)
            levels.append(levels[-1] + len(new_links))

        failures, outputs = np.zeros((2, levels[-1]), np.int32)
        outputs[final_states] = final_states
        automaton = cls(np.array(levels), np.concatenate(links), failures, outputs)
        for level in map(slice, levels[2:], levels[3:]):
            parents, last_symbols = np.divmod(automaton.links[level], 1 << 32)
            failures[level] = automaton._step(failures[parents], last_symbols)
            outputs[level] = np.maximum(outputs[level], outputs[failures[level]])
        return automaton, final_states

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, exclusive end and final state of every pattern match."""
        longest_matches = self.outputs[self._states(symbols)]
        ends = [np.flatnonzero(longest_matches) + 1]
        final_states = [longest_matches[longest_matches > 0]]
        while len(final_states[-1]):
            suffix_matches = self.outputs[self.failures[final_states[-1]]]
            ends.append(ends[-1][suffix_matches > 0])
            final_states.append(suffix_matches[suffix_matches > 0])
        ends = np.concatenate(ends)
        final_states = np.concatenate(final_states)
        lengths = np.searchsorted(self.levels, final_states, "right") - 1
        return ends - lengths, ends, final_states

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state reached after each symbol.

        A state never depends on more preceding symbols than the longest pattern has. The sequence is
        therefore split into vectorized lanes, each overlapping the previous input by that length.
        """
        overlap = len(self.levels) - 2
        padded = np.pad(symbols, (overlap, LANE_SYMBOLS), constant_values=-1)
        lanes = sliding_window_view(padded, overlap + LANE_SYMBOLS)[::LANE_SYMBOLS]
        states = [np.zeros(len(lanes), np.int32)]
        for column in np.ascontiguousarray(lanes.T):
            states.append(self._step(states[-1], column))
        return np.stack(states[-LANE_SYMBOLS:], axis=1).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state on its symbol, following failure links when there is no transition."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols >= 0)
        states = states[pending]
        while len(pending):
            link_keys = states.astype(np.int64) << 32 | symbols[pending]
            link_indices = np.searchsorted(self.links, link_keys)
            exists = self.links.take(link_indices, mode="clip") == link_keys
            next_states[pending] = link_indices * exists
            retry_indices = np.flatnonzero(~exists & (states > 0))
            pending = pending[retry_indices]
            states = self.failures[states[retry_indices]]
        return next_states
