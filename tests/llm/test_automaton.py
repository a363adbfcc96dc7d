"""Tests that compare the pattern-matching automaton with a brute-force search."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from waymark.llm.automaton import LANE_SYMBOLS, Automaton
from waymark.llm.batches import sizes_to_offsets


def find_occurrences(patterns, text):
    lengths = np.array(list(map(len, patterns)), int)
    symbols = np.array([symbol for pattern in patterns for symbol in pattern], int)
    automaton, final_states = Automaton.build(
        symbols, sizes_to_offsets(lengths)[:-1], lengths
    )
    pattern_by_state = dict(zip(final_states, patterns))
    matches = automaton.find(np.array(text, int))
    return sorted(
        (start, end, pattern_by_state[state]) for start, end, state in zip(*matches)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=12),
    st.lists(st.integers(-1, 2), max_size=40),
    st.integers(1, 12),
)
def test_finds_nested_overlapping_and_duplicate_patterns_exactly_once(
    patterns, base_text, repeats
):
    text = base_text * repeats
    spans = (
        (start, end)
        for end in range(len(text) + 1)
        for start in range(max(end - 6, 0), end)
    )
    expected = [
        (start, end, text[start:end])
        for start, end in spans
        if text[start:end] in patterns
    ]
    assert find_occurrences(patterns, text) == sorted(expected)


def test_finds_pattern_longer_than_lane():
    pattern = list(range(3 * LANE_SYMBOLS))
    assert find_occurrences([pattern], [0, 1, *pattern, 0]) == [
        (2, 2 + len(pattern), pattern)
    ]
