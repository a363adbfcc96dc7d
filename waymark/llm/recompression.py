"""Assign identical word windows the same anchor using the first rounds of word-level recompression.

Two steps alternate (Jez, "Recompression: a simple and powerful technique for word equations", 2016):
block compression merges each run of equal symbols, then pair compression merges each "left" symbol
with a following "right" symbol. A symbol's ``name`` is a hash of its parts, and its side is determined
by that hash and the round. Hashes are therefore consistent across tasks without a shared dictionary,
and identical passages are parsed identically except near their boundaries.

These boundary effects are tracked exactly. A symbol's *context* is the range of words it depends on:
every occurrence of those words produces the same symbol. A window's anchor is the highest-priority
symbol whose context lies inside it, so the anchor depends only on the window's words and no duplicate
can be missed.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from waymark.llm.batches import (
    build_list_array,
    offsets_to_group_ids,
    split_words,
    build_struct_array,
)

ANCHOR_SPANS_SCHEMA = (
    "array<struct<anchor: bigint, start: int, windows: int, checksum: smallint>>"
)

# Longer anchors would rarely fit in a window with their context; shorter ones match by chance.
WINDOW_PER_ANCHOR = 5
# A round pairs a quarter of the symbols with their right neighbour, on average.
GROWTH_PER_ROUND = 4 / 3


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each covering words ``start:end`` with context ``low:high``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self))


def anchored_stretches(texts: pa.Array, window: int) -> pa.Array:
    """Group each text's windows into spans of consecutive windows that share an anchor symbol.

    Each span has the ``anchor`` hash, the ``start`` of its first window, its number of
    ``windows`` and a ``checksum`` of their words. Every window belongs to exactly one span.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    hashes = hashes[encoded.indices.to_numpy()]

    # Parsing the texts as one sequence is safe: no window uses a context outside its own text.
    text_ids = offsets_to_group_ids(offsets)
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= offsets[1:][text_ids])
    anchor_ids, anchor_hashes = (
        _select_window_anchors(hashes, window) if len(starts) else (starts, hashes)
    )
    span_offsets = np.flatnonzero(
        np.diff(anchor_ids[starts], prepend=-1) | (np.diff(starts, prepend=-2) > 1)
    )
    span_starts = starts[span_offsets]
    window_counts = np.diff(span_offsets, append=len(starts))
    prefix_sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes)))
    spans = build_struct_array(
        anchor=anchor_hashes[span_starts].view(np.int64),
        start=(span_starts - offsets[text_ids[span_starts]]).astype(np.int32),
        windows=window_counts.astype(np.int32),
        checksum=(
            prefix_sums[span_starts + window_counts + window - 1]
            - prefix_sums[span_starts]
        ).astype(np.int16),
    )
    return build_list_array(text_ids[span_starts], len(texts), spans)


def recompress(word_hashes: np.ndarray, rounds: int) -> Symbols:
    """Run ``rounds`` rounds of block and pair compression and return every symbol created."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    new_symbols = []
    for round_idx in range(rounds):
        symbols, runs = _merge_symbols(
            symbols, *_run_links(symbols, word_hashes), salt=2 * round_idx + 1
        )
        symbols, pairs = _merge_symbols(
            symbols, *_pair_links(symbols, round_idx), salt=2 * round_idx + 2
        )
        new_symbols += [runs, pairs]
    return Symbols(*map(np.concatenate, zip(*new_symbols)))


def _run_links(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of symbols equal to their successor, and the updated context bounds.

    One word is usually enough to show that a neighbour differs. Otherwise the context must include
    the neighbour's entire context.
    """
    first = word_hashes[symbols.start]
    last = word_hashes[symbols.end - 1]
    same_first = first[:-1] == first[1:]
    same_last = last[:-1] == last[1:]
    low, high = _extend_contexts(
        symbols, np.flatnonzero(same_first), np.flatnonzero(same_last) + 1
    )
    merge_mask = (symbols.name[:-1] == symbols.name[1:]) & same_first & same_last
    return (
        merge_mask,
        np.minimum(low, symbols.start - 1),
        np.maximum(high, symbols.end + 1),
    )


def _pair_links(
    symbols: Symbols, round_idx: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of left symbols followed by a right symbol, and the updated context bounds."""
    is_left = (symbols.name & np.uint64(1 << round_idx)) != 0
    low, high = _extend_contexts(
        symbols, np.flatnonzero(is_left[:-1]), np.flatnonzero(~is_left[1:]) + 1
    )
    return is_left[:-1] & ~is_left[1:], low, high


def _extend_contexts(
    symbols: Symbols, depends_on_right: np.ndarray, depends_on_left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's context bounds, extended to cover those of the neighbours it depends on."""
    low = symbols.low.copy()
    high = symbols.high.copy()
    for indices, neighbours in (
        (depends_on_right, depends_on_right + 1),
        (depends_on_left, depends_on_left - 1),
    ):
        low[indices] = np.minimum(low[indices], symbols.low[neighbours])
        high[indices] = np.maximum(high[indices], symbols.high[neighbours])
    return low, high


def _merge_symbols(
    symbols: Symbols,
    merge_mask: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    salt: int,
) -> tuple[Symbols, Symbols]:
    """Merge each chain of symbols linked by ``merge_mask``. Return (all symbols, new symbols)."""
    heads = np.flatnonzero(np.concatenate(([True], ~merge_mask)))
    tails = np.append(heads[1:], len(low)) - 1
    merged = Symbols(
        symbols.name[heads],
        symbols.start[heads],
        symbols.end[tails],
        low[heads],
        high[heads],
    )
    non_heads = np.flatnonzero(merge_mask) + 1
    chain_ids = non_heads - np.arange(1, len(non_heads) + 1)
    np.minimum.at(merged.low, chain_ids, low[non_heads])
    np.maximum.at(merged.high, chain_ids, high[non_heads])

    new_indices = np.flatnonzero(tails > heads)
    seeds = ((tails[new_indices] - heads[new_indices]) << 8 | salt).astype(np.uint64)
    merged.name[new_indices] = _splitmix64(
        _splitmix64(merged.name[new_indices] + seeds) + symbols.name[tails[new_indices]]
    )
    return merged, merged.take(new_indices)


def _select_window_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's occurrence id and hash for the window starting at each word.

    Prefer longer symbols, then narrower contexts, then larger hashes. An anchor's hash also covers
    its context. If no symbol fits in a window, its first word is used as the anchor.
    """
    target_length = int(np.clip(window // WINDOW_PER_ANCHOR, 2, 127))
    rounds = int(np.ceil(np.log(target_length) / np.log(GROWTH_PER_ROUND)))
    symbols = recompress(word_hashes, rounds)
    fits_window = (
        (symbols.high - symbols.low <= window)
        & (symbols.low >= 0)
        & (symbols.high <= len(word_hashes))
    )
    symbols = symbols.take(np.flatnonzero(fits_window))

    priority = (
        np.minimum(symbols.end - symbols.start, target_length).astype(np.int64) << 56
    )
    priority |= (
        np.maximum(1023 - (symbols.high - symbols.low), 0).astype(np.int64) << 46
    )
    priority |= (symbols.name >> np.uint64(50)).astype(np.int64) << 32
    priority |= np.arange(len(word_hashes), len(word_hashes) + len(priority))
    max_priority = _range_maximum(
        np.maximum(symbols.high - window, 0),
        symbols.low + 1,
        priority,
        len(word_hashes),
    )
    anchor_ids = np.where(
        max_priority > 0, max_priority & 0xFFFFFFFF, np.arange(len(word_hashes))
    )

    prefix_sums = np.concatenate(([np.uint64(0)], np.cumsum(word_hashes)))
    context_hashes = (
        _splitmix64(symbols.name) + prefix_sums[symbols.high] - prefix_sums[symbols.low]
    )
    return anchor_ids, np.concatenate((word_hashes, context_hashes))[anchor_ids]


def _range_maximum(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position, or 0 if there are none.

    Each range is split into two overlapping power-of-two blocks, which are then halved level by level.
    """
    levels = np.frexp(ends - starts)[1] - 1
    maxima = np.zeros(size, np.int64)
    for level in range(levels.max(initial=0), -1, -1):
        block_size = 1 << level
        indices = np.flatnonzero(levels == level)
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, starts[indices], values[indices])
        np.maximum.at(maxima, ends[indices] - block_size, values[indices])
    return maxima


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
