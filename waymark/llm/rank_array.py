"""Apply BPE merges to a batch of words.

Each short word is represented by one row of token boundaries and one row of merge ranks for its
adjacent token pairs. A merge step finds the leftmost minimum rank, deletes the boundary within that
pair, and recomputes the neighbouring ranks. Steps are vectorized across words with equal token counts.
"""

import heapq
from collections.abc import Iterable

import numpy as np

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
SHORT_WORD_LENGTH = 96

_NO_MERGE = np.iinfo(np.int32).max
_DELETED = -1


class MergeRules:
    """BPE merge rules, given as (left, right, merged) token ids in priority order."""

    def __init__(self, rules: Iterable[tuple[int, int, int]]):
        left, right, merged = np.array(list(rules), np.int64).reshape(-1, 3).T
        pair_keys = left << 32 | right
        order = np.argsort(pair_keys, kind="stable")
        self._pairs = np.append(-1, pair_keys[order])
        self._ranks = np.append(_NO_MERGE, order).astype(np.int32)
        self._joined = merged.astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word delimited by ``offsets``. Return the tokens and new offsets."""
        tokens = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        self._merge_short(tokens, offsets[:-1], lengths)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_LENGTH):
            self._merge_long(tokens[offsets[word_idx] : offsets[word_idx + 1]])
        boundaries = np.flatnonzero(tokens != _DELETED)
        return tokens[boundaries], np.searchsorted(boundaries, offsets)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys, side="right") - 1
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place, storing each token at its start position.

        A word is added to the batch once the row width has shrunk to its length.
        """
        max_width = lengths[lengths <= SHORT_WORD_LENGTH].max(initial=1)
        boundaries = np.zeros((0, max_width), np.int64)
        ranks = np.zeros((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_boundaries = starts[lengths == width, None] + np.arange(width)
            boundaries = np.vstack([boundaries, new_boundaries])
            ranks = np.vstack(
                [
                    ranks,
                    self._rank(
                        tokens[new_boundaries[:, :-1]], tokens[new_boundaries[:, 1:]]
                    ),
                ]
            )
            can_merge = ranks.min(axis=1) < _NO_MERGE
            boundaries = boundaries[can_merge]
            ranks = ranks[can_merge]

            rows = np.arange(len(ranks))
            best = ranks.argmin(axis=1)
            tokens[boundaries[rows, best]] = self._joined[ranks[rows, best]]
            tokens[boundaries[rows, best + 1]] = _DELETED
            boundaries = _delete_cell_per_row(boundaries, best + 1)
            ranks = _delete_cell_per_row(ranks, best)

            for pair in (best - 1, best):
                in_bounds = (pair >= 0) & (pair < width - 2)
                row, pair = rows[in_bounds], pair[in_bounds]
                ranks[row, pair] = self._rank(
                    tokens[boundaries[row, pair]], tokens[boundaries[row, pair + 1]]
                )

    def _merge_long(self, word: np.ndarray) -> None:
        """Merge one word in place using a heap and a linked list, in the same order as ``_merge_short``."""
        size, tokens = len(word), word.tolist()
        ranks = [*self._rank(word[:-1], word[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            rank * size + pos for pos, rank in enumerate(ranks) if rank < _NO_MERGE
        )
        rank_cache: dict[tuple[int, int], int] = {}
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if ranks[pos] != rank:
                continue
            deleted_pos = next_pos[pos]
            tokens[pos], tokens[deleted_pos] = int(self._joined[rank]), _DELETED
            ranks[pos] = ranks[deleted_pos] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[deleted_pos]] = next_pos[deleted_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = tokens[left], tokens[next_pos[left]]
                    if pair not in rank_cache:
                        rank_cache[pair] = int(self._rank(*np.array(pair)))
                    ranks[left] = rank_cache[pair]
                    if ranks[left] < _NO_MERGE:
                        heapq.heappush(heap, ranks[left] * size + left)
        word[:] = tokens


def _delete_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the cell at ``columns[i]`` removed from each row ``i``."""
    num_rows, width = matrix.shape
    return matrix[np.arange(width) != columns[:, None]].reshape(num_rows, width - 1)
