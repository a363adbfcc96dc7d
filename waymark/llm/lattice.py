"""Subword segmentation lattice, with forward-backward marginalization in log space.

See Kudo, "Subword Regularization" (2018). Each word is prefixed with a space, and pieces contain no
whitespace elsewhere, so segmentations never cross word boundaries. Every byte is also a piece (byte
fallback), so any word can be segmented.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from waymark.llm import batches

# End-of-text token and piece. It is whitespace, so it never occurs inside a word.
END_MARKER = "\n"


@dataclass(frozen=True)
class PieceModel:
    """A unigram distribution over byte-string pieces, indexed by a trie.

    Each trie transition is encoded as ``node * 256 + byte``, and its target node ID is its index in
    ``links`` plus one. ``piece_at`` maps each node to its piece ID, or -1 if it has none.
    """

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray
    links: pd.Index
    piece_at: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "PieceModel":
        """Build a model by normalizing positive weights. Missing single bytes get the minimum weight."""
        valid_weights = {
            piece: weight
            for piece, weight in weights.items()
            if len(piece) == 1 or piece.split() == [piece.removeprefix(b" ")]
        }
        min_weight = min(valid_weights.values(), default=1.0)
        valid_weights = {
            bytes([byte]): min_weight for byte in range(256)
        } | valid_weights
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in valid_weights:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        raw_weights = np.fromiter(valid_weights.values(), float)
        return cls(
            tuple(valid_weights),
            np.log(raw_weights / raw_weights.sum()),
            pd.Index(list(transitions)),
            piece_at,
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load pieces and scores from an existing SentencePiece model.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([processor.get_score(i) for i in piece_ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 1)
        pieces = (
            processor.id_to_piece(i).replace("▁", " ").encode() for i in piece_ids
        )
        return cls.from_weights(dict(zip(pieces, np.exp(scores))))

    def reweighted(self, weights: np.ndarray) -> "PieceModel":
        """Return a copy with piece probabilities proportional to ``weights``."""
        return replace(self, log_probabilities=np.log(weights / weights.sum()))

    def log_likelihoods(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's natural log probability, marginalized over all its segmentations."""
        lattice = _Lattice(self, tokens)
        span_ends = np.flatnonzero(lattice.is_cut[1:])
        return np.bincount(
            lattice.token_at[span_ends], lattice.forward()[span_ends], len(tokens)
        )

    def expected_counts(self, tokens: pa.Array, token_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``token_counts``."""
        lattice = _Lattice(self, tokens)
        edge_counts = (
            lattice.posteriors() * token_counts[lattice.token_at[lattice.first]]
        )
        return np.bincount(lattice.piece, edge_counts, len(self.pieces))


class _Lattice:
    """A lattice with one edge per piece occurrence, from its ``first`` to its ``last`` byte.

    A cut is a boundary that no edge crosses. Spans between cuts are independent, so computation is
    vectorized across them.
    """

    def __init__(self, model: PieceModel, tokens: pa.Array):
        prefixed_tokens = pc.if_else(
            pc.equal(tokens, END_MARKER),
            END_MARKER,
            batches.wrap_texts(tokens, " ", ""),
        )
        data, offsets = batches.utf8_buffers(prefixed_tokens)
        self.size = len(data)
        self.token_at = batches.offsets_to_group_ids(offsets)

        edges, max_ends = [], np.arange(self.size)
        starts = np.arange(self.size)
        nodes = np.zeros(self.size, np.int64)
        length = 0
        while len(starts):
            nodes = model.links.get_indexer(nodes * 256 + data[starts + length]) + 1
            matches = np.flatnonzero(model.piece_at[nodes] >= 0)
            edges.append(
                (
                    starts[matches],
                    starts[matches] + length,
                    model.piece_at[nodes[matches]],
                )
            )
            max_ends[edges[-1][0]] = edges[-1][1]
            length += 1
            active = np.flatnonzero((nodes > 0) & (starts + length < self.size))
            starts, nodes = starts[active], nodes[active]
        starts, ends, piece_ids = map(np.concatenate, zip(*edges))

        positions = np.arange(self.size)
        self.is_cut = np.concatenate(
            ([True], np.maximum.accumulate(max_ends) == positions)
        )
        self.part_start = np.maximum.accumulate(
            np.where(self.is_cut[:-1], positions, 0)
        )
        depth = (positions - self.part_start)[ends]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        self.first = starts[order]
        self.last = ends[order]
        self.piece = piece_ids[order]
        self.weight = model.log_probabilities[self.piece]
        level_offsets = batches.sizes_to_offsets(np.bincount(depth))
        self.levels = list(map(slice, level_offsets, level_offsets[1:]))
        self.before = np.where(self.is_cut[self.first], self.size, self.first - 1)

    def forward(self) -> np.ndarray:
        """Return the forward log probability from the start of each byte's span through that byte."""
        return self._sweep(self.before, self.last, self.levels)

    def posteriors(self) -> np.ndarray:
        """Return each edge's posterior probability using the forward-backward algorithm."""
        next_positions = np.where(self.is_cut[self.last + 1], self.size, self.last + 1)
        backward = self._sweep(next_positions, self.first, self.levels[::-1])
        log_joint = self.forward()[self.before] + self.weight + backward[next_positions]
        return np.exp(log_joint - backward[self.part_start[self.first]])

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, levels: list[slice]
    ) -> np.ndarray:
        """Sum path probabilities in log space, level by level. The extra last entry represents the empty path."""
        log_probs = np.append(np.full(self.size, -np.inf), 0.0)
        for level in levels:
            np.logaddexp.at(
                log_probs,
                targets[level],
                log_probs[sources[level]] + self.weight[level],
            )
        return log_probs
