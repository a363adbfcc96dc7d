"""Compute exact counts of frequent phrases per language without shuffling every rare phrase.

Candidate phrases are generated from a sample. A non-candidate is on the *negative border* if dropping
its first word and dropping its last word both give candidates. One full pass counts the candidates
and the border exactly. A frequent phrase on the border is a *miss*, and every frequent phrase that
the pass did not count contains one. Misses are therefore added to the candidates, and further passes
count the expanded border until no misses remain. See Toivonen, "Sampling Large Databases for
Association Rules" (1996).

The border is never materialized: tasks derive it from the candidates, which are broadcast as a Bloom
filter of bounded size. A false positive only adds a candidate, so neither the sample nor the filter
can change the result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    stored_step,
    union_all,
)
from waymark.llm import batches
from waymark.llm.columns import text_or_empty

# These delimiters split a text into pieces, and phrases never span them. Within a piece, only
# spaces and tabs separate words.
PIECE_BREAKS = ".,;:!?\n\v\f\r"
WHITESPACE_CHARS = " \t"
UNDETERMINED = "und"
SLICE_BYTES = 1 << 21
# Partial counts are packed by shard (``share``) for the shuffle. Each shard covers about this many occurrences.
OCCURRENCES_PER_SHARE = 1 << 20

_IS_BREAK, _IS_BLANK = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (PIECE_BREAKS, WHITESPACE_CHARS)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The 6-bit hash fields at these offsets each select a bit in one filter cell. The remaining bits select the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12, 18), 24

BloomFilters = Sequence[Broadcast]


@dataclass(frozen=True)
class SamplingConfig:
    """Candidate generation settings. These affect performance only, never the result."""

    fraction: float = 0.1
    lowering: float = 0.6
    """Candidate threshold, as a fraction of the expected sample count of a phrase at ``min_count``."""
    max_cells: int = 1 << 21
    """Maximum 8-byte cells per Bloom filter. Overfilling adds false positives, so more phrases are counted."""
    seed: int = 1


@stored_step
def frequent_phrases(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    The output has ``lang``, ``phrase``, its frequency ``f``, its length in ``words``, and ``pass_no``,
    the one-based number of the pass that found it.

    Text is ASCII-lowercased, and overlapping occurrences and duplicate rows are all counted. The empty
    phrase (0 words) holds the total word count. A null ``lang`` becomes ``und``, and a null text is
    treated as empty.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("a phrase has at least one word and one occurrence")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    texts = documents.select(lang.alias("lang"), text_or_empty().alias("text"))
    # Maximum-length phrases are never extended, so it does not matter if they are candidates or on the border.
    max_candidate_words = max_words - 1

    sample = texts.sample(sampling.fraction, sampling.seed)
    hash_counts = sample.mapInArrow(
        partial(_count_phrase_hashes, longest=max_candidate_words),
        "hash bigint, f bigint",
    )
    sample_threshold = max(
        math.ceil(sampling.lowering * sampling.fraction * min_count), 1
    )
    candidates = (
        hash_counts.groupBy("hash")
        .agg(F.sum("f").alias("f"))
        .filter(F.col("f") >= sample_threshold)
    )
    candidates, metrics = materialize_with_metrics(
        candidates, phrases=F.count("*"), occurrences=F.sum("f")
    )
    filters = [_build_bloom_filter(candidates, metrics["phrases"], sampling)]
    pass_results = []
    # Every counted multi-word phrase starts with a candidate, so the sample estimates the shuffle volume.
    n_shards = (
        math.ceil(metrics["occurrences"] / sampling.fraction / OCCURRENCES_PER_SHARE)
        if metrics["phrases"]
        else 1
    )

    while True:
        count_fn = partial(
            _count_candidates_and_border,
            filters=tuple(filters),
            max_words=max_words,
            shares=n_shards,
        )
        packed_counts = texts.mapInArrow(
            count_fn, "lang string, share int, phrases string, counts binary"
        )
        by_shard = packed_counts.groupBy("lang", "share")
        frequent = by_shard.applyInArrow(
            _make_count_reducer(min_count), "lang string, phrase string, f bigint"
        )
        pass_results.append(
            materialize(frequent.withColumn("pass_no", F.lit(len(filters))))
        )

        find_misses = partial(
            _find_missed_phrase_hashes,
            filters=tuple(filters),
            longest=max_candidate_words,
        )
        misses = (
            pass_results[-1]
            .selectExpr("lang", "phrase AS text")
            .mapInArrow(find_misses, "hash bigint")
        )
        misses, n_misses = materialize_counted(misses)
        if not n_misses:
            return union_all(pass_results).withColumn(
                "words", F.regexp_count("phrase", F.lit("[^ ]+"))
            )
        filters.append(_build_bloom_filter(misses, n_misses, sampling))
        if len(pass_results) == 1:
            # Only pieces that contain a miss can contain a frequent phrase that has not been counted yet.
            prune_texts = partial(
                _find_pieces_with_missed_phrases,
                filters=tuple(filters),
                longest=max_candidate_words,
            )
            texts = materialize(
                texts.mapInArrow(prune_texts, "lang string, text string")
            )


def _build_bloom_filter(
    hashes: DataFrame, count: int, sampling: SamplingConfig
) -> Broadcast:
    """Build a Bloom filter of at most ``max_cells`` cells with a Spark aggregation and broadcast it."""
    cells = np.zeros(min(count // 3 + 1, sampling.max_cells), np.uint64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell_index = F.expr(
        f"int(shiftrightunsigned(hash, {_CELL_SHIFT}) % {len(cells)}) AS cell"
    )
    nonzero_cells = (
        hashes.groupBy(cell_index)
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return hashes.sparkSession.sparkContext.broadcast(cells)


def _might_contain(hashes: np.ndarray, filters: BloomFilters) -> np.ndarray:
    """Return a boolean mask of the hashes that match at least one Bloom filter."""
    is_match = np.zeros(len(hashes), bool)
    bitmasks = np.zeros_like(hashes)
    for shift in _BIT_SHIFTS if filters else ():
        bitmasks |= 1 << (hashes >> shift & 63)
    for cells in (bloom_filter.value for bloom_filter in filters):
        is_match |= cells[(hashes >> _CELL_SHIFT) % len(cells)] & bitmasks == bitmasks
    return is_match


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 31) * _HASH_MULTIPLIER
    values = (values ^ values >> 29) * _HASH_MULTIPLIER
    return values ^ values >> 32


def _hash_texts(texts: pa.Array) -> np.ndarray:
    data, offsets = batches.utf8_buffers(texts)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    byte_hashes = _mix_hashes((positions + 1).astype(np.uint64) << 8 | data)
    return np.diff(np.append(np.uint64(0), byte_hashes.cumsum())[offsets])


class _WordBatch:
    """A tokenized batch of (``lang``, ``text``) rows. Phrases are indexed by the position of their first word."""

    def __init__(self, batch: pa.RecordBatch):
        data, text_offsets = batches.utf8_buffers(
            batches.wrap_texts(pc.ascii_lower(batch["text"]), "", "\n")
        )
        is_break = _IS_BREAK[data]
        in_word = ~(is_break | _IS_BLANK[data])
        starts, ends = batches.find_true_runs(in_word)
        word_offsets = batches.sizes_to_offsets(ends - starts).astype(np.int32)
        self.words = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(word_offsets), pa.py_buffer(data[in_word])
        )
        self.pieces = np.searchsorted(np.flatnonzero(is_break), starts)

        languages = batch["lang"].cast(pa.string()).dictionary_encode()
        encoded_words = self.words.dictionary_encode()
        self.language_names = languages.dictionary
        self.word_ids = encoded_words.indices.to_numpy()
        self.languages = np.repeat(
            languages.indices.to_numpy(), np.diff(np.searchsorted(starts, text_offsets))
        )
        self._word_hashes = _hash_texts(encoded_words.dictionary)[self.word_ids]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each phrase length, the phrase hash at every position, and a mask of phrases within one piece."""
        hashes = _hash_texts(self.language_names)[self.languages]
        for size in range(1, longest + 1):
            last_word_hashes = self._word_hashes[size - 1 :]
            hashes = _mix_hashes(
                hashes[: len(last_word_hashes)] * _HASH_MULTIPLIER + last_word_hashes
            )
            yield size, hashes, self.pieces[: len(last_word_hashes)] == self.pieces[
                size - 1 :
            ]

    def counted(self, positions: np.ndarray, size: int, hashes: np.ndarray) -> pa.Table:
        """Count each distinct phrase at ``positions``, grouping by words so hash collisions cannot merge phrases."""
        group_ids = self.languages[positions]
        for offset in range(size):
            composite_keys = (
                group_ids.astype(np.int64) << 32 | self.word_ids[positions + offset]
            )
            group_ids = pa.array(composite_keys).dictionary_encode().indices.to_numpy()
        counts = np.bincount(group_ids)
        starts = np.zeros(len(counts), np.int64)
        starts[group_ids] = positions
        starts, counts = starts[counts > 0], counts[counts > 0]
        words = [self.words.take(starts + offset) for offset in range(size)]
        phrases = (
            pc.binary_join_element_wise(*words, " ")
            if size
            else pa.repeat("", len(counts))
        )
        return pa.table(
            {
                "lang": self.languages[starts],
                "hash": hashes[starts],
                "phrase": phrases,
                "f": counts,
            }
        )

    def language_at(self, positions: np.ndarray) -> pa.Array:
        return self.language_names.take(self.languages[positions])


def _iter_word_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[_WordBatch]:
    return map(_WordBatch, batches.slice_batches(rows, "text", SLICE_BYTES))


def _count_phrase_hashes(
    rows: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_word_batches(rows):
        for _, hashes, within_piece in batch.phrases(longest):
            hash_counts = pa.array(hashes[within_piece].view(np.int64)).value_counts()
            yield pa.record_batch(hash_counts.flatten(), names=["hash", "f"])


def _count_candidates_and_border(
    rows: Iterator[pa.RecordBatch], filters: BloomFilters, max_words: int, shares: int
) -> Iterator[pa.RecordBatch]:
    """Count candidate and border phrases, skipping those covered before the latest filter was added."""
    for batch in _iter_word_batches(rows):
        should_count = np.full(len(batch.pieces), len(filters) == 1)
        count_tables = [
            batch.counted(
                np.flatnonzero(should_count), 0, np.zeros(len(should_count), np.uint64)
            )
        ]
        for size, hashes, within_piece in batch.phrases(max_words):
            count_tables.append(
                batch.counted(np.flatnonzero(should_count & within_piece), size, hashes)
            )
            if size < max_words:
                was_candidate = _might_contain(hashes, filters[:-1])
                is_candidate = was_candidate | _might_contain(hashes, filters[-1:])
                should_count = (
                    is_candidate[:-1]
                    & is_candidate[1:]
                    & ~(was_candidate[:-1] & was_candidate[1:])
                )
        yield _pack_counts_by_shard(
            pa.concat_tables(count_tables), batch.language_names, shares
        )


def _pack_counts_by_shard(
    counts: pa.Table, language_names: pa.Array, shares: int
) -> pa.RecordBatch:
    """Pack counts into one row per language and shard.

    Most phrases are rare, so shuffling one row per phrase would be far more expensive.
    """
    keys = counts["lang"].to_numpy().astype(np.int64) * shares + (
        counts["hash"].to_numpy() % shares
    ).view(np.int64)
    order = pc.sort_indices(pa.array(keys)).to_numpy()
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    offsets = np.append(group_starts, len(order)).astype(np.int32)
    language_ids, shard_ids = np.divmod(keys[order[group_starts]], shares)
    phrases = pa.ListArray.from_arrays(
        offsets, counts["phrase"].combine_chunks().take(order)
    )
    buffers = [
        None,
        pa.py_buffer(8 * offsets),
        pa.py_buffer(counts["f"].to_numpy()[order]),
    ]
    return pa.record_batch(
        {
            "lang": language_names.take(language_ids),
            "share": shard_ids.astype(np.int32),
            "phrases": pc.binary_join(phrases, "\n"),
            "counts": pa.Array.from_buffers(pa.binary(), len(group_starts), buffers),
        }
    )


def _make_count_reducer(min_count: int) -> Callable:
    """Return a reducer that incrementally sums one shard's partial counts and keeps the frequent phrases."""

    def reduce_counts(
        key: tuple, packed_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in packed_batches:
            phrases = pc.split_pattern(
                batch["phrases"].cast(pa.string()), "\n"
            ).flatten()
            partial_counts.append(
                (phrases, batches.utf8_buffers(batch["counts"])[0].view(np.int64))
            )
            # Merge only when new entries outnumber the merged ones, to keep the total work linear.
            if sum(len(counts) for _, counts in partial_counts) > 2 * len(
                partial_counts[0][1]
            ):
                partial_counts = [_sum_counts(partial_counts)]
        phrases, counts = _sum_counts(partial_counts)
        indices = np.flatnonzero(counts >= min_count)
        yield pa.record_batch(
            {
                "lang": pa.repeat(key[0], len(indices)),
                "phrase": phrases.take(indices),
                "f": counts[indices],
            }
        )

    return reduce_counts


def _sum_counts(
    parts: list[tuple[pa.Array, np.ndarray]],
) -> tuple[pa.Array, np.ndarray]:
    phrases, counts = zip(*parts)
    encoded = pa.concat_arrays(phrases).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), np.concatenate(counts))
    return encoded.dictionary, totals


def _find_missed_phrase_hashes(
    rows: Iterator[pa.RecordBatch], filters: BloomFilters, longest: int
) -> Iterator[pa.RecordBatch]:
    """Yield the hashes of frequent phrases that are not yet candidates and are short enough to extend."""
    for batch in _iter_word_batches(rows):
        piece_lengths = np.bincount(batch.pieces)[batch.pieces]
        for size, hashes, within_piece in batch.phrases(longest):
            phrase_hashes = hashes[
                within_piece & (piece_lengths[: len(hashes)] == size)
            ]
            yield pa.record_batch(
                {
                    "hash": phrase_hashes[~_might_contain(phrase_hashes, filters)].view(
                        np.int64
                    )
                }
            )


def _find_pieces_with_missed_phrases(
    rows: Iterator[pa.RecordBatch], filters: BloomFilters, longest: int
) -> Iterator[pa.RecordBatch]:
    """Yield one (lang, text) row per piece containing a phrase that matches only the latest filter."""
    for batch in _iter_word_batches(rows):
        has_miss = np.zeros(batch.pieces.max(initial=0) + 1, bool)
        for _, hashes, within_piece in batch.phrases(longest):
            positions = np.flatnonzero(
                within_piece & _might_contain(hashes, filters[-1:])
            )
            has_miss[
                batch.pieces[
                    positions[~_might_contain(hashes[positions], filters[:-1])]
                ]
            ] = True
        indices = np.flatnonzero(has_miss[batch.pieces])
        starts = np.flatnonzero(np.diff(batch.pieces[indices], prepend=-1))
        pieces = pa.ListArray.from_arrays(
            pa.array([*starts, len(indices)], pa.int32()), batch.words.take(indices)
        )
        yield pa.record_batch(
            {
                "lang": batch.language_at(indices[starts]),
                "text": pc.binary_join(pieces, " "),
            }
        )
