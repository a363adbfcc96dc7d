"""Find benchmark passages in documents with a single Aho-Corasick automaton.

The benchmark and documents are normalized the same way: A-Z are lowercased, and non-alphanumeric
ASCII characters separate words. The automaton uses whole words as symbols and holds every word
n-gram of every question and answer. It is built once and broadcast, so each text is scanned once
regardless of the number of n-grams, and documents are never shuffled. Matches are mapped back to
offsets in the original text.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize, release
from waymark.llm import batches
from waymark.llm.automaton import Automaton
from waymark.llm.columns import pack_row, unpack_row

WINDOW = 10
# With 10-word n-grams, a Python worker uses about 30 bytes of memory per byte of benchmark prose.
MAX_BENCHMARK_BYTES = 16 << 20

# Each slice's word lookup processes the whole benchmark vocabulary; large slices amortize that cost.
_SLICE_BYTES = 2 << 20
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_MATCHES_TYPE = (
    f"struct<n_words: bigint, item_ids: array<string>, spans: {_SPANS_TYPE}>"
)
_SPACE = ord(" ")
_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else _SPACE
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Scan documents for benchmark n-grams, adding ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and an answer.
    N-grams are ``window`` words long; a shorter field is one n-gram, and one without words is ignored.
    ``n_hit`` counts the words covered by any match. ``spans`` are the merged matches, as end-exclusive
    code point offsets into the original text and word indices. ``item_ids`` are the distinct matched
    items, as sorted strings; an item with a null id still matches but is not listed. Rows are scanned
    independently, and a null text has no words.

    The benchmark's size is checked before it is collected. If it exceeds ``max_benchmark_bytes``, it is
    hash-partitioned into shards of about that size. Each takes one pass, and the result is the same.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields))
    )
    items = items.toDF("item_id", "text").filter("text IS NOT NULL").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / max_benchmark_bytes)

    def match_shard(shard: int) -> Column:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).toArrow()
        scanner = documents.sparkSession.sparkContext.broadcast(
            _Scanner(shard_items, window)
        )
        return batches.batched_text_udf(
            partial(_scan, scanner=scanner), _MATCHES_TYPE, _SLICE_BYTES
        )("row.text")

    scanned = pack_row(documents).withColumn("finds", match_shard(0))
    materialized = []
    for shard in range(1, num_shards):
        materialized.append(materialize(scanned))
        release(*materialized[:-1])
        scanned = (
            materialized[-1]
            .withColumn("more", match_shard(shard))
            .select("row", _merge_matches().alias("finds"))
        )
    return unpack_row(
        scanned,
        n_words=F.col("finds.n_words"),
        n_hit=F.expr(
            "aggregate(finds.spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
        ),
        item_ids=F.col("finds.item_ids"),
        spans=F.col("finds.spans"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows where ``find_contamination`` finds no match, with all columns unchanged."""
    scanned = find_contamination(
        pack_row(documents, text=F.col("text")), benchmark, **options
    )
    return unpack_row(scanned.filter(F.size("spans") == 0))


def _merge_matches() -> Column:
    """Merge the matches from earlier benchmark shards (``finds``) with the current shard's (``more``)."""
    last_span = "element_at(merged, -1)"
    spans = f"""aggregate(
        array_sort(concat(finds.spans, more.spans)),
        cast(array() AS {_SPANS_TYPE}),
        (merged, span) -> CASE
            WHEN size(merged) = 0 THEN array(span)
            WHEN span.start >= {last_span}.end THEN array_append(merged, span)
            ELSE array_append(slice(merged, 1, size(merged) - 1), named_struct(
                'start', {last_span}.start, 'end', greatest({last_span}.end, span.end),
                'first_word', {last_span}.first_word,
                'end_word', greatest({last_span}.end_word, span.end_word)))
        END)"""
    item_ids = F.array_sort(F.array_union("finds.item_ids", "more.item_ids"))
    return F.struct(
        "finds.n_words", item_ids.alias("item_ids"), F.expr(spans).alias("spans")
    )


class _TokenizedTexts:
    """The ``normalized`` words of a batch of texts, with their ``starts`` and ``ends`` in the original.

    Offsets index into ``data``, the concatenated bytes of all texts. ``origins`` holds each text's
    byte offset, and ``bounds`` its offset in the word array.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.origins = batches.utf8_buffers(
            batches.wrap_texts(texts, "", " ")
        )
        normalized_bytes = _NORMALIZATION_TABLE[self.data]
        in_word = normalized_bytes != _SPACE
        self.starts, self.ends = batches.find_true_runs(in_word)
        self.bounds = np.searchsorted(self.starts, self.origins)
        buffers = map(
            pa.py_buffer,
            (
                batches.sizes_to_offsets(self.ends - self.starts),
                normalized_bytes[in_word],
            ),
        )
        self.normalized = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *buffers]
        )


class _Scanner:
    """An automaton over a benchmark's n-grams, with a mapping from each n-gram to its source items."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by("item_id")
        words = _TokenizedTexts(items["text"].combine_chunks())
        encoded_words = words.normalized.dictionary_encode()
        self.vocabulary = encoded_words.dictionary

        row_indices = batches.offsets_to_group_ids(words.bounds)
        lengths = np.minimum(np.diff(words.bounds), window)[row_indices]
        starts = np.flatnonzero(
            np.arange(len(row_indices)) + lengths <= words.bounds[row_indices + 1]
        )
        self.automaton, final_states = Automaton.build(
            encoded_words.indices.to_numpy(), starts, lengths[starts]
        )

        encoded_ids = (
            items["item_id"].combine_chunks().cast(pa.string()).dictionary_encode()
        )
        self.item_ids = encoded_ids.dictionary
        self.finals, pattern_indices = np.unique(final_states, return_inverse=True)
        item_indices = encoded_ids.indices.fill_null(-1).to_numpy()[row_indices[starts]]
        pattern_items = np.unique(
            (pattern_indices << 32 | item_indices)[item_indices >= 0]
        )
        self.owners = batches.build_list_array(
            pattern_items >> 32, len(self.finals), pa.array(pattern_items & 0xFFFFFFFF)
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matched item ids and merged match spans."""
        words = _TokenizedTexts(texts)
        symbols = (
            pc.index_in(words.normalized, self.vocabulary).fill_null(-1).to_numpy()
        )
        starts, ends, final_states = self.automaton.find(symbols)
        match_rows = np.searchsorted(words.bounds, starts, "right") - 1
        in_one_text = ends <= words.bounds[match_rows + 1]
        item_ids = self._items_met(
            match_rows[in_one_text], final_states[in_one_text], len(texts)
        )

        starts, ends = batches.merge_overlapping_ranges(
            starts[in_one_text], ends[in_one_text]
        )
        span_rows = np.searchsorted(words.bounds, starts, "right") - 1
        byte_offsets = np.stack((words.starts[starts], words.ends[ends - 1]))
        char_offsets = batches.count_code_points(
            words.data, words.origins[span_rows], byte_offsets
        )
        spans = batches.build_struct_array(
            start=char_offsets[0],
            end=char_offsets[1],
            first_word=starts - words.bounds[span_rows],
            end_word=ends - words.bounds[span_rows],
        )
        return batches.build_struct_array(
            n_words=np.diff(words.bounds),
            item_ids=item_ids,
            spans=batches.build_list_array(span_rows, len(texts), spans),
        )

    def _items_met(
        self, rows: np.ndarray, final_states: np.ndarray, row_count: int
    ) -> pa.Array:
        row_state_pairs = np.unique(rows << 32 | final_states)
        item_lists = self.owners.take(
            np.searchsorted(self.finals, row_state_pairs & 0xFFFFFFFF)
        )
        rows = np.repeat(row_state_pairs >> 32, item_lists.value_lengths().to_numpy())
        row_item_pairs = np.unique(rows << 32 | item_lists.flatten().to_numpy())
        return batches.build_list_array(
            row_item_pairs >> 32,
            row_count,
            self.item_ids.take(row_item_pairs & 0xFFFFFFFF),
        )


def _scan(texts: pa.Array, scanner: Broadcast) -> pa.Array:
    return scanner.value.scan(texts)
