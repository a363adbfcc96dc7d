"""Exact substring deduplication by recompression: remove every passage that occurs earlier in the corpus.

Each step works on *spans*, the sliding windows ``start:end`` of a document, and narrows down the candidates:

1. The first rounds group the windows into spans that share an anchor symbol. Equal windows have equal
   anchors, so a span whose anchor is unique contains no duplicates.
2. Spark rounds compress runs and pairs of the remaining spans into symbols of up to hundreds of words. A shared
   symbol indicates a long duplicate, and only the highest-level symbol at each position is verified.
3. No window has its first occurrence inside such a copy, so copies are excluded from further comparison. The spans
   that still share an anchor are compared word for word, and all but the first of equal spans are full duplicates.
4. Windows are compared individually only where different spans share an anchor, such as at the edges of duplicates.

Hashes only generate candidates: everything removed has been verified against the actual words. The texts are
shuffled once, into buckets that all steps reuse, and hot keys are salted to mitigate skew.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.execution import (
    find_hot_keys,
    add_salt,
    materialize,
    materialize_bucketed,
    force_shuffle_join,
    stored_step,
    union_all,
)
from waymark.functions.arrays import let
from waymark.llm import batches
from waymark.llm.columns import document_key, pack_row, unpack_row, words
from waymark.llm.recompression import ANCHOR_SPANS_SCHEMA, anchored_stretches
from waymark.llm.symbol_rounds import SPAN_COLUMNS, high_symbols

WINDOW_WORDS = 20
# Spans that start in the same block of this many words share an excerpt, so a row doesn't hold many copies of its text.
WORDS_PER_EXCERPT = 256

_DEDUP_RESULT_SCHEMA = """struct<n_words: bigint, n_removed: bigint, kept_text: string,
    removed: array<struct<start: bigint, end: bigint>>>"""


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts at an earlier position.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Windows are
    matched against the original input, before any removal. Every row is returned with ``n_words``, ``n_removed``,
    ``kept_text`` (the remaining words, single-spaced) and ``removed`` (ranges of word indices).

    A null, empty or short text has no window, so nothing is removed from it. Null ids sort last, and different
    texts with the same id are ordered by their hash. Rows with the same id and text count as one document, so
    they get the same result and are not deduplicated against each other.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = materialize_bucketed(
        pack_row(documents, document=document_key()), "document"
    )
    marked = corpus.join(
        force_shuffle_join(_mark_repeats(corpus, window)), "document", "left"
    )
    result = batches.batched_text_udf(
        partial(_cut, window=window), _DEDUP_RESULT_SCHEMA
    )("row.text", "marks")
    output_columns = "n_words", "n_removed", "kept_text", "removed"
    return unpack_row(marked, **{name: result[name] for name in output_columns})


@stored_step
def _mark_repeats(corpus: DataFrame, window: int) -> DataFrame:
    """Collect signed spans per document. A window is a duplicate if the signs of its spans sum to more than 0."""
    candidates = _find_copies_and_candidates(corpus, window)
    originals = _first_windows(
        _find_span_variants(candidates.filter("anchor IS NOT NULL"), corpus, window),
        window,
    )
    marks = candidates.selectExpr(*SPAN_COLUMNS, "1 AS sign").union(
        originals.selectExpr(*SPAN_COLUMNS, "-1")
    )
    return marks.groupBy("document").agg(
        F.expr("collect_list(struct(start, end, sign)) AS marks")
    )


@stored_step
def _find_copies_and_candidates(corpus: DataFrame, window: int) -> DataFrame:
    """Return the long copies, plus the spans outside them that still share an ``anchor``."""
    spans = _find_shared_anchor_spans(corpus, window).withColumn(
        "end", F.expr("start + windows")
    )
    copies = _find_long_copies(
        spans.withColumn("name", F.xxhash64("anchor", "windows", "checksum")),
        corpus,
        window,
    )
    uncovered = _drop_nested_spans(
        union_all([copies, spans.select(*SPAN_COLUMNS, "anchor")])
    ).filter("anchor IS NOT NULL")
    return union_all([copies, _filter_shared_anchors(materialize(uncovered))])


@stored_step
def _find_shared_anchor_spans(corpus: DataFrame, window: int) -> DataFrame:
    """Return the spans whose anchor occurs more than once in the corpus."""
    parse_udf = batches.batched_text_udf(
        partial(anchored_stretches, window=window), ANCHOR_SPANS_SCHEMA
    )
    parsed = corpus.select("document", parse_udf("row.text").alias("stretches"))
    spans = materialize(parsed.select("document", F.inline_outer("stretches")))
    return _filter_shared_anchors(spans.filter("anchor IS NOT NULL"))


@stored_step
def _find_long_copies(
    stretches: DataFrame, corpus: DataFrame, window: int
) -> DataFrame:
    """Return the spans of the highest-level symbols that occur earlier with the same words."""
    symbols = high_symbols(stretches)
    first_span = F.min(F.struct(*SPAN_COLUMNS)).over(
        Window.partitionBy("name", "_lane")
    )
    with_first = add_salt(symbols, "name", find_hot_keys(symbols, "name")).select(
        *SPAN_COLUMNS, first_span.alias("first")
    )
    repeats = _drop_nested_spans(
        with_first.filter(F.struct(*SPAN_COLUMNS) != F.col("first"))
    )
    spans = materialize(
        repeats.select(F.inline(F.array(F.struct(*SPAN_COLUMNS), "first")))
    )
    return spans.join(
        force_shuffle_join(
            _find_span_variants(spans, corpus, window).select("first.*")
        ),
        SPAN_COLUMNS,
        "left_anti",
    )


def _filter_shared_anchors(stretches: DataFrame) -> DataFrame:
    """Keep the spans that share their anchor with another span. Expects materialized input."""
    anchor_count = F.count("*").over(Window.partitionBy("anchor", "_lane"))
    counted = add_salt(
        stretches, "anchor", find_hot_keys(stretches, "anchor")
    ).withColumn("rivals", anchor_count)
    return counted.filter("rivals > 1 OR _lanes > 1").select(stretches.columns)


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate spans and drop those contained in another span."""
    preceding = (
        Window.partitionBy("document")
        .orderBy("start", F.desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("reach", F.max("end").over(preceding))
        .filter("end > coalesce(reach, 0)")
        .drop("reach")
    )


def _find_span_variants(spans: DataFrame, corpus: DataFrame, window: int) -> DataFrame:
    """Group spans by their text (``wording``) and any extra columns, and return the ``first`` span of each group."""
    extra_columns = spans.drop(*SPAN_COLUMNS).columns
    by_block = spans.repartition("document").groupBy(
        "document", F.expr(f"start DIV {WORDS_PER_EXCERPT}")
    )
    span_list = F.collect_list(F.struct("start", "end", *extra_columns)).alias("spans")
    blocks = by_block.agg(
        F.struct(
            F.min("start").alias("low"), F.max("end").alias("high"), span_list
        ).alias("lot")
    )
    document_blocks = blocks.groupBy("document").agg(
        F.collect_list("lot").alias("lots")
    )
    excerpt = f"struct(lot.low, lot.spans, slice(split, lot.low + 1, lot.high - lot.low + {window - 1}) AS excerpt)"
    span_text = F.expr(
        f"concat_ws(' ', slice(excerpt, start - low + 1, end - start + {window - 1})) AS wording"
    )
    return (
        corpus.join(force_shuffle_join(document_blocks), "document")
        .select("document", "lots", words(F.col("row.text")).alias("words"))
        .selectExpr(
            "document",
            f"inline_outer({let(f'transform(lots, lot -> {excerpt})', split='words')})",
        )
        .selectExpr("document", "low", "excerpt", "inline(spans)")
        .groupBy(*extra_columns, span_text)
        .agg(F.min(F.struct(*SPAN_COLUMNS)).alias("first"))
    )


def _first_windows(variants: DataFrame, window: int) -> DataFrame:
    """Return spans covering only the first occurrence of each distinct window in the span variants.

    Windows are compared within the partition that holds their anchor's variants. Only the windows of hot
    anchors are shuffled.
    """

    def find_first_occurrences(candidates: DataFrame) -> DataFrame:
        step = "if(is_alone, first.end - first.start, 1) AS step"
        exploded = candidates.selectExpr(
            "anchor", "first", step, "split(wording, ' ') AS words"
        ).selectExpr("*", "explode(sequence(first.start, first.end - step)) AS start")
        window_text = F.expr(
            f"concat_ws(' ', slice(words, start - first.start + 1, {window}))"
        )
        earliest = F.expr(
            "min(struct(first.document, start, start + step AS end)) AS earliest"
        )
        return (
            exploded.groupBy("anchor", window_text).agg(earliest).select("earliest.*")
        )

    variants = materialize(variants)
    hot_keys = F.broadcast(materialize(find_hot_keys(variants, "anchor")))
    is_only_variant = F.count("*").over(Window.partitionBy("anchor")) == 1
    unskewed = variants.join(hot_keys, "anchor", "left_anti").withColumn(
        "is_alone", is_only_variant
    )
    return find_first_occurrences(unskewed).union(
        find_first_occurrences(
            variants.join(hot_keys, "anchor", "left_semi").withColumn(
                "is_alone", F.lit(False)
            )
        )
    )


def _cut(texts: pa.Array, marks: pa.Array, window: int) -> pa.Array:
    all_words, offsets = batches.split_words(texts)
    base_offsets = np.repeat(
        offsets[:-1], marks.value_lengths().fill_null(0).to_numpy()
    )
    start, end, sign = (field.to_numpy() for field in marks.flatten().flatten())
    duplicate_starts = np.flatnonzero(
        _coverage_mask(base_offsets + start, base_offsets + end, sign, len(all_words))
    )

    starts, ends = batches.merge_overlapping_ranges(
        duplicate_starts, duplicate_starts + window
    )
    keep_mask = ~_coverage_mask(starts, ends, np.ones(len(starts)), len(all_words))
    kept_offsets = batches.sizes_to_offsets(keep_mask)[offsets]
    kept_words = pa.ListArray.from_arrays(
        pa.array(kept_offsets, pa.int32()), all_words.filter(keep_mask)
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    removed = batches.build_struct_array(
        start=starts - offsets[row_indices], end=ends - offsets[row_indices]
    )
    return batches.build_struct_array(
        n_words=np.diff(offsets),
        n_removed=np.diff(offsets - kept_offsets),
        kept_text=pc.binary_join(kept_words, " "),
        removed=batches.build_list_array(row_indices, len(texts), removed),
    )


def _coverage_mask(
    starts: np.ndarray, ends: np.ndarray, signs: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of the positions where the signs of the covering ranges sum to more than zero."""
    deltas = np.bincount(starts, signs, size + 1) - np.bincount(ends, signs, size + 1)
    return np.cumsum(deltas[:-1]) > 0
