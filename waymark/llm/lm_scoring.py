"""Score documents by their marginal likelihood under a unigram model of subword pieces.

A text is tokenized into ASCII-lowercased words followed by an end token. Its probability is the sum
over all segmentations, which factors into one lattice per token, so each distinct token is scored
once. The pieces and their initial weights come from an existing vocabulary. Expectation-maximization
(EM) then fits the weights to the training texts; the set of pieces stays fixed.

The token table grows with the corpus and stays distributed. A bounded number of its most frequent
rows are shipped to the tasks for map-side lookup, which keeps common words out of the shuffle.
The remaining tokens go through a shuffle join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    materialize,
    materialize_with_metrics,
    force_shuffle_join,
    release,
    spread,
)
from waymark.llm import batches
from waymark.llm.columns import document_key, text_or_empty
from waymark.llm.lattice import END_MARKER, PieceModel

FREQUENT_TOKENS = 300_000
# Slot size of the frequent-token lookup. Longer tokens count as multiple slots toward its limit.
FREQUENT_TOKEN_BYTES = 64

# Counting and lookup costs scale with the distinct words per slice, so large slices amortize them.
_WORD_SLICE_BYTES = 8 << 20
_LATTICE_SLICE_BYTES = 1 << 19
_COPIES_PER_RUN = 1 << 16


@dataclass(frozen=True)
class CorpusModel:
    """A piece model and the token table of the corpus it was fitted on.

    ``tokens`` has one row per ``token``, with its frequency in all texts (``uses``), its frequency
    in the training texts (``count``), and its lattice ``log10_probability``.
    """

    pieces: PieceModel
    tokens: DataFrame
    train_tokens: int
    train_types: int


def fit_corpus_model(
    documents: DataFrame,
    vocabulary: PieceModel,
    is_training: Column | None = None,
    iterations: int = 2,
    prior_weight: float = 10_000.0,
) -> CorpusModel:
    """Count tokens across all documents and fit the piece weights on the training documents.

    The vocabulary's probabilities act as a prior worth ``prior_weight`` pseudocounts. With no
    iterations or no training text, the model equals the prior. Null ``is_training`` values are
    treated as false.
    """
    is_training = (
        F.lit(True) if is_training is None else F.coalesce(is_training, F.lit(False))
    )
    texts = documents.select(
        text_or_empty().alias("text"), is_training.alias("training")
    )
    token_counts = texts.mapInArrow(
        _count_tokens, "token string, uses bigint, count bigint"
    )
    token_counts = (
        spread(token_counts, "token")
        .groupBy("token")
        .sum()
        .toDF("token", "uses", "count")
    )
    token_counts, metrics = materialize_with_metrics(
        token_counts, tokens=F.sum("count"), types=F.count_if(F.col("count") > 0)
    )

    model = vocabulary
    prior = prior_weight * np.exp(vocabulary.log_probabilities)
    for _ in range(iterations):
        e_step = partial(_compute_expected_piece_counts, model=model)
        expected_counts = batches.sum_sparse_counts(
            token_counts.filter("count > 0"), e_step, prior.shape
        )
        model = model.reweighted(expected_counts + prior)

    tokens = materialize(
        token_counts.withColumn("log10_probability", _lattice_score(model, "token"))
    )
    release(token_counts)
    return CorpusModel(model, tokens, metrics["tokens"] or 0, metrics["types"])


def score_documents(
    documents: DataFrame, model: CorpusModel, frequent_tokens: int = FREQUENT_TOKENS
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score for each input row.

    ``score`` is the log10 marginal probability of the text. ``base_score`` is its log10 probability
    under a whole-token model with add-one smoothing, and ``n_known`` counts the tokens seen in
    training. A null or empty text contains only the end token. Duplicate rows each get the score of
    a single copy, and distinct texts with a null or duplicate id are scored separately. Unseen
    documents are supported, and the result does not depend on ``frequent_tokens``.
    """
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    schema = f"""document {texts.schema["document"].dataType.simpleString()}, token string,
        settled struct<n_tokens: bigint, n_known: bigint, log_counts: double, score: double>"""
    score_frequent = partial(
        _score_frequent_tokens,
        frequent=_collect_frequent_tokens(model.tokens, frequent_tokens),
    )
    # Salt the null join key of partial-sum rows to avoid skew. The salted key matches no token.
    join_key = F.coalesce(
        "token", F.concat(F.lit(" "), F.hash("document").cast("string"))
    )
    partial_scores = texts.mapInArrow(score_frequent, schema).withColumn(
        "token", join_key
    )
    partial_scores = partial_scores.join(
        force_shuffle_join(model.tokens.drop("uses")), "token", "left"
    )

    is_unseen = F.col("settled").isNull() & F.col("count").isNull()
    document_totals = partial_scores.groupBy("document").agg(
        F.expr("count(settled) copies"),
        F.expr("max(settled.n_tokens) n_tokens"),
        F.expr("sum(coalesce(settled.n_known, int(count > 0))) n_known"),
        F.expr("sum(coalesce(settled.log_counts, log10(count + 1))) log_counts"),
        F.expr("sum(coalesce(settled.score, log10_probability)) score"),
        F.array_join(F.collect_list(F.when(is_unseen, F.col("token"))), " ").alias(
            "new_words"
        ),
    )
    score_unseen = batches.batched_text_udf(
        partial(_score_words, model=model.pieces), "double"
    )
    log_total = float(np.log10(model.train_tokens + model.train_types + 1))
    copies = F.col("copies")
    scored = document_totals.select(
        "document.doc_id",
        "copies",
        "n_tokens",
        F.expr("n_known div copies AS n_known"),
        (F.col("log_counts") / copies - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        ((F.col("score") + score_unseen("new_words")) / copies).alias("score"),
    )
    return _explode_copies(scored)


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, using two explodes to limit the intermediate array size."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_RUN})) AS made"
    )
    repeated = chunks.selectExpr(
        "*", f"explode(sequence(1, least(copies - made, {_COPIES_PER_RUN}))) AS copy"
    )
    return repeated.drop("copies", "made", "copy")


def _count_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows, "text", _WORD_SLICE_BYTES):
        words, offsets = batches.split_words(pc.ascii_lower(batch["text"]))
        words = words.dictionary_encode()
        word_ids = words.indices.to_numpy()
        is_training = np.asarray(batch["training"])
        total_counts = np.bincount(word_ids)
        train_counts = np.bincount(
            word_ids[np.repeat(is_training, np.diff(offsets))],
            minlength=len(total_counts),
        )
        yield pa.record_batch(
            {"token": words.dictionary, "uses": total_counts, "count": train_counts}
        )
        yield pa.record_batch(
            {"token": [END_MARKER], "uses": [len(batch)], "count": [is_training.sum()]}
        )


def _compute_expected_piece_counts(
    rows: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(len(model.pieces))
    for batch in batches.slice_batches(rows, "token", _LATTICE_SLICE_BYTES):
        expected_counts += model.expected_counts(
            batch["token"], batch["count"].to_numpy()
        )
    yield batches.to_sparse_counts(expected_counts)


def _lattice_score(model: PieceModel, token_col: str) -> Column:
    def lattice_score(tokens: pa.Array) -> pa.Array:
        return pa.array(model.log_likelihoods(tokens) / np.log(10))

    return batches.batched_text_udf(lattice_score, "double", _LATTICE_SLICE_BYTES)(
        token_col
    )


def _score_words(texts: pa.Array, model: PieceModel) -> pa.Array:
    words, offsets = batches.split_words(texts)
    scores = model.log_likelihoods(words) if len(words) else np.zeros(0)
    return pa.array(
        np.bincount(batches.offsets_to_group_ids(offsets), scores, len(texts))
        / np.log(10)
    )


def _collect_frequent_tokens(tokens: DataFrame, limit: int) -> pa.Table:
    """Collect the tokens with the highest frequency per slot, up to ``limit`` slots, using a histogram cutoff."""
    slots = F.floor(F.octet_length("token") / FREQUENT_TOKEN_BYTES) + 1
    bucket = F.floor(4 * F.log2(F.col("uses") / slots))
    histogram = sorted(tokens.groupBy(bucket).agg(F.sum(slots)).collect(), reverse=True)
    n_buckets = np.searchsorted(
        np.cumsum([n_slots for _, n_slots in histogram]), limit, "right"
    )
    return tokens.filter(
        bucket >= histogram[n_buckets - 1][0] if n_buckets else F.lit(False)
    ).toArrow()


def _score_frequent_tokens(
    rows: Iterator[pa.RecordBatch], frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield one row of frequent-token partial sums per document, plus one row per rare token occurrence."""
    lookup_tokens = frequent["token"].combine_chunks().cast(pa.string())
    counts = frequent["count"].to_numpy()
    scores = frequent["log10_probability"].to_numpy()
    log_counts = np.log10(counts + 1)
    for batch in batches.slice_batches(rows, "text", _WORD_SLICE_BYTES):
        words, offsets = batches.split_words(pc.ascii_lower(batch["text"]))
        tokens = pa.concat_arrays([words, pa.repeat(END_MARKER, len(batch))])
        doc_indices = np.concatenate(
            (batches.offsets_to_group_ids(offsets), np.arange(len(batch)))
        )
        lookup_indices = pc.index_in(tokens, lookup_tokens).fill_null(-1).to_numpy()
        is_rare = lookup_indices < 0
        lookup_indices = lookup_indices[~is_rare]
        sum_by_document = partial(
            np.bincount, doc_indices[~is_rare], minlength=len(batch)
        )

        partial_sums = batches.build_struct_array(
            n_tokens=np.diff(offsets) + 1,
            n_known=sum_by_document(counts[lookup_indices] > 0).astype(np.int64),
            log_counts=sum_by_document(log_counts[lookup_indices]).astype(float),
            score=sum_by_document(scores[lookup_indices]).astype(float),
        )
        rare_tokens = tokens.filter(is_rare)
        for columns in (
            [batch["document"], pa.nulls(len(batch), pa.string()), partial_sums],
            [
                batch["document"].take(doc_indices[is_rare]),
                rare_tokens,
                pa.nulls(len(rare_tokens), partial_sums.type),
            ],
        ):
            yield pa.record_batch(columns, names=["document", "token", "settled"])
