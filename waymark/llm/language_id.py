"""Identify the languages of each document using a mixture model.

Each language is a distribution over hashed byte n-grams. A document is split into short segments,
each assumed to be monolingual, and expectation-maximization (EM) estimates the language proportions
from the segment likelihoods. Languages are then added in descending order of proportion, and the set
with the best penalized likelihood is selected. See Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents" (2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm import batches
from waymark.llm.columns import pack_row, unpack_row, with_fields

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
BUCKET_BITS = 17
# Count and score this many languages at a time, so task memory does not grow with the number of labels.
LANGUAGES_PER_GROUP = 16
SEGMENT_BYTES = 32
ITERATIONS = 6
# Interpolation weights for per-language n-gram frequencies, the cross-language mean, and a uniform distribution.
SMOOTHING = (0.98, 0.01, 0.01)
# A segment is out of distribution if random letters from an alphabet of this size give a higher likelihood.
FOREIGN_ALPHABET = 32

PREDICTION_SCHEMA = """struct<lang_pred: string, score: double,
    mixture: array<struct<lang: string, proportion: double>>>"""

_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, their log priors, and sparse weights for each language's observed n-grams."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    cells: np.ndarray
    """Sorted (language index, n-gram bucket) pairs, each packed into one integer."""
    gains: np.ndarray
    """Log-likelihood ratio of each cell relative to a language with no observations in that bucket."""
    foreign_gains: np.ndarray
    """Log-likelihood ratios for the random-letter baseline, indexed by n-gram length and bucket."""

    def tables(self) -> Iterator[np.ndarray]:
        """Yield a dense gain table of shape (buckets, languages) for each language group."""
        yield self._first_table
        yield from map(
            self._table,
            range(LANGUAGES_PER_GROUP, len(self.languages), LANGUAGES_PER_GROUP),
        )

    @cached_property
    def _first_table(self) -> np.ndarray:
        return self._table(0)

    def _table(self, start: int) -> np.ndarray:
        table = np.zeros(
            (1 << BUCKET_BITS, min(LANGUAGES_PER_GROUP, len(self.languages) - start)),
            np.float32,
        )
        group_slice = slice(
            *np.searchsorted(
                self.cells, np.array([start, start + table.shape[1]]) << BUCKET_BITS
            )
        )
        lang_ids, buckets = np.divmod(self.cells[group_slice], len(table))
        table[buckets, lang_ids - start] = self.gains[group_slice]
        return table


def train_language_model(
    documents: DataFrame, label_col: str = "lang"
) -> LanguageModel:
    """Train a model from the n-gram counts of all rows with a non-null text and label.

    Any number of labels is supported. Each adds only its observed buckets to the model, at most 1.5 MB.
    """
    labelled_df = documents.select(
        "text", F.col(label_col).cast("string").alias("label")
    ).dropna()
    doc_counts = dict(sorted(labelled_df.groupBy("label").count().collect()))
    counts = labelled_df.mapInArrow(
        partial(_count_ngrams, languages=tuple(doc_counts)),
        "cell bigint, amount double",
    )
    counts = (
        counts.groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .sort_by("cell")
    )
    return model_from_counts(
        doc_counts, counts["cell"].to_numpy(), counts["amount"].to_numpy()
    )


def model_from_counts(
    doc_counts: dict[str, int], cells: np.ndarray, cell_counts: np.ndarray
) -> LanguageModel:
    """Build a model from per-language document counts and the n-gram counts of the sorted ``cells``."""
    lang_ids, buckets = np.divmod(cells, 1 << BUCKET_BITS)
    frequencies = cell_counts / np.bincount(lang_ids, cell_counts)[lang_ids]
    lang_weight, pooled_weight, uniform_weight = SMOOTHING
    mean_frequencies = np.bincount(buckets, frequencies, 1 << BUCKET_BITS) / max(
        len(doc_counts), 1
    )
    unseen_probs = pooled_weight * mean_frequencies + uniform_weight / len(
        mean_frequencies
    )
    random_probs = [
        1 / min(FOREIGN_ALPHABET**length, 2**BUCKET_BITS) / len(NGRAM_BYTES)
        for length in NGRAM_BYTES
    ]
    ratios = 1 + lang_weight * frequencies / unseen_probs[buckets], np.divide.outer(
        random_probs, unseen_probs
    )
    # Each byte appears in several n-grams, so scale down to avoid counting them as independent evidence.
    gains = ((np.log(ratio) / len(NGRAM_BYTES)).astype(np.float32) for ratio in ratios)
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(tuple(doc_counts), np.log(priors), cells, *gains)


def predict_languages(
    text: Column | str, model: LanguageModel, penalty: float = 20.0
) -> Column:
    """Return a struct column of ``lang_pred``, ``score`` and ``mixture``, predicted from the text alone.

    ``mixture`` lists any number of languages in descending order of proportion. Each additional language
    must raise the log-likelihood by ``penalty`` plus half the log of the segment count. ``lang_pred`` is
    the primary language. ``score`` is the product of its proportion, the posterior probability of that
    language for its part of the text, and the fraction of the text that is in any known language.
    Ties are broken by language name. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0 and an empty mixture.
    """
    predict_fn = partial(_predict_batch, model=model, penalty=penalty)
    slice_bytes = batches.SLICE_BYTES // (len(model.languages) // 64 + 1)
    return batches.batched_text_udf(predict_fn, PREDICTION_SCHEMA, slice_bytes)(text)


def identify_languages(
    documents: DataFrame, model: LanguageModel, **options: float
) -> DataFrame:
    """Add the ``predict_languages`` fields as columns. Rows are processed independently."""
    prediction = predict_languages("text", model, **options)
    return with_fields(documents, prediction, "lang_pred", "score", "mixture")


def keep_identified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose primary language scores at least ``min_score``, and set ``lang`` to it.

    Rows with an undetermined language are always dropped.
    """
    predictions_df = pack_row(documents, guess=predict_languages("text", model))
    is_accepted = (F.col("guess.score") >= min_score) & (F.size("guess.mixture") > 0)
    # A plain filter would be pushed below the projection, causing Spark to evaluate the UDF twice.
    accepted_df = predictions_df.select(
        "row", F.explode(F.when(is_accepted, F.array("guess.lang_pred"))).alias("lang")
    )
    return unpack_row(accepted_df, lang=F.col("lang"))


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, for each n, and the text offsets.

    Letters are lowercased, and each run of other ASCII characters collapses to one space. Texts get a
    trailing space and are implicitly left-padded with spaces, so none is empty and no n-gram spans two.
    """
    data, offsets = batches.utf8_buffers(
        batches.wrap_texts(pc.utf8_lower(texts), "", " ")
    )
    data = _LETTERS_ONLY[data]
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    data = data[keep_mask].astype(np.uint32)
    offsets = np.searchsorted(np.flatnonzero(keep_mask), offsets)

    ngrams, buckets = data, []
    for length in range(2, max(NGRAM_BYTES) + 1):
        prefixes = np.roll(ngrams, 1)
        prefixes[offsets[:-1]] = int.from_bytes(b" " * (length - 1))
        ngrams = prefixes << 8 | data
        if length in NGRAM_BYTES:
            buckets.append(ngrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS))
    return buckets, offsets


def _count_ngrams(
    rows: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per partition for the first ``LANGUAGES_PER_GROUP`` languages seen, else per batch."""

    def to_record_batch(lang_id: int, counts: np.ndarray) -> pa.RecordBatch:
        buckets = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "cell": buckets + (lang_id << BUCKET_BITS),
                "amount": counts[buckets].astype(float),
            }
        )

    running_counts: dict[int, np.ndarray] = {}
    for batch in batches.slice_batches(rows, "text"):
        buckets, offsets = _ngram_buckets(batch["text"])
        labels = pc.index_in(
            batch["label"].cast(pa.string()), pa.array(languages)
        ).to_numpy()
        byte_labels = np.repeat(labels, np.diff(offsets))
        for lang_id in np.unique(labels).tolist():
            lang_mask = byte_labels == lang_id
            counts = np.bincount(
                np.concatenate([bucket[lang_mask] for bucket in buckets]),
                minlength=1 << BUCKET_BITS,
            )
            if lang_id in running_counts or len(running_counts) < LANGUAGES_PER_GROUP:
                running_counts[lang_id] = counts + running_counts.get(lang_id, 0)
            else:
                yield to_record_batch(lang_id, counts)
    yield from (to_record_batch(*item) for item in running_counts.items())


class _SegmentLikelihoods:
    """Per-language segment likelihoods for a batch of texts, with shape (languages, segments)."""

    def __init__(self, texts: pa.Array, model: LanguageModel):
        buckets, offsets = _ngram_buckets(texts)
        lengths = np.diff(offsets)
        self.sizes = np.maximum(lengths // SEGMENT_BYTES, 1)
        self.firsts = batches.sizes_to_offsets(self.sizes)[:-1]
        self.owners = text_ids = np.repeat(np.arange(len(texts)), self.sizes)
        segment_indices = np.arange(len(text_ids)) - self.firsts[text_ids]
        starts = (
            offsets[text_ids]
            + segment_indices * lengths[text_ids] // self.sizes[text_ids]
        )

        byte_gains = (
            sum(table.take(bucket, axis=0) for bucket in buckets)
            for table in model.tables()
        )
        gains = np.hstack(
            [np.add.reduceat(group, starts) for group in byte_gains]
        ).T.astype(float, order="C")
        self.logs = gains - gains.max(axis=0)
        self.is_foreign = np.add.reduceat(
            sum(map(np.take, model.foreign_gains, buckets)), starts
        ) > gains.max(axis=0)
        self.likelihoods = np.exp(self.logs)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-segment values for each text."""
        return np.add.reduceat(values, self.firsts, axis=-1)

    def responsibilities(
        self, proportions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's posterior over languages and its marginal likelihood under the mixture."""
        joint = np.repeat(proportions, self.sizes, axis=1) * self.likelihoods
        marginal = np.maximum(joint.sum(axis=0), np.finfo(float).tiny)
        return joint / marginal, marginal

    def fit(self, lang_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the languages in ``lang_mask`` and return each text's proportions and log-likelihood."""
        proportions = lang_mask / lang_mask.sum(axis=0)
        for _ in range(ITERATIONS):
            proportions = self.total(self.responsibilities(proportions)[0]) / self.sizes
        return proportions, self.total(np.log(self.responsibilities(proportions)[1]))


def _select_best_mixtures(
    segments: _SegmentLikelihoods, log_priors: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's proportions for the language set with the highest penalized likelihood."""
    monolingual_scores = segments.total(segments.logs)
    is_primary = np.arange(len(monolingual_scores))[:, None] == (
        monolingual_scores + log_priors
    ).argmax(axis=0)
    best_mix = is_primary.astype(float)
    best_score = (monolingual_scores * is_primary).sum(axis=0)

    unrestricted_mix, _ = segments.fit(np.ones_like(monolingual_scores))
    ranks = np.argsort(np.argsort(-unrestricted_mix, axis=0, kind="stable"), axis=0)
    for num_languages in range(2, len(monolingual_scores) + 1):
        cost = (num_languages - 1) * (penalty + np.log(segments.sizes) / 2)
        # Log-likelihoods are at most 0, so stop once the penalty alone rules out any larger set.
        if (-cost <= best_score).all():
            break
        proportions, log_likelihood = segments.fit(ranks < num_languages)
        score = log_likelihood - cost
        best_mix = np.where(score > best_score, proportions, best_mix)
        best_score = np.maximum(score, best_score)
    return best_mix


def _predict_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    rows = np.arange(len(texts))
    labels = pa.array([*model.languages, UNDETERMINED])
    primary_ids = np.zeros(len(texts), int)
    scores = np.zeros(len(texts))
    proportions = np.zeros((0, len(texts)))
    if model.languages:
        segments = _SegmentLikelihoods(texts, model)
        log_priors = model.log_priors[:, None]
        proportions = _select_best_mixtures(segments, log_priors, penalty)
        primary_ids = proportions.argmax(axis=0)

        responsibilities = segments.responsibilities(proportions)[0]
        primary_weights = responsibilities[
            primary_ids[segments.owners], np.arange(len(segments.owners))
        ]
        log_joint = segments.total(segments.logs * primary_weights) + log_priors
        posterior = np.exp(
            log_joint[primary_ids, rows] - np.logaddexp.reduce(log_joint, axis=0)
        )

        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        proportions = proportions * has_letter
        known_fraction = (
            1 - segments.total(segments.is_foreign.astype(float)) / segments.sizes
        )
        scores = np.minimum(
            proportions[primary_ids, rows] * posterior * known_fraction, 1.0
        )
        primary_ids = np.where(has_letter, primary_ids, len(model.languages))

    text_ids, lang_ids = np.nonzero(proportions.T)
    order = np.lexsort((-proportions[lang_ids, text_ids], text_ids))
    text_ids = text_ids[order]
    lang_ids = lang_ids[order]
    mixture = batches.build_struct_array(
        lang=labels.take(lang_ids), proportion=proportions[lang_ids, text_ids]
    )
    return batches.build_struct_array(
        lang_pred=labels.take(primary_ids),
        score=scores,
        mixture=batches.build_list_array(text_ids, len(texts), mixture),
    )
