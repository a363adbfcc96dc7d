"""Detect credentials in text, using regexes for known formats and a randomness score for the rest.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are
trained on labelled samples. Each long run of key characters is scored by the models' log-likelihood
ratio and is reported if it is much more likely under the random model.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.arrays import evaluate_once
from waymark.llm import batches
from waymark.llm.columns import with_fields
from waymark.llm.sampling import bounded_sample

KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
SEEDS_PER_TEXT = 16
ORDER = 2
# Interpolation weights for the uniform model and for contexts of zero, one and two characters.
INTERPOLATION = (0.02, 0.18, 0.3, 0.5)

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
SECRETS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, log_ratio: double>>"
)

# Words commonly used in identifiers, regardless of the corpus language.
CODE_WORDS = """
    abstract account adapter application archive array async backup binary buffer builder cache
    callback check class client column config connection context controller count create cursor
    database default delete directory display document element error event exception export factory
    field file filter format function get global graph group handler header helper http image
    implementation index initialize input instance interface item job json key layout length library
    limit list listener load local logger manager mapping max memory message method model module name
    network number object option output package page parameter parser path payload policy process
    profile project property provider public query queue read record request resource response result
    retry schema search security service session set settings size source status stream string system
    table template test thread timeout transaction type update user utility validate value version
    view widget window worker write
""".split()

_START_SYMBOL = len(KEY_CHARACTERS)
_NUM_SYMBOLS = _START_SYMBOL + 1
_BYTE_TO_SYMBOL = np.full(256, _START_SYMBOL, np.uint8)
_BYTE_TO_SYMBOL[list(KEY_CHARACTERS.encode())] = np.arange(_START_SYMBOL)
_SECRET_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "log_ratio": pa.float64(),
    }
)


@dataclass(frozen=True)
class RandomnessModel:
    """Lookup table of log P(random) - log P(ordinary) for each character given the previous two."""

    log_ratios: np.ndarray

    def score_runs(self, data: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
        """Return the start, end and log-likelihood ratio of each run of ``min_length`` or more key characters."""
        starts, ends, run_ids, transition_ids = _extract_transitions(data, min_length)
        return (
            starts,
            ends,
            np.bincount(run_ids, self.log_ratios[transition_ids], len(starts)),
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to all rows of (``sample`` string, ``is_random`` boolean).

    Rows containing nulls are skipped. If either class has no samples, the model detects nothing.
    """

    def count_transitions(record_batches):
        counts = np.zeros((2, _NUM_SYMBOLS ** (ORDER + 1)), np.int64)
        # Drop nulls here: a Spark filter would be pushed down and evaluate the sample expressions twice.
        for batch in map(pa.RecordBatch.drop_null, record_batches):
            for label in (0, 1):
                texts = batch["sample"].filter(
                    pc.equal(batch["is_random"], bool(label))
                )
                for chunk in batches.slice_ranges(texts):
                    data, _ = batches.utf8_buffers(
                        batches.wrap_texts(texts[chunk], "", " ")
                    )
                    np.add.at(counts[label], _extract_transitions(data, 1)[-1], 1)
        yield batches.to_sparse_counts(counts)

    labelled_df = samples.select("sample", "is_random")
    counts = batches.sum_sparse_counts(
        labelled_df, count_transitions, (2, *[_NUM_SYMBOLS] * (ORDER + 1))
    )
    if not (counts[0].any() and counts[1].any()):
        return RandomnessModel(np.zeros(counts[0].size, np.float32))
    log_ratios = np.log(
        _interpolate_probabilities(counts[1]) / _interpolate_probabilities(counts[0])
    )
    return RandomnessModel(log_ratios.astype(np.float32).ravel())


def bootstrap_samples(documents: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Generate labelled samples from at most ``max_documents`` texts of an unlabelled corpus.

    Ordinary samples are the texts with regex matches removed, plus synthetic identifiers and
    numbers in common styles. Random samples are digests of the texts in common key encodings.
    """
    texts = bounded_sample(
        documents.select("text").dropna(), max_documents, F.col("text")
    )
    redacted_text = F.col("text")
    for pattern, _, _ in PATTERNS.values():
        redacted_text = F.regexp_replace(redacted_text, pattern, " ")
    seeds_sql = (
        f"transform(sequence(1, {SEEDS_PER_TEXT}), n -> sha2(concat(digest, n), 256))"
    )
    seeds = texts.select(evaluate_once(F.sha2("text", 256)).alias("digest")).selectExpr(
        f"explode({seeds_sql}) seed"
    )

    def build_samples(df: DataFrame, is_random: bool, *columns: Column) -> DataFrame:
        return df.select(F.concat_ws(" ", *columns), F.lit(is_random)).toDF(
            "sample", "is_random"
        )

    ordinary_df = build_samples(texts, False, redacted_text).union(
        build_samples(seeds, False, *_generate_identifiers())
    )
    return ordinary_df.union(build_samples(seeds, True, *_keys()))


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> DataFrame:
    """Add a ``secrets`` column of (kind, start, end, log_ratio) findings, sorted by start, then kind.

    Offsets are in code points, and ends are exclusive. Every pattern's leftmost, non-overlapping
    matches are reported with a null ratio. The model also reports runs of at least ``min_length`` key
    characters as kind ``random``, unless they are contained in a pattern match. Rows are scanned
    independently, and a null or empty text has no secrets.
    """
    scan = partial(
        _scan_batch, model=model, min_length=min_length, min_log_ratio=min_log_ratio
    )
    findings = batches.batched_text_udf(scan, f"struct<secrets: {SECRETS_SCHEMA}>")(
        "text"
    )
    return with_fields(documents, findings, "secrets")


def _scan_batch(
    texts: pa.Array, model: RandomnessModel, min_length: int, min_log_ratio: float
):
    spans_by_row: dict[int, list[tuple]] = {}
    for kind, (pattern, group, min_group_length) in PATTERNS.items():
        # Arrow's regex matcher is fast but returns no offsets, so use it only as a prefilter.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_numpy():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans = [
                (kind, *match.span(), None)
                for match in matches
                if len(match[group]) >= min_group_length
            ]
            spans_by_row.setdefault(int(row), []).extend(spans)

    data, offsets = batches.utf8_buffers(batches.wrap_texts(texts, "", " "))
    starts, ends, log_ratios = model.score_runs(data, min_length)
    starts, ends, log_ratios = (
        values[log_ratios > min_log_ratio] for values in (starts, ends, log_ratios)
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    code_point_starts = batches.count_code_points(data, offsets[rows], starts)
    for row, start, length, log_ratio in zip(
        rows, code_point_starts, ends - starts, log_ratios
    ):
        spans_by_row.setdefault(int(row), []).append(
            (RANDOM, start, start + length, log_ratio)
        )

    secrets = [
        _drop_nested_random_spans(spans_by_row.get(row, []))
        for row in range(len(texts))
    ]
    return batches.build_struct_array(
        secrets=pa.array(secrets, pa.list_(_SECRET_ARROW_TYPE))
    )


def _drop_nested_random_spans(spans: list[tuple]) -> list[tuple]:
    """Sort the spans and drop any ``random`` span contained in another span."""
    filtered_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))):
        if span[0] != RANDOM or span[2] > max_end:
            filtered_spans.append(span)
        max_end = max(max_end, span[2])
    return filtered_spans


def _extract_transitions(data: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """Return each run's start and end, and each character's run id and transition table index."""
    symbols = _BYTE_TO_SYMBOL[data]
    starts, ends = batches.find_true_runs(symbols != _START_SYMBOL)
    starts, ends = (
        starts[ends - starts >= min_length],
        ends[ends - starts >= min_length],
    )
    offsets = batches.sizes_to_offsets(ends - starts)
    run_ids = batches.offsets_to_group_ids(offsets)
    pos_in_run = np.arange(len(run_ids)) - offsets[run_ids]
    positions = starts[run_ids] + pos_in_run
    transition_ids = np.zeros(len(run_ids), np.int64)
    for lag in range(ORDER, -1, -1):
        lagged_symbols = symbols.take(positions - lag, mode="clip")
        transition_ids = transition_ids * _NUM_SYMBOLS + np.where(
            pos_in_run >= lag, lagged_symbols, _START_SYMBOL
        )
    return starts, ends, run_ids, transition_ids


def _interpolate_probabilities(counts: np.ndarray) -> np.ndarray:
    """Interpolate P(character | context) over all context lengths; unseen contexts back off to shorter ones."""
    estimate = np.full(_NUM_SYMBOLS, 1 / _START_SYMBOL)
    mixture = INTERPOLATION[0] * estimate
    for context_length, weight in enumerate(INTERPOLATION[1:]):
        ngram_counts = counts.sum(axis=tuple(range(ORDER - context_length)))
        estimate = (ngram_counts + _START_SYMBOL * estimate) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _START_SYMBOL
        )
        mixture = mixture + weight * estimate
    return mixture


def _keys() -> list[Column]:
    """Generate synthetic keys from ``seed``: hex in both cases, and mixed- and single-case Base64 variants."""
    base64 = F.rtrim(F.base64(F.unhex("seed")), F.lit("="))
    alphanumeric = F.translate(base64, "+/", "")
    url_safe = F.translate(F.reverse(base64), "+/", "-_")
    return [
        F.col("seed"),
        F.upper("seed"),
        base64,
        url_safe,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]


def _generate_identifiers() -> list[Column]:
    """Generate identifiers in each naming style from three code words and a number chosen by ``seed``."""
    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    words = [
        vocabulary[F.pmod(F.hash("seed", F.lit(n)), len(CODE_WORDS))] for n in range(3)
    ]
    capitalized = [F.initcap(word) for word in words]
    number = F.pmod(F.xxhash64("seed"), 10**18).cast("string")
    return [
        F.concat(words[0], *capitalized[1:]),
        F.concat(*capitalized, F.right(number, F.lit(1))),
        F.upper(F.concat_ws("_", *words)),
        *(F.concat_ws(separator, *words) for separator in "_-/"),
        F.concat_ws("-", words[0], F.left(number, F.lit(4)), F.right(number, F.lit(2))),
        number,
    ]
