"""Extract a page's main text as the maximum-scoring subsequence of its words and tags.

See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Words have positive scores and tags negative scores, so the best contiguous
region has a high text-to-markup ratio. Weights are learned from labelled pages: the more often a token
kind appears in the content, the higher the word score or the lower the tag penalty. Each score is
multiplied by a confidence derived from the enclosing *cues*, such as element names or classes. Cues
whose words are rarely content get low confidence. Each weight has a prior that labels can override.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm import batches
from waymark.llm.columns import with_fields
from waymark.llm.html_tokens import (
    BOX,
    CONTAINER,
    KINDS,
    LINK_WORDS,
    LIST,
    WORDS,
    Page,
    Token,
    tokenize_html,
)
from waymark.llm.sampling import bounded_sample

# Zones: inside the page's article landmark, outside it, or in a page without one.
ARTICLE, OUTSIDE, PLAIN = ZONES = "article", "outside", "plain"

# Penalty, measured in words, for a tag kind that never appears in content.
TAG_COST = 3.25
CONTAINER_COST = 25.0
# Prior content probabilities (default 0.5), and the strength of each prior as a token pseudocount.
PRIOR_SHARES = {
    (PLAIN, BOX): 0.8,
    (PLAIN, CONTAINER): 0.0,
    **dict.fromkeys(product([ARTICLE], [LIST, BOX, CONTAINER]), 0.999),
    **dict.fromkeys(product([OUTSIDE], [WORDS, LINK_WORDS]), 0.1),
}
PRIOR_TOKENS = 10
# Cues assumed to indicate boilerplate: element names, class or id words, and section id words.
BOILERPLATE_CUES = """
    <aside> <audio> <button> <canvas> <dialog> <footer> <form> <header> <hidden> <menu> <nav> <object> <select>
    <svg> <video>
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget
    #ads #comment #comments #disqus #footer #nav #newsletter #respond #sidebar""".split()
BOILERPLATE_SHARE = 0.01
# Cues at or above this content probability get full confidence. Text below MIN_CONFIDENCE is dropped.
CONFIDENT_SHARE = 0.25
MIN_CONFIDENCE = 0.05
# Maximum number of training features to retain, most frequent first.
MAX_FEATURES = 50_000

_REGION = pa.struct({"content_start": pa.int64(), "content_end": pa.int64()})
_CONTENT = pa.struct([pa.field("text", pa.string()), *_REGION])


@dataclass(frozen=True)
class TokenWeights:
    """Per-word and per-tag scores keyed by (zone, kind), plus all cue confidences below 1."""

    scores: dict[tuple[str, str], float]
    trusts: dict[str, float]

    @classmethod
    def from_counts(cls, counts: Mapping[str, tuple[int, int]]) -> "TokenWeights":
        """Estimate weights from each feature's (content, total) token counts."""

        def smoothed_probability(feature: str, prior: float) -> float:
            content_count, total_count = counts.get(feature, (0, 0))
            return (content_count + PRIOR_TOKENS * prior) / (total_count + PRIOR_TOKENS)

        scores = {}
        for zone, kind in product(ZONES, KINDS):
            probability = smoothed_probability(
                f"{PLAIN} {kind}", PRIOR_SHARES.get((PLAIN, kind), 0.5)
            )
            if zone != PLAIN:
                probability = smoothed_probability(
                    f"{zone} {kind}", PRIOR_SHARES.get((zone, kind), probability)
                )
            cost = CONTAINER_COST if kind == CONTAINER else TAG_COST
            scores[zone, kind] = (
                probability if kind in (WORDS, LINK_WORDS) else cost * (probability - 1)
            )
        priors = {cue: 0.5 for cue in counts if " " not in cue} | dict.fromkeys(
            BOILERPLATE_CUES, BOILERPLATE_SHARE
        )
        confidences = {
            cue: (smoothed_probability(cue, prior) / CONFIDENT_SHARE) ** 3
            for cue, prior in priors.items()
        }
        return cls(
            scores,
            {
                cue: confidence
                for cue, confidence in confidences.items()
                if confidence < 1
            },
        )


PRIOR_WEIGHTS = TokenWeights.from_counts({})


def label_by_landmarks(pages: DataFrame, max_pages: int = 5_000) -> DataFrame:
    """Generate weak labels for an unlabelled crawl from its HTML landmarks.

    Samples up to ``max_pages`` distinct pages and returns ``html``, ``content_start`` and
    ``content_end`` for those with an ``article`` or ``main`` element containing much of their text.
    """

    def find_article_offsets(source: str) -> tuple[int, int] | None:
        page = tokenize_html(source)
        article_range = _find_article_range(
            page, _scope_confidences(page, PRIOR_WEIGHTS)
        )
        return (
            _offsets(source, page, article_range.start, article_range.stop)
            if article_range
            else None
        )

    def find_batch_offsets(sources: pa.Array) -> pa.Array:
        return pa.array(map(find_article_offsets, sources.to_pylist()), _REGION)

    sample_df = bounded_sample(pages.select("html"), max_pages, F.col("html"))
    offsets_udf = batches.batched_text_udf(
        find_batch_offsets, "content_start bigint, content_end bigint"
    )
    return sample_df.select(
        "html", F.inline(F.array_compact(F.array(offsets_udf("html"))))
    )


def train_token_weights(
    labelled_df: DataFrame, hide_landmarks: bool = True
) -> TokenWeights:
    """Train token weights on all (html, content_start, content_end) rows, with offsets in code points.

    ``hide_landmarks`` ignores the article landmark to prevent label leakage; manual labels do not need
    it. Rows containing nulls are skipped. Returns the prior weights if no rows remain.
    """
    labelled_df = labelled_df.select("html", "content_start", "content_end").dropna()
    count_fn = partial(_count_features, hide_landmarks=hide_landmarks)
    counts = labelled_df.mapInArrow(
        count_fn, "feature string, inside bigint, total bigint"
    ).groupBy("feature")
    counts = counts.agg(F.sum("inside").alias("inside"), F.sum("total").alias("total"))
    top_features = counts.orderBy(F.desc("total"), "feature").take(MAX_FEATURES)
    return TokenWeights.from_counts(
        {feature: (inside, total) for feature, inside, total in top_features}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, with its ``content_start`` and ``content_end`` offsets.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    Low-confidence words inside the selected region, such as an advert between two paragraphs, are
    dropped. Ties resolve to the first region. Null pages and pages without content produce empty text
    and null offsets. Rows are processed independently.
    """
    schema = "text string, content_start bigint, content_end bigint"
    content = batches.batched_text_udf(
        partial(_extract_batch, weights=weights), schema
    )("html")
    return with_fields(pages, content, "text", "content_start", "content_end")


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the first maximum-sum range (Kadane's algorithm), or an empty range if no sum is positive."""
    best_sum, region = 0.0, (0, 0)
    running_sum, start = 0.0, 0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, index
        running_sum += score
        if running_sum > best_sum:
            best_sum, region = running_sum, (start, index + 1)
    return region


def _extract_batch(sources: pa.Array, weights: TokenWeights) -> pa.Array:
    return pa.array(
        [_extract_page_content(source.as_py(), weights) for source in sources], _CONTENT
    )


def _extract_page_content(
    source: str, weights: TokenWeights
) -> tuple[str, int | None, int | None]:
    page = tokenize_html(source)
    confidences = _scope_confidences(page, weights)
    article_range = _find_article_range(page, confidences)
    start, end = best_region(
        weights.scores[_zone(index, article_range), token.kind]
        * _token_size(token)
        * confidences[token.scope]
        for index, token in enumerate(page.tokens)
    )
    region = page.tokens[start:end]
    fragments = (
        " " if token.words and confidences[token.scope] < MIN_CONFIDENCE else token.text
        for token in region
    )
    text = " ".join("".join(fragments).split())
    return (text, *_offsets(source, page, start, end)) if text else ("", None, None)


def _scope_confidences(page: Page, weights: TokenWeights) -> list[float]:
    """Compute each scope's confidence as its minimum cue confidence times its parent's confidence."""
    confidences = [
        min((weights.trusts.get(cue, 1.0) for cue in scope.cues), default=1.0)
        for scope in page.scopes
    ]
    wrapper_id = _frame(page, confidences)
    while wrapper_id:
        confidences[wrapper_id], wrapper_id = 1.0, page.scopes[wrapper_id].parent
    for scope_id, scope in enumerate(page.scopes):
        confidences[scope_id] *= confidences[scope.parent]
    return confidences


def _frame(page: Page, local_confidences: list[float]) -> int:
    """Return the ID of the low-confidence scope that wraps the main content, or 0 if there is none.

    Such a wrapper's cues only describe layout. It must have more words than the trusted part of the
    page, and either higher-ranked landmarks or nearly all of the words.
    """
    wrapper_ids, is_eligible = [0], [True]
    for scope_id, scope in enumerate(page.scopes[1:], start=1):
        is_low_confidence = local_confidences[scope_id] < MIN_CONFIDENCE
        wrapper_ids.append(scope_id if is_low_confidence else wrapper_ids[scope.parent])
        is_explicit_boilerplate = is_low_confidence and any(
            cue[0] == "<" and cue != "<form>" for cue in scope.cues
        )
        is_eligible.append(is_eligible[scope.parent] and not is_explicit_boilerplate)
    word_counts, ranks = Counter(), Counter()
    for token in page.tokens:
        word_counts[wrapper_ids[token.scope]] += token.words * (token.kind == WORDS)
    for landmark in page.landmarks:
        ranks[wrapper_ids[landmark.scope]] |= 2 if landmark.name == "h1" else 1
    is_root_sparse = not ranks[0] & 1 and word_counts[0] < PRIOR_TOKENS
    candidates = (
        (ranks[wrapper], count, wrapper)
        for wrapper, count in word_counts.items()
        if is_eligible[wrapper]
        if (
            count > word_counts[0]
            if ranks[wrapper] > ranks[0]
            else is_root_sparse and count > 10 * word_counts[0] + 10
        )
    )
    return max(candidates, default=[0])[-1]


def _find_article_range(page: Page, confidences: list[float]) -> range:
    """Return the token range of the best landmark with at least 20% of the trusted words, or an empty range."""
    prefix_sums = [
        0,
        *accumulate(
            token.words * (confidences[token.scope] >= MIN_CONFIDENCE)
            for token in page.tokens
        ),
    ]
    # Prefer <article> over <main> unless it covers only a small part of it.
    candidates = (
        (
            (4 if name == "article" else 1) * (prefix_sums[end] - prefix_sums[start]),
            -start,
            end,
        )
        for name, _, start, end in page.landmarks
        if name != "h1"
        and 5 * (prefix_sums[end] - prefix_sums[start]) >= max(prefix_sums[-1], 1)
    )
    _, negated_start, end = max(candidates, default=(0, 0, 0))
    return range(-negated_start, end)


def _zone(index: int, article_range: range) -> str:
    return (
        PLAIN if not article_range else ARTICLE if index in article_range else OUTSIDE
    )


def _offsets(source: str, page: Page, start: int, end: int) -> tuple[int, int]:
    return page.tokens[start].at, (
        page.tokens[end].at if end < len(page.tokens) else len(source)
    )


def _token_size(token: Token) -> int:
    return token.words if token.kind in (WORDS, LINK_WORDS) else 1


def _count_features(
    rows: Iterator[pa.RecordBatch], hide_landmarks: bool
) -> Iterator[pa.RecordBatch]:
    """Count words per cue, and tokens per (zone, kind) excluding those the priors classify as boilerplate.

    A contiguous label cannot exclude embedded boilerplate, so boilerplate inside it is not counted at all.
    """
    for batch in rows:
        content_counts, totals = Counter(), Counter()
        for source, start, end in zip(*batch.to_pydict().values()):
            page = tokenize_html(source)
            confidences = _scope_confidences(page, PRIOR_WEIGHTS)
            article_range = (
                range(0) if hide_landmarks else _find_article_range(page, confidences)
            )
            content_words = [0] * len(confidences)
            total_words = [0] * len(confidences)
            for index, token in enumerate(page.tokens):
                is_content = start <= token.at < end
                is_trusted = confidences[token.scope] >= MIN_CONFIDENCE
                if is_trusted:
                    feature = f"{_zone(index, article_range)} {token.kind}"
                    content_counts[feature] += is_content * _token_size(token)
                    totals[feature] += _token_size(token)
                content_words[token.scope] += token.words * (is_trusted and is_content)
                total_words[token.scope] += token.words * (is_trusted or not is_content)
            for scope_id, (parent_id, cues) in reversed(list(enumerate(page.scopes))):
                content_words[parent_id] += content_words[scope_id]
                total_words[parent_id] += total_words[scope_id]
                content_counts.update(dict.fromkeys(cues, content_words[scope_id]))
                totals.update(dict.fromkeys(cues, total_words[scope_id]))
        if totals:
            counts = {
                "inside": [content_counts[feature] for feature in totals],
                "total": list(totals.values()),
            }
            yield pa.record_batch({"feature": list(totals), **counts})
