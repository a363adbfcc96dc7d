"""Tests for the subword lattice and lattice-based document scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import collect_dicts
from waymark.llm.lattice import END_MARKER, PieceModel
from waymark.llm.lm_scoring import (
    _collect_frequent_tokens,
    fit_corpus_model,
    score_documents,
)
from waymark.llm.queries import PIECE_VOCABULARY
from waymark.llm.tokenizer_files import resolve_tokenizer_path

WEIGHTS = {
    " a": 5,
    "a": 9,
    "b": 7,
    "ab": 4,
    " ab": 3,
    "aba": 2,
    "bb": 1,
    "é": 2,
    " ": 3,
    "a b": 8,
}
PIECE_MODEL = PieceModel.from_weights(
    {piece.encode(): weight for piece, weight in WEIGHTS.items()}
)


def expected_segmentation_stats(token, model):
    probabilities = dict(zip(model.pieces, np.exp(model.log_probabilities)))
    return brute_force.enumerate_segmentation_stats(
        (token if token == END_MARKER else f" {token}").encode(), probabilities
    )


def tokens_of(text):
    return [*brute_force.words(brute_force.ascii_lower(text)), END_MARKER]


def test_forward_backward_matches_brute_force_segmentation():
    tokens = ["a", "abab", END_MARKER, "ababbaba", "éaé", "z😀ab", "bbbbbb"]
    expected = [expected_segmentation_stats(token, PIECE_MODEL) for token in tokens]
    actual = PIECE_MODEL.log_likelihoods(pa.array(tokens))
    assert actual == pytest.approx([math.log(likelihood) for likelihood, _ in expected])

    counts = np.arange(1, len(tokens) + 1)
    piece_counts = [
        sum(n * freqs[piece] for n, (_, freqs) in zip(counts, expected))
        for piece in PIECE_MODEL.pieces
    ]
    assert PIECE_MODEL.expected_counts(pa.array(tokens), counts) == pytest.approx(
        piece_counts
    )


def test_very_long_word_does_not_underflow():
    short_score, long_score = PIECE_MODEL.log_likelihoods(
        pa.array(["ab" * 1_000, "ab" * 10_000])
    )
    assert (
        long_score == pytest.approx(10 * short_score, rel=0.01) and long_score < -10_000
    )


def test_pretrained_vocabulary_is_normalized_and_scores_real_words_higher():
    model = PieceModel.from_sentencepiece(resolve_tokenizer_path(PIECE_VOCABULARY))
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)
    real_score, shuffled_score = model.log_likelihoods(
        pa.array(["information", "ntofmiriona"])
    )
    assert real_score > shuffled_score + 10


@pytest.mark.parametrize("frequent_tokens", [0, 2, 1_000])
def test_scores_seen_unseen_and_edge_case_documents(documents, frequent_tokens):
    corpus = ["AB ab\tba É", "ab bb ab", None, "aba ab held"]
    model = fit_corpus_model(
        documents(corpus), PIECE_MODEL, is_training=F.expr("nullif(doc_id, 3) < 3")
    )
    train_counts = Counter(token for text in corpus[:3] for token in tokens_of(text))
    smoothed_total = train_counts.total() + len(train_counts) + 1

    rows = [(None, "ba"), *enumerate([*corpus, "", "new new ab", "ab bb " * 200_000])]
    rows[6:7] *= 3
    df = documents(rows).selectExpr("*", "1 token", "2 score", "3 document")
    actual = collect_dicts(
        score_documents(df, model, frequent_tokens).orderBy("doc_id")
    )
    assert [row["doc_id"] for row in actual] == [None, 0, 1, 2, 3, 4, 5, 5, 5, 6]
    for row, (_, text) in zip(actual, rows, strict=True):
        counts = Counter(tokens_of(text))
        assert row["n_tokens"] == counts.total()
        assert row["n_known"] == sum(
            n for token, n in counts.items() if token in train_counts
        )
        base_score = sum(
            n * math.log10((train_counts[token] + 1) / smoothed_total)
            for token, n in counts.items()
        )
        score = sum(
            n * math.log10(expected_segmentation_stats(token, model.pieces)[0])
            for token, n in counts.items()
        )
        assert (row["base_score"], row["score"]) == pytest.approx((base_score, score))


def test_training_increases_likelihood_and_ignores_held_out_texts(documents):
    train_texts = ["bb bbb bb"] * 5
    is_training = F.col("doc_id") < 5

    def fit_and_score(held_out_text, iterations):
        df = documents([*train_texts, held_out_text])
        model = fit_corpus_model(
            df, PIECE_MODEL, is_training, iterations, prior_weight=1.0
        )
        return model.pieces.log_likelihoods(pa.array(["bbbb"]))[0]

    assert (
        fit_and_score("aaa", 0) + 1
        < fit_and_score("aaa", 2)
        == pytest.approx(fit_and_score("bab b", 2))
    )


def test_collects_frequent_long_token_to_avoid_shuffling_it(documents):
    model = fit_corpus_model(
        documents([f"{'ab' * 100} b{'a' * n}" for n in range(40)]),
        PIECE_MODEL,
        iterations=0,
    )
    assert (
        "ab" * 100
        in _collect_frequent_tokens(model.tokens, limit=6)["token"].to_pylist()
    )


def test_handles_empty_input(documents):
    model = fit_corpus_model(documents([]), PIECE_MODEL)
    assert model.train_tokens == 0 and score_documents(documents([]), model).isEmpty()
