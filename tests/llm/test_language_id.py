"""Tests for mixed-language identification. The model is trained on even doc ids and tested on odd ones."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import executed_plans, collect_dicts, collect_sorted_tuples
from waymark.llm import language_id
from waymark.llm.language_id import (
    identify_languages,
    keep_identified,
    train_language_model,
)


@pytest.fixture(scope="module")
def corpus(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus.filter("doc_id % 2 = 0"))


@pytest.fixture(scope="module")
def prose(corpus):
    """Return held-out text for each language, built from lines too long to be boilerplate."""
    lines = corpus.filter("doc_id % 2 = 1").selectExpr(
        "lang", r"explode(split(text, '\n')) line"
    )
    lines = collect_sorted_tuples(
        lines.filter(r"length(line) > 200 AND line RLIKE '^[\\p{L} .,]+$'")
    )
    return {
        lang: " ".join(line for line_lang, line in lines if line_lang == lang)
        for lang in dict(lines)
    }


@pytest.fixture
def identify(documents, model):
    return lambda texts, **options: collect_dicts(
        identify_languages(documents(texts), model, **options).orderBy("doc_id")
    )


def test_recovers_languages_and_proportions(identify, prose):
    mixtures = [{"de": 1.0}, {"en": 0.7, "fr": 0.3}, {"es": 0.5, "de": 0.3, "en": 0.2}]
    mixtures.append({"fr": 0.4, "en": 0.3, "es": 0.2, "de": 0.1})
    texts = [
        " ".join(prose[lang][: int(4_000 * weight)] for lang, weight in mix.items())
        for mix in mixtures
    ]
    for row, expected in zip(identify(texts), mixtures):
        actual = {part["lang"]: part["proportion"] for part in row["mixture"]}
        assert list(actual) == list(expected) and actual == pytest.approx(
            expected, abs=0.04
        )
        assert row["score"] == pytest.approx(expected[row["lang_pred"]], abs=0.04)


def test_selected_languages_match_em_over_all_subsets(identify, model, prose):
    rng = random.Random(1)
    texts = [
        " ".join(prose[lang][: rng.choice([0, 0, 15, 300, 900])] for lang in prose)
        + " the"
        for _ in range(25)
    ]
    for row, text in zip(identify(texts), texts):
        segments, fits = (
            language_id._SegmentLikelihoods(pa.array([text]), model).likelihoods.T,
            [],
        )
        for subset in (
            list(indices)
            for size in range(1, 5)
            for indices in combinations(range(4), size)
        ):
            weights = np.full(len(subset), 1 / len(subset))
            for _ in range(50):
                weights = np.mean(
                    [
                        weights * seg[subset] / (weights @ seg[subset])
                        for seg in segments
                    ],
                    axis=0,
                )
            score = np.log(segments[:, subset] @ weights).sum() - len(subset) * (
                20 + np.log(len(segments)) / 2
            )
            fits.append((score, dict(zip(np.take(model.languages, subset), weights))))
        expected = max(fits, key=lambda fit: fit[0])[1]
        assert {
            part["lang"]: part["proportion"] for part in row["mixture"]
        } == pytest.approx(expected, abs=0.01)


def test_unseen_languages_and_gibberish_score_low(identify):
    rng = random.Random(1)
    # These texts are synthetic.
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(40)
    )
    texts = [
        "Сегодня хорошая погода, и мы идём гулять в парк",
        "今天天气很好我们一起去公园散步吧",
        gibberish,
    ]
    assert all(
        row["score"] < 0.2 and row["lang_pred"] != "und" for row in identify(texts)
    )


def test_handles_300_languages_and_breaks_ties(documents):
    rng = random.Random(2)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=40)) for _ in range(300)]
    labelled_df = documents([*texts, texts[7]]).selectExpr(
        "*", "format_string('%03d', doc_id) AS lang"
    )
    result_df = identify_languages(labelled_df, train_language_model(labelled_df))
    assert collect_sorted_tuples(
        result_df.filter("lang != lang_pred"), "lang", "lang_pred"
    ) == [("300", "007")]


def test_penalty_controls_detection_of_short_foreign_quotation(identify, prose):
    text = f"{prose['en'][:2_000]} {prose['de'][:100]}"
    assert [
        len(identify([text], penalty=penalty)[0]["mixture"]) for penalty in (20, 2_000)
    ] == [2, 1]


def test_prediction_is_independent_of_adjacent_rows(documents, model, prose):
    def score_between(adjacent_text):
        df = documents([adjacent_text, "de en", adjacent_text]).coalesce(1)
        return collect_dicts(identify_languages(df, model))[1]["score"]

    assert (
        0
        < score_between(prose["es"][:50])
        == pytest.approx(score_between(prose["de"][:77]))
    )


def test_handles_edge_case_rows(identify, documents, model, prose):
    texts = [None, "", "12 ... ½ 😀", "漢", (prose["fr"][:1_000] + " ") * 1_500]
    predictions = identify(texts)
    assert [(r["lang_pred"], r["score"], r["mixture"]) for r in predictions[:3]] == [
        ("und", 0, [])
    ] * 3
    assert (
        predictions[3]["lang_pred"] in model.languages
        and predictions[4]["lang_pred"] == "fr"
    )

    no_majority_text = " ".join(prose[lang][:900] for lang in ("de", "en", "es"))
    rows = [(1, prose["de"][:300])] * 2 + [
        (None, prose["es"][:300]),
        (2, "..."),
        (3, no_majority_text),
    ]
    df = documents(rows).selectExpr("*", "'xx' lang", "5 guess")
    filtered_df = keep_identified(df, model)
    assert filtered_df.columns == df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "lang", "guess") == [
        (1, "de", 5)
    ] * 2 + [(None, "es", 5)]


def test_filter_evaluates_udf_once_without_shuffle(corpus, model):
    (plan,) = executed_plans(keep_identified, corpus, model)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_model_trained_without_labels_predicts_undetermined(documents):
    unlabelled_df = documents(["some words"]).selectExpr("*", "string(NULL) lang")
    model = train_language_model(unlabelled_df)
    assert collect_sorted_tuples(
        identify_languages(unlabelled_df, model), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(
        documents([]), train_language_model(unlabelled_df.limit(0))
    ).isEmpty()
