"""Tests for column expressions against known expected values."""

import pytest
from pyspark.sql import functions as F

from waymark.functions import (
    arrays,
    lexical,
    outlines,
    phonetics,
    projection,
    similarity,
    text,
)


@pytest.fixture
def evaluate(spark):
    def run(function, *args):
        result = function(*(F.lit(arg) for arg in args))
        row = (
            spark.range(1)
            .select(*(result if isinstance(result, tuple) else [result]))
            .first()
        )
        return row if isinstance(result, tuple) else row[0]

    return run


@pytest.mark.parametrize(
    ("function", "argument", "expected"),
    [
        (
            text.clean_label,
            " l'Œuvre--d’Æsop\tstraße n°2 ",
            "L OEUVRE D AESOP STRASSE N 2",
        ),
        (text.clean_label, "e\u0301te\u0301", "E TE"),
        (text.label_code, "Nb logements (*)", "nb_logements"),
        (text.postal_form, "Sainte-Anne-Saint-Jean", "STE ANNE ST JEAN"),
        (text.postal_form, "Saint-Jean-le-Saint", "SAINT JEAN LE SAINT"),
        (text.postal_form, "Toussaint-Saintes-Maries", "TOUSSAINT SAINTES MARIES"),
        (text.postal_form, "?", None),
        (
            text.percent_encode,
            "a b+*~é%2F:/@._?#-",
            "a%20b%2B%2A%7E%C3%A9%252F:/@._?#-",
        ),
        (text.has_bad_spacing, "A \n", False),
        (lambda label: text.word_range(label, 2, 2), "RUE  DE LA GARE", "DE LA"),
        (lambda label: text.word_range(label, 4, 2), "RUE DE LA GARE", None),
        (lambda label: text.word_range(label, 1, 0), "RUE", None),
        (lexical.number_family, "151E1", "ROAD_NETWORK"),
        (lexical.number_family, "1ERE", "DATE"),
        (lexical.number_family, "XIV", "ROMAN"),
        (lexical.number_family, "12\n", None),
        (lexical.content_words, " LA DESSUS D  A1 LA", ["DESSUS", "A1"]),
        (
            lambda items: arrays.sorted_union(F.lit(None), items),
            [8, 2, 4, 2],
            [2, 4, 8],
        ),
    ],
)
def test_functions_return_expected_values(evaluate, function, argument, expected):
    assert evaluate(function, argument) == expected


def test_phonetic_keys(spark):
    expected_keys = {
        "KNIGHT": "NT",
        "THUMB": "0M",
        "PHILIPPE": "FLP",
        "FILIP": "FLP",
        "XAVIER": "SFR",
        "SCHOOL": "SKL",
        "NATION": "NXN",
        "BADGE": "BJ",
        "WHICH": "WX",
        "CIEL": "SL",
        "QUAI": "K",
        "AVENUE 8MAI 1100": "AFN8M1100",
        "Y": "Y",
        "": "",
    }
    labels_df = spark.createDataFrame(
        [(label,) for label in expected_keys], "label string"
    )
    assert (
        dict(labels_df.select("label", phonetics.sound_key("label")).collect())
        == expected_keys
    )


def test_similarity_scores(evaluate):
    assert evaluate(similarity.trigram_score, "WORD", "TWO WORDS") == pytest.approx(
        4 / 11
    )
    assert evaluate(similarity.spelling, "MOULIN", "MOLIN") == pytest.approx(0.64)


def test_projections_at_their_origins(evaluate):
    assert evaluate(projection.to_world, 700_000.0, 6_600_000.0, 2154) == pytest.approx(
        (3, 46.5)
    )
    assert evaluate(
        projection.to_world, 500_000.0, 10_000_000.0, 2975
    ) == pytest.approx((57, 0))
    assert evaluate(projection.to_world, 1.0, 1.0, 9999) == (None, None)


def test_wkt_avoids_scientific_notation(spark):
    ring_df = spark.createDataFrame(
        [([(1e7, 1e-4), (0.0, 1.5), (-2.0, 3.0)],)], f"r {outlines.RING_TYPE}"
    )
    coordinates = (
        ring_df.select(outlines.ring_wkt("r"))
        .first()[0]
        .strip("POLYGON ()")
        .replace(",", "")
    )
    assert "E" not in coordinates
    assert [float(value) for value in coordinates.split()] == [
        1e7,
        1e-4,
        0,
        1.5,
        -2,
        3,
        1e7,
        1e-4,
    ]
