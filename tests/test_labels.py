"""Tests for tagging and shortening real French labels, using a hand-written grammar."""

from dataclasses import replace

import pytest

from tests.street_examples import (
    CONTEXT_EXCEPTIONS,
    FIRSTNAMES,
    KEYWORDS,
    NAMES_THAT_LOOK_LIKE_NUMBERS,
    SHORT_STREETS,
    STREET_TAGS,
)
from tests.support import collect_sorted_tuples
from waymark.functions.text import words
from waymark.operators.dictionary.grammar import Grammar
from waymark.operators.labels.items import split_by_role
from waymark.operators.labels.shortening import (
    EASE_OF_EDITS,
    PLAIN_STREET,
    POSTAL_STREET,
    RARE_RANK_THRESHOLD,
    PlanScoring,
    plan_edits,
    shorten,
)
from waymark.operators.labels.tagging import tag_complements, tag_streets


@pytest.fixture(scope="module")
def grammar(spark):
    keywords = [
        (group, keyword, abbreviation or None)
        for group, entries in KEYWORDS.items()
        for keyword, _, abbreviation in (
            entry.strip().partition(">") for entry in entries.split(",")
        )
    ]
    word_roles = [(name, "P", True) for name in FIRSTNAMES]
    word_roles += [(name, "N", False) for name in ("B", *NAMES_THAT_LOOK_LIKE_NUMBERS)]
    return Grammar(
        spark.createDataFrame(word_roles, ["word", "default_role", "is_firstname"]),
        spark.createDataFrame(keywords, ["keyword_group", "keyword", "abbreviation"]),
        spark.createDataFrame(
            CONTEXT_EXCEPTIONS, ["word", "followed_by", "exception_role"]
        ),
    )


def make_labels_df(spark, labels):
    return spark.createDataFrame([(label,) for label in labels], "entry string")


def test_street_tags(spark, grammar):
    expected = STREET_TAGS | {"RUE PIERRE A FEU": "VNAN", "RUE PIERRE A VENT": "VPAN"}
    assert (
        dict(
            collect_sorted_tuples(
                tag_streets(make_labels_df(spark, expected), grammar), "entry", "tags"
            )
        )
        == expected
    )


def test_street_short_forms(spark, grammar):
    plans_df = plan_edits(
        tag_streets(make_labels_df(spark, SHORT_STREETS), grammar),
        grammar.keywords,
        POSTAL_STREET,
    )
    assert (
        dict(
            collect_sorted_tuples(
                shorten(plans_df, POSTAL_STREET), "entry", "short_label"
            )
        )
        == SHORT_STREETS
    )


@pytest.mark.parametrize(
    ("preference", "chosen"),
    [(PlanScoring.FEWEST_EDITS, [3]), (PlanScoring.TIGHTEST_FIT, [1, 2])],
)
def test_plan_scoring_determines_chosen_edits(spark, grammar, preference, chosen):
    tagged_df = tag_streets(
        make_labels_df(spark, ["RUE DU LIEUTENANT DE VAISSEAU ARMAND"]), grammar
    )
    style = replace(PLAIN_STREET, width=31, preference=preference)
    assert plan_edits(tagged_df, grammar.keywords, style).first().chosen == chosen


def test_rare_title_is_not_abbreviated(spark, grammar):
    tagged_df = tag_streets(
        make_labels_df(spark, ["RUE DU LIEUTENANT DE VAISSEAU ARMAND"]), grammar
    )
    style = replace(PLAIN_STREET, width=31, preference=PlanScoring.FEWEST_EDITS)

    def get_chosen_edits(rank):
        title = tagged_df.first()["items"][2].text
        ranks_df = spark.createDataFrame(
            [(title, rank)], "word string, overall_rank int"
        )
        return plan_edits(tagged_df, grammar.keywords, style, ranks_df).first().chosen

    assert (
        get_chosen_edits(RARE_RANK_THRESHOLD),
        get_chosen_edits(RARE_RANK_THRESHOLD + 1),
    ) == ([3], [1, 2])


def test_edit_ease_breaks_ties_in_favour_of_dropping_an_article(spark, grammar):
    tagged_df = tag_streets(make_labels_df(spark, ["RUE D ARMAND"]), grammar)
    styles = (
        replace(PLAIN_STREET, width=10, ease=ease) for ease in (None, EASE_OF_EDITS)
    )
    assert [
        plan_edits(tagged_df, grammar.keywords, s).first().chosen for s in styles
    ] == [[1], [2]]


def test_plan_is_optimal_with_forty_candidate_edits(spark, grammar):
    tagged_df = tag_streets(make_labels_df(spark, ["DE " * 39 + "SOUS BOIS"]), grammar)
    plan = plan_edits(tagged_df, grammar.keywords, PLAIN_STREET).first()
    assert (plan.chosen, plan.saved) == (
        [*range(1, 31), 40],
        30 * len("DE ") + len("SOUS "),
    )


def test_complement_groups(spark, grammar):
    expected = {
        "ENTREE A BATIMENT BLEU": ("INHN", "ENTREE A", "BATIMENT BLEU", None),
        "BATIMENT A 02": ("HNC", None, "BATIMENT A 02", None),
        "BATIMENT A ET B": ("HNAN", None, "BATIMENT A ET B", None),
        "RESIDENCE LE LYS BATIMENT 2": (
            "GANVC",
            None,
            None,
            "RESIDENCE LE LYS BATIMENT 2",
        ),
        "ENTREE DE LA RESIDENCE SUD": (
            "IAAVN",
            "ENTREE DE LA RESIDENCE SUD",
            None,
            None,
        ),
        "BATIMENT B LES TILLEULS": ("HNAN", None, "BATIMENT B", "LES TILLEULS"),
        "LES LILAS BATIMENT B": ("ANHN", None, "BATIMENT B", "LES LILAS"),
        "ENTRE 2 BATIMENT B": ("NCHN", "ENTRE 2", "BATIMENT B", None),
        "BATIMANT B RESIDENCE SUD": ("NNGN", None, "BATIMANT B", "RESIDENCE SUD"),
        "LE PETIT CHEMIN": ("ATV", None, None, "LE PETIT CHEMIN"),
    }
    tagged_df = tag_complements(make_labels_df(spark, expected), grammar)
    rows = collect_sorted_tuples(
        tagged_df, "entry", "tags", "entrance", "building", "estate"
    )
    assert {row[0]: row[1:] for row in rows} == expected


def test_split_by_role_filters_to_requested_role(spark):
    tagged_df = spark.createDataFrame(
        [("R DR P LAFLOTTE L ANCIEN HOPITAL", "VTPNATN")], ["entry", "descriptors"]
    )
    titles_df = split_by_role(
        tagged_df.withColumn("words", words("entry")), only_role="T"
    )
    assert collect_sorted_tuples(titles_df, "segment_no", "segment_text") == [
        (2, "DR"),
        (6, "ANCIEN"),
    ]
