"""Fit labels into a postal line by dropping articles, abbreviating and using initials."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import spread
from waymark.functions.aggregates import first_value_by
from waymark.functions.arrays import evaluate_once
from waymark.functions.lexical import GROUP_ROLES, lookup
from waymark.functions.similarity import round_score, trigram_score
from waymark.functions.text import normalize_spaces, words
from waymark.operators.labels.items import item_descriptors

ABBREVIATION_SIMILARITY_THRESHOLD = 0.3

# Abbreviations of rare titles are hard to read. A plan that edits a title gets no credit for the
# characters it saves if the frequency ranks of its edited words sum to more than this threshold.
RARE_RANK_THRESHOLD = 1001
_EDITS_RARE_TITLE_SQL = f"plan.edits_title AND plan.rarity > {RARE_RANK_THRESHOLD}"

# Edit preference by role; a higher value means less impact on readability.
EASE_OF_EDITS = {"V": 1, "T": 1, "P": 2, "A": 3}


class PlanScoring(Enum):
    """SQL that scores a plan by its number of ``edits``, characters ``saved`` and the ``excess`` length."""

    BALANCED = f"""if(plan.edits_name, 0.95D, 1D) * if({_EDITS_RARE_TITLE_SQL}, 1,
        plan.saved / plan.edits / if(plan.saved = excess, 1, plan.edits * (plan.saved - excess)))"""
    # Equivalent to greedily applying the edits that save the most characters until the label fits.
    FEWEST_EDITS = f"if({_EDITS_RARE_TITLE_SQL}, 1, plan.saved / plan.edits)"
    TIGHTEST_FIT = "1 / (1 + plan.saved - excess)"


@dataclass(frozen=True)
class ShorteningStyle:
    """Shortening rules for one type of postal line. Conditions are SQL predicates on an ``item``."""

    width: int
    abbreviates: Mapping[str, str]
    """Maps each keyword group to the roles in which its keywords may be abbreviated."""
    cuttable: str
    """Predicate for items to truncate to their initial, left to right, when no plan fits."""
    cut_first: str = "false"
    """Predicate for items to truncate first, if truncating one of them makes the label fit."""
    preference: PlanScoring = PlanScoring.BALANCED
    ease: Mapping[str, int] | None = None
    """Optional edit weights by role. Ties in score go to the plan with the highest total weight."""


PLAIN_STREET = ShorteningStyle(
    width=32,
    abbreviates={"TYPE": "V", "TITLE": "T", "NAME": "N"},
    cuttable="item.role = 'N' AND item.item_no > 1",
)

# This style does more to preserve names: it abbreviates keywords in any position, and truncates
# a saint's first name or a road class before other items.
POSTAL_STREET = ShorteningStyle(
    width=32,
    abbreviates={"TYPE": "VT", "TITLE": "T", "NAME": "NE", **GROUP_ROLES},
    cuttable="item.role IN ('N', 'P') OR item.item_no = 1 AND item.role = 'T' AND item.saving > 0",
    cut_first="""item.role = 'P'
        OR item.text IN ('NATIONALE', 'DEPARTEMENTALE', 'COMMUNALE', 'RURALE')""",
)
POSTAL_COMPLEMENT = replace(POSTAL_STREET, width=38)
READABLE_STREET = replace(POSTAL_STREET, ease=EASE_OF_EDITS)

_EDITED_TEXT_SQL = """CASE
    WHEN item.role = 'A' THEN NULL
    WHEN item.role = 'P' AND (
        substring_index(previous.text, ' ', -1) IN ('SAINT', 'SAINTE', 'ST', 'STE')
        OR following.role = 'C') THEN item.text
    WHEN item.role = 'P' THEN left(item.text, 1)
    WHEN length(abbreviation) < length(item.text) THEN abbreviation
    ELSE item.text END"""

# Enumerate candidate plans one edit at a time. Plans that already fit are not extended, since extra
# edits never improve the score. Plans with identical scoring inputs are deduplicated, keeping the one
# with the earliest items. This prunes the search to far fewer than the 2^n subsets.
_EDIT_PLANS_SQL = f"""aggregate(
    possible,
    array(struct(
        struct(0 edits, 0 saved, false edits_name, false edits_title, 0 rarity, 0 ease) AS sums,
        CAST(array() AS array<int>) AS chosen)),
    (plans, item) -> transform(
        array(sort_array(concat(plans, transform(
            filter(plans, plan -> plan.sums.saved < excess),
            plan -> struct(
                struct(
                    plan.sums.edits + 1 AS edits,
                    plan.sums.saved + item.saving AS saved,
                    plan.sums.edits_name OR item.role = 'N' AS edits_name,
                    plan.sums.edits_title OR item.role = 'T' AS edits_title,
                    least(plan.sums.rarity + item.rarity, {RARE_RANK_THRESHOLD + 1}) AS rarity,
                    plan.sums.ease + item.ease AS ease) AS sums,
                array_append(plan.chosen, item.item_no) AS chosen))))),
        grown -> filter(grown, (plan, i) -> i = 0 OR plan.sums != grown[i - 1].sums))[0])"""


def filter_overlong_labels(labels: DataFrame, width: int) -> DataFrame:
    """Return the labels that exceed ``width`` after whitespace normalization."""
    return labels.filter(F.length(normalize_spaces("entry")) > width)


def plan_edits(
    labels: DataFrame,
    keywords: DataFrame,
    style: ShorteningStyle,
    word_ranks: DataFrame | None = None,
) -> DataFrame:
    """Select which ``items`` to edit for each distinct label that is too long.

    An edit drops an article, truncates a first name to its initial or abbreviates a keyword. Returns
    the ``chosen`` item numbers, the characters ``saved`` and the plan's ``score``. If no plan fits,
    all edits are selected and the score is null. If ``word_ranks`` provides the ``overall_rank`` of
    each ``word``, plans that leave rare titles unchanged are preferred.
    """
    tie_break = "-plan.ease, plan.edits, " if style.ease else ""
    best_plan_sql = f"""array_min(flatten(transform(
        filter({_EDIT_PLANS_SQL}, fitting -> fitting.sums.saved >= excess),
        fitting -> transform(array(fitting.sums), plan -> struct(
            -round({style.preference.value}, 9) AS rank, {tie_break}fitting.chosen, plan.saved,
            {style.preference.value} AS score)))))"""
    return (
        spread(
            _editable_items(
                filter_overlong_labels(labels, style.width), keywords, style, word_ranks
            ),
            "entry",
        )
        .groupBy("entry")
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .selectExpr(
            "*",
            f"length(array_join(items.text, ' ')) - {style.width} AS excess",
            "filter(items, item -> item.saving > 0) AS possible",
            "aggregate(items, 0, (total, item) -> total + item.saving) AS savings",
        )
        .withColumn(
            "best",
            evaluate_once(F.expr(f"if(savings >= excess, {best_plan_sql}, NULL)")),
        )
        .selectExpr(
            "entry",
            "items",
            "coalesce(best.chosen, possible.item_no) AS chosen",
            "coalesce(best.saved, savings) AS saved",
            "best.score",
        )
    )


def shorten(plans: DataFrame, style: ShorteningStyle) -> DataFrame:
    """Apply the plans from ``plan_edits``, adding ``short_label``, ``short_descriptors`` and ``fits``.

    Edits are applied left to right until the label fits. If it is still too long, items are truncated
    to their initials. A leading keyword is then restored to its full form if there is room.
    """
    excess = f"length(array_join(texts, ' ')) - {style.width}"
    item_length = "length(element_at(texts, item.item_no))"
    is_leading_keyword = "item.item_no = 1 AND instr('VTIHG', item.role) > 0"
    # Each pass iterates over the items matching its filter and replaces their text if its condition holds.
    passes = (
        ("array_contains(chosen, item.item_no)", f"{excess} > 0", "item.edited"),
        (
            style.cut_first,
            f"{excess} > 0 AND {excess} < {item_length}",
            "left(text, 1)",
        ),
        (style.cuttable, f"{excess} > 0", "left(text, 1)"),
        (
            is_leading_keyword,
            f"{excess} + length(item.text) <= {item_length}",
            "item.text",
        ),
    )
    texts = "items.text"
    for item_filter, condition, replacement in passes:
        updated_texts = f"transform(texts, (text, i) -> if(i + 1 = item.item_no, {replacement}, text))"
        reducer = f"(texts, item) -> if({condition}, {updated_texts}, texts)"
        texts = f"aggregate(filter(items, item -> {item_filter}), {texts}, {reducer})"

    short_items = (
        f"zip_with({texts}, items, (text, item) -> struct(text AS text, item.role))"
    )
    shortened = plans.withColumn("short", evaluate_once(F.expr(short_items)))
    label = F.expr("array_join(short.text, ' ')")
    return shortened.select(
        *plans.columns,
        label.alias("short_label"),
        item_descriptors("short").alias("short_descriptors"),
        (F.length(label) <= style.width).alias("fits"),
    )


def classify_item_edits(short_label_col: str) -> Column:
    """Classify how each of a label's planned ``items`` was edited in its shortened form.

    Returns KEPT, ABBREVIATED or DROPPED per item. Abbreviations are fuzzy-matched against the
    expected form because manually entered ones follow no fixed rule.
    """

    def classify_item(state: Column, item: Column) -> Column:
        item_words = words(item.text)
        expected = F.when(item.role.isin("N", "P"), F.substring(item.text, 1, 1))
        expected = expected.otherwise(item.abbreviation)
        expected_word_count = F.array_size(words(expected))
        actual = F.array_join(F.slice(state.rest, 1, expected_word_count), " ")
        is_similar = (
            round_score(trigram_score(actual, expected))
            >= ABBREVIATION_SIMILARITY_THRESHOLD
        )

        def advance(edit_type: str, consumed: Column) -> Column:
            remaining_words = F.slice(state.rest, consumed + 1, F.size(state.rest))
            return F.struct(
                remaining_words.alias("rest"),
                F.array_append(state.fates, edit_type).alias("fates"),
            )

        return (
            F.when(
                F.slice(state.rest, 1, F.size(item_words)) == item_words,
                advance("KEPT", F.size(item_words)),
            )
            .when(
                (expected_word_count <= F.size(state.rest)) & is_similar,
                advance("ABBREVIATED", expected_word_count),
            )
            .otherwise(advance("DROPPED", F.lit(0)))
        )

    initial_state = F.struct(
        words(short_label_col).alias("rest"),
        F.expr("CAST(array() AS array<string>) AS fates"),
    )
    return F.aggregate("items", initial_state, classify_item, lambda state: state.fates)


def _editable_items(
    labels: DataFrame,
    keywords: DataFrame,
    style: ShorteningStyle,
    word_ranks: DataFrame | None,
) -> DataFrame:
    """Return one row per ``item``, with its ``edited`` text (null if dropped) and ``saving`` in characters."""
    abbreviations = (
        keywords.withColumn(
            "role", F.explode(F.split(lookup("keyword_group", style.abbreviates), ""))
        )
        .groupBy("role", "keyword")
        .agg(first_value_by("abbreviation", "keyword_group").alias("abbreviation"))
    )
    items = (
        labels.selectExpr("entry", "items", "posexplode(items) AS (place, item)")
        .selectExpr(
            "*",
            "get(items, place - 1) AS previous",
            "get(items, place + 1) AS following",
        )
        .join(abbreviations, F.expr("item.role = role AND item.text = keyword"), "left")
        .withColumn("edited", F.expr(_EDITED_TEXT_SQL))
        .withColumn(
            "ease", lookup("item.role", style.ease, 0) if style.ease else F.lit(0)
        )
    )
    rarity_sql = "0"
    if word_ranks is not None:
        items = items.join(
            word_ranks.select("word", "overall_rank"),
            F.expr("item.text = word"),
            "left",
        )
        rarity_sql = "int(coalesce(overall_rank, 0))"
    item_sql = f"""struct(place + 1 AS item_no, item.text, item.role, abbreviation, edited, ease,
        {rarity_sql} AS rarity, length(item.text) - coalesce(length(edited), -1) AS saving)"""
    return items.selectExpr("entry", f"{item_sql} AS item")
