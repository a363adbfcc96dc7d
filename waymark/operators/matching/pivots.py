"""Select the word in a municipality's vocabulary that best identifies an input street.

A word's rating is its base score (``merit``), derived from its rarity and default role, plus its
weighted spelling score against the most similar word of the street.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    union_all,
)
from waymark.functions.lexical import lookup
from waymark.functions.similarity import round_score
from waymark.functions.text import words
from waymark.operators.dictionary.entries import street_labels
from waymark.operators.dictionary.words import municipality_words
from waymark.operators.matching.joins import close_words
from waymark.operators.matching.settings import ROLE_FACTORS, MatchSettings, Register
from waymark.operators.ranking import top_n_per_group, rank_by_value

# Minimum spelling score for each search pass.
_SEARCH_THRESHOLDS = (0.45, 0.25, 0.0)
# Skip to the final pass once at most this many (unresolved street, municipality word) pairs remain.
PAIR_COUNT_THRESHOLD = 2_000_000

_MUNICIPALITY_KEY = "municipality_code"
_STREET_KEYS = [_MUNICIPALITY_KEY, "street"]


def select_pivot_words(
    rows: DataFrame, register: Register, settings: MatchSettings
) -> DataFrame:
    """Return the ``pivot_word`` with the highest ``rating`` for each distinct municipality and street.

    Equivalent to rating the entire vocabulary, but the best rating so far gives a lower bound on the
    similarity a better candidate needs, so the search widens only for streets where that bound is low.
    """
    vocabulary, streets = run_concurrently(
        rows.sparkSession,
        lambda: materialize(_build_vocabulary(register, settings)),
        lambda: materialize(rows.select(_STREET_KEYS).dropna().distinct()),
    )
    similarity_weight = settings.similarity_weight / settings.total_weight
    rating_sql = f"merit + {similarity_weight}D * spelling AS rating"
    lower_bound_sql = f"greatest((rating - top_merit) / {similarity_weight}D - 1e-5, 0)"

    # Seed the search with the highest base score regardless of spelling, and with exact word matches.
    top_words = _best(
        vocabulary.selectExpr("*", "merit AS rating"), [_MUNICIPALITY_KEY]
    )
    pivots = streets.join(
        top_words.withColumnRenamed("merit", "top_merit"), _MUNICIPALITY_KEY
    )
    vocabulary = vocabulary.drop("choices")
    exact_matches = vocabulary.selectExpr("*", "known_word AS word", "1 AS spelling")
    pivots = materialize(
        _update_best_pivots(pivots, exact_matches.selectExpr("*", rating_sql))
    )

    resolved, remaining_pairs = [], math.inf
    for threshold in _SEARCH_THRESHOLDS:
        if threshold and remaining_pairs <= PAIR_COUNT_THRESHOLD:
            continue
        probes = (
            _explode_street_words(pivots)
            .groupBy(_MUNICIPALITY_KEY, "word")
            .agg(F.expr(f"min({lower_bound_sql}) AS floor"))
        )
        candidates = close_words(
            probes, vocabulary, _MUNICIPALITY_KEY, threshold
        ).selectExpr("*", rating_sql)
        updated = _update_best_pivots(
            pivots, _best(candidates, [_MUNICIPALITY_KEY, "word"])
        )
        updated, metrics = materialize_with_metrics(
            updated,
            pairs=F.expr(f"sum(if({lower_bound_sql} < {threshold}, choices, 0))"),
        )
        resolved.append(updated.filter(f"{lower_bound_sql} >= {threshold}"))
        pivots = updated.filter(f"{lower_bound_sql} < {threshold}")
        if not (remaining_pairs := metrics["pairs"]):
            break
        # Matches above the threshold are already rated, so prune words whose base score is too low to win.
        min_ratings = pivots.groupBy(_MUNICIPALITY_KEY).agg(
            F.expr("min(rating) AS to_beat")
        )
        vocabulary = vocabulary.join(min_ratings, _MUNICIPALITY_KEY)
        vocabulary = vocabulary.filter(
            f"merit + {similarity_weight * threshold}D >= to_beat - 1e-5"
        ).drop("to_beat")
    return union_all(resolved).selectExpr(
        *_STREET_KEYS, "known_word AS pivot_word", "rating"
    )


def _build_vocabulary(register: Register, settings: MatchSettings) -> DataFrame:
    """Return each municipality's words with their base score (``merit``) and its word count (``choices``)."""
    word_counts, roles = run_concurrently(
        register.areas.sparkSession,
        lambda: materialize(
            municipality_words(street_labels(register.streets), register.areas)
        ),
        lambda: register.street_roles,
    )
    municipality_stats = word_counts.groupBy(_MUNICIPALITY_KEY).agg(
        F.expr("count(DISTINCT occurs) AS last_rank"), F.expr("count(*) AS choices")
    )
    rarity_score = settings.rarity_weight * F.expr("word_rank / last_rank")
    role_score = settings.role_weight * lookup("default_role", ROLE_FACTORS, 1.0)
    return (
        rank_by_value(
            word_counts, [_MUNICIPALITY_KEY], "occurs", "word_rank", dense=True
        )
        .join(municipality_stats, _MUNICIPALITY_KEY)
        .join(roles.select("word", "default_role"), "word", "left")
        .withColumn("merit", (rarity_score + role_score) / settings.total_weight)
        .selectExpr(_MUNICIPALITY_KEY, "word AS known_word", "merit", "choices")
    )


def _update_best_pivots(pivots: DataFrame, word_candidates: DataFrame) -> DataFrame:
    """For each street, keep the best of its current pivot and the candidates for its words."""
    street_candidates = _explode_street_words(pivots.drop("known_word", "rating")).join(
        word_candidates, [_MUNICIPALITY_KEY, "word"]
    )
    return _best(pivots.union(street_candidates.select(pivots.columns)), _STREET_KEYS)


def _explode_street_words(streets: DataFrame) -> DataFrame:
    return streets.withColumn("word", F.explode(F.array_distinct(words("street"))))


def _best(candidates: DataFrame, keys: list[str]) -> DataFrame:
    return top_n_per_group(
        candidates, keys, [round_score("rating").desc(), "known_word", F.desc("rating")]
    )
