"""Extract collocations by ranking each language's frequent phrases by Dice coefficient."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import join_groups, materialize, materialize_counted, stored_step
from waymark.llm.phrase_counts import SamplingConfig, frequent_phrases
from waymark.operators.ranking import top_n_per_group

# Merge fan-in: the number of partial top-N lists one task combines when ranking a language.
LISTS_PER_MERGE = 8


@stored_step
def mine_collocations(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_percent: int = 80,
    limit: int = 2000,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the top ``limit`` multi-word phrases per ``lang``, with a 1-based ``rank``.

    ``a`` is the count of the ``phrase`` (at least ``min_count``) and ``n`` is its language's word count.
    For each two-way split, ``l`` and ``r`` are the counts of the left and right parts, and ``score`` is
    their Dice coefficient in integer millionths. The lowest-scoring split is used, or the first on a
    tie. A phrase is dropped if a longer frequent phrase contains it and has at least
    ``absorbed_percent`` percent of its count. Ranking ties are broken by ``a`` descending, then by the
    phrase's bytes.

    Texts are read in full, as described in ``frequent_phrases``: a null text is empty, a null ``lang`` is
    ``und``, and duplicate rows are all counted. Other columns are ignored. Empty input gives empty output.
    """
    counts = frequent_phrases(documents, min_count, max_words, sampling)
    total = counts.filter("words > 0").agg(F.sum("f")).first()[0] or 0
    candidates = counts.filter("words > 1").selectExpr(
        "lang", "phrase", "f AS a", "split(phrase, ' ') AS w"
    )

    splits = _drop_subsumed_phrases(candidates, absorbed_percent).selectExpr(
        "*", "explode(sequence(1, size(w) - 1)) AS k"
    )
    parts = splits.selectExpr(
        "*",
        "posexplode(array(slice(w, 1, k), slice(w, k + 1, size(w)))) AS (side, part)",
    )
    parts = parts.selectExpr(
        "lang",
        "phrase",
        "a",
        "k",
        "side",
        "struct(lang, array_join(part, ' ') phrase) key",
    )
    # Very common words appear in many phrases and skew the join, so their counts are broadcast.
    count_lookup = counts.filter("words > 0").selectExpr(
        "struct(lang, phrase) AS key", "f"
    )
    scored_splits = (
        join_groups(materialize(parts), count_lookup, "key", "f", total)
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "k")
        .agg(
            F.expr("max(if(side = 0, f, NULL)) AS l"),
            F.expr("max(if(side = 1, f, NULL)) AS r"),
        )
        .selectExpr(
            "*",
            f"(2000000 * {_widen_count('a')}) DIV ({_widen_count('l')} + r) AS score",
        )
    )
    ranked = _best(
        top_n_per_group(scored_splits, ["lang", "phrase"], ["score", "k"]), limit
    )
    word_totals = counts.filter("words = 0").selectExpr("lang", "f AS n")
    return ranked.join(word_totals, "lang").selectExpr(
        "lang", "bigint(rank)", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(candidates: DataFrame, threshold_percent: int) -> DataFrame:
    subphrases = (
        candidates.filter("size(w) > 2")
        .selectExpr("*", "explode(sequence(2, size(w) - 1)) AS size")
        .selectExpr("*", "explode(sequence(1, size(w) - size + 1)) AS start")
        .groupBy("lang", F.expr("array_join(slice(w, start, size), ' ') AS phrase"))
        .agg(F.max("a").alias("longer"))
    )
    not_subsumed = f"longer IS NULL OR 100 * {_widen_count('longer')} < {threshold_percent} * {_widen_count('a')}"
    return (
        candidates.join(subphrases, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _best(scored: DataFrame, limit: int) -> DataFrame:
    """Rank the top rows per language by tree-merging partial top-N lists, so no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    scored, row_count = materialize_counted(scored)
    num_buckets = math.ceil(row_count / max(limit, 1))
    while num_buckets > LISTS_PER_MERGE:
        num_buckets = math.ceil(num_buckets / LISTS_PER_MERGE)
        bucketed = scored.withColumn(
            "list", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        )
        scored = top_n_per_group(bucketed, ["lang", "list"], order, limit)
    return top_n_per_group(scored, ["lang"], order, limit, "rank")


def _widen_count(count: str) -> str:
    """Return SQL that casts a count to decimal so that multiplying it cannot overflow."""
    return f"CAST({count} AS decimal(19, 0))"
