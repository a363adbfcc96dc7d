"""Similarity joins that find every qualifying pair without comparing all pairs.

Each is an equi-join on short substrings that any qualifying pair is guaranteed to share, which also
reduces skew by distributing a hot municipality over many keys. A 64-bit signature of each side then gives
an upper bound on the score (Sandes et al., 2020), so candidates are pruned before shuffling and scoring.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.execution import (
    ROWS_PER_TILE,
    broadcast_if_small,
    materialize,
    materialize_all,
    materialize_counted,
    materialize_with_metrics,
    force_shuffle_join,
    spread,
)
from waymark.functions import ColumnOrName
from waymark.functions.arrays import evaluate_once
from waymark.functions.similarity import (
    edit_score,
    round_score,
    spelling,
    trigram_score,
    trigrams,
)
from waymark.operators.matching.segments import index_keys_sql, probe_keys_sql
from waymark.operators.matching.tile_searches import similar_in_tiles
from waymark.operators.matching.tiles import map_tiles

# Scan the whole vocabulary when it is smaller than the number of index lookups a word would need.
# Lower score thresholds need more lookups, estimated as this value times (1 - threshold) cubed.
MOST_LOOKUPS = 400
# Comparing this many signatures in one task also costs less than building and probing an index.
DIRECT_PAIRS = 1_000_000
# Comparing a label with this many signatures costs less than shuffling its trigrams.
SMALL_SCOPE_LABELS = 64
# Use native joins for up to this many query labels, to avoid starting Python workers.
QUERY_COUNT_THRESHOLD = 2_000
CANDIDATES_PER_TASK = 20_000_000
LOOKUPS_PER_TASK = 500_000

# Tolerance for bounds, because scores are compared to six decimal places.
_EPSILON = 1e-6

# Bounds computed from two profiles. A profile holds a string's trigram count and trigram signature;
# word profiles also hold the length and a letter signature.
_MAX_SHARED_TRIGRAMS_SQL = "least(a_grams - bit_count(a_bits & ~b_bits), b_grams - bit_count(b_bits & ~a_bits))"
_TRIGRAM_BOUND_SQL = f"{_MAX_SHARED_TRIGRAMS_SQL} / greatest(a_grams + b_grams - {_MAX_SHARED_TRIGRAMS_SQL}, 1)"
_MIN_EDIT_DISTANCE_SQL = f"""greatest(
    bit_count(a_letters & ~b_letters) + greatest(b_length - a_length, 0),
    bit_count(b_letters & ~a_letters) + greatest(a_length - b_length, 0),
    (greatest(a_grams, b_grams) - {_MAX_SHARED_TRIGRAMS_SQL} + 2) DIV 3)"""
_EDIT_BOUND_SQL = (
    f"pow(greatest(1 - {_MIN_EDIT_DISTANCE_SQL} / ((a_length + b_length) DIV 2), 0), 2)"
)


def find_similar_labels(
    left: DataFrame,
    right: DataFrame,
    scope: str,
    threshold: float,
    query_count: int = 0,
) -> DataFrame:
    """Return same-scope pairs (``label_a``, ``label_b``) whose ``trigram`` score meets ``threshold``.

    Both inputs must be distinct on scope and ``label``. If a match can miss at most k of a label's
    trigrams, probing the k + 1 rarest is sufficient (the prefix filter of Chaudhuri et al., 2006).
    Labels in a small scope share a single join key. If the caller passes a large ``query_count``,
    a tiled join is used instead, which avoids shuffling trigrams.
    """
    if query_count > QUERY_COUNT_THRESHOLD:
        return _tiled_similarity_join(left, right, scope, threshold)
    scope_stats = right.groupBy(scope).agg(
        F.expr(f"count(*) > {SMALL_SCOPE_LABELS} AS is_indexed")
    )

    def explode_trigrams(labels: DataFrame, side: str) -> DataFrame:
        profile = {
            f"{side}_grams": F.size("grams"),
            f"{side}_bits": _bit_signature("grams"),
        }
        return (
            spread(
                labels.select(scope, "label")
                .filter("label != ''")
                .join(scope_stats, scope),
                "label",
                scope,
            )
            .withColumn("grams", trigrams("label"))
            .withColumns(_as_non_nullable(profile))
            .selectExpr(
                scope,
                f"label AS label_{side}",
                *profile,
                "explode_outer(if(is_indexed, grams, NULL)) AS gram",
            )
            .withColumn("gram", F.hash("gram"))
        )

    postings = spread(explode_trigrams(right, "b"), scope, "gram")
    frequency_window = Window.partitionBy(scope, "label_a").orderBy("count", "gram")
    probes = (
        explode_trigrams(left, "a")
        .join(
            force_shuffle_join(postings.groupBy(scope, "gram").count()),
            [scope, "gram"],
            "left",
        )
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(f"place <= a_grams - ceil(a_grams * {threshold - _EPSILON}D) + 1")
    )
    return (
        probes.join(force_shuffle_join(postings), [scope, "gram"])
        .filter(f"{_TRIGRAM_BOUND_SQL} >= {threshold - _EPSILON}D")
        .select(scope, "label_a", "label_b")
        .transform(spread, scope, "label_a")
        .distinct()
        .transform(_with_score, "trigram", trigram_score, "label_a", "label_b")
        .filter(F.expr("trigram > 0") & (round_score("trigram") >= threshold))
    )


def close_words(
    probes: DataFrame, vocabulary: DataFrame, scope: str, lowest: float
) -> DataFrame:
    """Match each probe's ``word`` to every similarly spelt ``known_word`` in the same scope.

    The ``spelling`` score must be positive and meet both ``lowest`` and the probe's optional ``floor``
    column. Both inputs must contain distinct words. Other vocabulary columns are preserved.
    """
    candidates, candidate_count = word_candidates(probes, vocabulary, scope, lowest)
    # Most pairs within the edit bound merely share letters, so compute edit distance before the shuffle.
    min_score = F.col("floor") - _EPSILON
    passes_trigram_bound = F.expr(_TRIGRAM_BOUND_SQL) >= min_score
    passes_edit_bound = F.expr("is_trigram IS NOT TRUE") & (
        F.expr(_EDIT_BOUND_SQL) >= min_score
    )
    is_edit_match = F.when(
        passes_edit_bound, edit_score("word", "known_word") >= min_score
    )

    def score_pair(a: str, b: str) -> Column:
        return spelling(a, b, trigram=F.when(F.col("by_trigrams"), trigram_score(a, b)))

    return (
        candidates.filter(
            (F.expr("is_trigram IS NOT FALSE") & passes_trigram_bound) | is_edit_match
        )
        .select(
            "word",
            "floor",
            passes_trigram_bound.alias("by_trigrams"),
            *vocabulary.columns,
        )
        .transform(spread, scope, "word", tasks=candidate_count // CANDIDATES_PER_TASK)
        .distinct()
        .transform(_with_score, "spelling", score_pair, "word", "known_word")
        .filter(F.expr("spelling > 0") & (round_score("spelling") >= F.col("floor")))
        .drop("floor", "by_trigrams")
    )


def word_candidates(
    probes: DataFrame, vocabulary: DataFrame, scope: str, lowest: float
) -> tuple[DataFrame, int]:
    """Return candidate pairs for ``close_words`` (one row per shared key) and the number found by index.

    Edit-distance candidates come from a segment index. Trigram candidates come from a prefix filter:
    if a match can miss at most k of the probe's trigrams, the k + 1 rarest are looked up. Hot keys are
    salted, with the probe replicated to every salt bucket. Small scopes are compared without an index.
    Each key type finds all matches for its own metric, so a pair only needs checking against the
    metric indicated by ``is_trigram``, which is null for small scopes.
    """
    min_score_sql = (
        f"greatest(floor, {lowest}D)" if "floor" in probes.columns else f"{lowest}D"
    )
    probes = probes.selectExpr(scope, "word", f"{min_score_sql} AS floor")
    lengths = vocabulary.selectExpr(scope, "length(known_word) AS size").union(
        probes.selectExpr(scope, "NULL")
    )
    is_large = f"count(size) > {MOST_LOOKUPS * (1 - lowest) ** 3}D"
    scope_stats = lengths.groupBy(scope).agg(
        F.expr(
            f"{is_large} AND count(size) * count_if(size IS NULL) > {DIRECT_PAIRS} AS is_indexed"
        ),
        F.expr("collect_set(size) AS sizes"),
    )
    scope_stats, large_scope_count = materialize_counted(scope_stats, "is_indexed")
    if not large_scope_count:
        return _all_pairs(probes, vocabulary, scope), 0
    large_scopes = broadcast_if_small(
        scope_stats.filter("is_indexed").drop("is_indexed"), large_scope_count
    )
    direct_pairs = _all_pairs(
        probes.join(large_scopes, scope, "left_anti"),
        vocabulary.join(large_scopes, scope, "left_anti"),
        scope,
    )
    indexed_pairs, pair_count = _indexed_pairs(
        probes.join(large_scopes, scope),
        vocabulary.join(large_scopes, scope, "left_semi"),
        scope,
        lowest,
    )
    return direct_pairs.union(indexed_pairs.select(direct_pairs.columns)), pair_count


def _tiled_similarity_join(
    left: DataFrame, right: DataFrame, scope: str, threshold: float
) -> DataFrame:
    sides = (
        side.select(F.col(scope).alias("scope"), "label").filter("label != ''")
        for side in (left, right)
    )
    queries, references = materialize_all(*sides)
    schema = queries.selectExpr(
        "scope", "label AS label_a", "label AS label_b", "0D AS trigram"
    ).schema
    return map_tiles(
        queries, references, partial(similar_in_tiles, threshold), schema
    ).withColumnRenamed("scope", scope)


def _all_pairs(probes: DataFrame, vocabulary: DataFrame, scope: str) -> DataFrame:
    vocabulary_profiles = spread(vocabulary, scope).transform(
        _with_profile, "known_word", "b"
    )
    probe_profiles = spread(probes, scope).transform(_with_profile, "word", "a")
    return probe_profiles.join(
        force_shuffle_join(vocabulary_profiles), scope
    ).selectExpr("*", "boolean(NULL) AS is_trigram")


def _indexed_pairs(
    probes: DataFrame, vocabulary: DataFrame, scope: str, lowest: float
) -> tuple[DataFrame, int]:
    """Find ``word_candidates`` for large scopes. Each probe's ``sizes`` lists its scope's vocabulary word lengths."""
    index_edit_ratio = _max_edit_ratio_sql(f"{lowest}D")
    index_keys = F.concat(
        _trigram_keys("known_word"),
        F.expr(index_keys_sql("known_word", index_edit_ratio)),
    )
    # Spark skips a shuffle with the same keys in the same order as the previous one, which may leave a single task.
    entries = spread(vocabulary, "known_word", scope).withColumns(
        {"b": _word_profile("known_word"), "key": index_keys}
    )
    postings = _flatten_profile(materialize(entries), "b").withColumn(
        "key", F.explode_outer("key")
    )
    segment_keys_sql = probe_keys_sql(
        "word", "known_size", _max_edit_ratio_sql("floor"), index_edit_ratio
    )
    probe_keys = F.array(
        F.expr(f"flatten(transform(sizes, known_size -> {segment_keys_sql}))"),
        _trigram_keys("word"),
    )
    key_counts = postings.groupBy(scope, "key").agg(F.expr("count(*) AS holders"))
    frequency_window = Window.partitionBy(scope, "word", "is_trigram").orderBy(
        "holders", "key"
    )
    lookups = (
        spread(probes, "word", scope)
        .withColumn("a", evaluate_once(_word_profile("word")))
        .select(scope, "word", "floor", "a", F.posexplode_outer(probe_keys))
        .selectExpr(
            scope, "word", "floor", "a", "pos = 1 AS is_trigram", "explode(col) AS key"
        )
        .join(force_shuffle_join(key_counts), [scope, "key"], "left")
        .filter("is_trigram OR holders > 0")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(
            f"holders > 0 AND (NOT is_trigram OR place <= int((1 - floor + {_EPSILON}) * a.grams) + 1)"
        )
        .selectExpr("* EXCEPT (place)", f"ceil(holders / {ROWS_PER_TILE}) AS lanes")
    )
    lookups, metrics = materialize_with_metrics(
        lookups,
        rows=F.count("*"),
        busy=F.expr("count_if(lanes > 1)"),
        pairs=F.expr("coalesce(sum(holders), 0)"),
    )
    left = _flatten_profile(lookups, "a").selectExpr(
        "* EXCEPT (holders, lanes)", "explode(sequence(0, lanes - 1)) AS lane"
    )
    right = postings.withColumn("lane", F.expr("0L"))
    if hot_lookup_count := metrics["busy"]:
        hot_keys = lookups.filter("lanes > 1").select(scope, "key", "lanes").distinct()
        right = postings.join(
            broadcast_if_small(hot_keys, hot_lookup_count), [scope, "key"], "left"
        )
        right = right.selectExpr(
            "* EXCEPT (lanes)", "pmod(hash(known_word), coalesce(lanes, 1)) AS lane"
        )
    join_keys = [scope, "key", "lane"]
    task_count = (
        metrics["pairs"] // CANDIDATES_PER_TASK + metrics["rows"] // LOOKUPS_PER_TASK
    )
    left, right = (spread(side, *join_keys, tasks=task_count) for side in (left, right))
    return left.join(force_shuffle_join(right), join_keys), metrics["pairs"]


def _max_edit_ratio_sql(min_score: str) -> str:
    """Build SQL for the maximum ratio of edit distance to mean word length that still meets ``min_score``."""
    return f"(1 - sqrt(greatest({min_score} - {_EPSILON}D, 1e-12)))"


def _trigram_keys(word: str) -> Column:
    return F.transform(trigrams(word), lambda gram: F.hash(gram))


def _with_score(
    pairs: DataFrame, name: str, measure: Callable[[str, str], Column], a: str, b: str
) -> DataFrame:
    return pairs.withColumn(
        name, evaluate_once(F.when(F.expr(f"{a} = {b}"), 1.0).otherwise(measure(a, b)))
    )


def _bit_signature(
    items: ColumnOrName, hash_fn: Callable[[Column], Column] = F.hash
) -> Column:
    """Build a 64-bit signature by setting one bit per item.

    A bit set on only one side proves that side has an item missing from the other.
    """

    def set_bit(bits: Column, item: Column) -> Column:
        return bits.bitwiseOR(F.call_function("shiftleft", F.expr("1L"), hash_fn(item)))

    return F.aggregate(items, F.expr("0L"), set_bit)


def _word_profile(word: str) -> Column:
    grams = trigrams(word)
    return F.struct(
        F.length(word).alias("length"),
        _bit_signature(F.split(word, ""), F.ascii).alias("letters"),
        F.array_size(grams).alias("grams"),
        _bit_signature(grams).alias("bits"),
    )


def _with_profile(words: DataFrame, word: str, side: str) -> DataFrame:
    return _flatten_profile(
        words.withColumn(side, evaluate_once(_word_profile(word))), side
    )


def _flatten_profile(words: DataFrame, side: str) -> DataFrame:
    """Flatten a side's profile struct into one column per field."""
    fields = {
        f"{side}_{name}": F.col(f"{side}.{name}")
        for name in words.schema[side].dataType.names
    }
    return words.withColumns(_as_non_nullable(fields)).drop(side)


def _as_non_nullable(columns: dict[str, Column]) -> dict[str, Column]:
    """Make numeric columns non-nullable, which makes checking bounds on many pairs much cheaper."""
    return {name: F.coalesce(column, F.lit(1)) for name, column in columns.items()}
