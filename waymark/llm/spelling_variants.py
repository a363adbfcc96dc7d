"""Group spelling variants by linking each word to a more frequent word at edit distance one.

A word's letter multiset is encoded as a binary vector with one dimension for the first ``a``, one for
the second ``a`` and so on. An insertion changes one dimension and a substitution two. PartEnum
partitions the dimensions and enumerates the ways to omit that many parts, so two words one edit apart
share at least one of the resulting signatures. See Arasu, Ganti and Kaushik, "Efficient Exact
Set-Similarity Joins" (2006).
"""

import string
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    broadcast_if_small,
    materialize,
    materialize_counted,
    force_shuffle_join,
    spread,
    stored_step,
    union_all,
)
from waymark.functions.arrays import let, evaluate_once

LETTER_RUN_PATTERN = r"[A-Za-z\u00C0-\u00FF]+"
SIGNATURE_PARTS = 6
# Signature buckets with more words than this are split by the position of the potential edit.
LARGE_BUCKET_SIZE = 128
NUM_SEGMENTS = 16
# Spark's levenshtein is quadratic in word length, so it is skipped for longer words.
LONG_WORD_LENGTH = 128

_SAME_LENGTH, _SHORTER, _LONGER = range(3)


def extract_letter_runs(documents: DataFrame) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for every run of Latin-1 letters, with A-Z lower-cased."""
    runs = documents.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN_PATTERN), 0)).alias(
            "word"
        ),
    )
    # translate is slow, and most words have no uppercase letters, so check for one first.
    lowercased = F.when(
        F.col("word").rlike("[A-Z]"),
        F.translate("word", string.ascii_uppercase, string.ascii_lowercase),
    )
    return runs.withColumn("word", evaluate_once(lowercased.otherwise(F.col("word"))))


@stored_step
def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: int = 2,
    crowd: int = LARGE_BUCKET_SIZE,
) -> DataFrame:
    """Map each distinct ``word`` that meets ``min_length`` and ``min_count`` to its canonical spelling.

    ``n`` is the word's row count, including duplicates, and ``n_near`` is the number of words that differ
    from it by one inserted, deleted or substituted code point. ``form`` is the most frequent of those
    (ties broken by code-point order) if its count ``form_n`` is at least ``ratio`` times ``n``; otherwise
    both are null. ``root`` is found by following ``form`` transitively. Null words and other columns are
    ignored, words are never truncated for comparison, and empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variant, or forms could run in a circle"
        )
    eligible_words = occurrences.select("word").filter(
        F.length("word") >= max(min_length, 1)
    )
    word_counts = eligible_words.groupBy("word").agg(F.expr("count(*) AS n"))
    vocabulary = materialize(word_counts.filter(F.col("n") >= min_count))

    symmetric_pairs = find_one_edit_pairs(vocabulary, crowd=crowd).selectExpr(
        "stack(2, a.word, b, b.word, a) AS (word, other)"
    )
    neighbours = symmetric_pairs.groupBy("word").agg(
        F.expr("count(*) AS n_near"),
        F.expr("min(struct(-other.n, other)).other AS best"),
    )
    form = F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    forms = materialize(
        vocabulary.join(neighbours, "word", "left").select(
            "word",
            form["word"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            form["n"].alias("form_n"),
        )
    )
    return _propagate_roots(forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    vocabulary: DataFrame,
    num_parts: int = SIGNATURE_PARTS,
    crowd: int = LARGE_BUCKET_SIZE,
) -> DataFrame:
    """Return each pair of rows whose distinct, non-empty words are one edit apart, once, as ``a`` and ``b``.

    ``num_parts`` and the bucket size threshold ``crowd`` trade signature count against comparisons
    without affecting the result. The vocabulary is read twice.
    """
    if num_parts < 3:
        raise ValueError(
            "a signature leaves out two parts, so there must be at least three"
        )
    signatures = _explode_signatures(vocabulary, num_parts)
    bucket_sizes = signatures.groupBy("signature").count()
    large_buckets, num_large_buckets = materialize_counted(
        bucket_sizes.filter(F.col("count") > crowd)
    )
    signatures = signatures.join(
        broadcast_if_small(large_buckets, num_large_buckets), "signature", "left"
    )

    # A single edit falls within one segment, leaving the prefix and suffix around that segment unchanged.
    num_segments_sql = f"least(shorter, {NUM_SEGMENTS})"
    segment_keys_sql = f"""transform(sequence(0L, {num_segments_sql} - 1), s -> xxhash64(signature, s,
        left(entry.word, int(s * shorter DIV {num_segments_sql})),
        right(entry.word, int(shorter - (s + 1) * shorter DIV {num_segments_sql}))))"""
    keyed_df = signatures.selectExpr(
        "entry",
        "role",
        f"explode(if(count IS NULL, array(signature), {segment_keys_sql})) AS key",
    )
    keyed_df = spread(keyed_df, "key")
    is_ordered_pair = (
        f"a.role < b.role OR a.role = {_SAME_LENGTH} AND a.entry.word < b.entry.word"
    )
    is_long = f"octet_length(a.entry.word) > {LONG_WORD_LENGTH}"
    pairs = (
        keyed_df.alias("a")
        .join(force_shuffle_join(keyed_df.alias("b")), "key")
        .filter(
            f"if({is_ordered_pair}, {is_long} OR levenshtein(a.entry.word, b.entry.word, 1) = 1, false)"
        )
        .selectExpr("a.entry AS a", "b.entry AS b", f"{is_long} AS is_long")
        .distinct()
    )
    is_near = evaluate_once(
        F.expr(f"NOT is_long OR {_one_edit_apart('a.word', 'b.word')}")
    )
    return pairs.withColumn("is_near", is_near).filter("is_near").select("a", "b")


def _one_edit_apart(shorter: str, longer: str) -> str:
    """Build a SQL predicate that checks whether two distinct words are one edit apart.

    It finds their common prefix by binary search, then compares the suffixes after the edit.
    """
    prefix_length_sql = f"""aggregate(sequence(29, 0), 0, (size, bit) -> size + shiftleft(
        int(left({shorter}, size + shiftleft(1, bit)) = left({longer}, size + shiftleft(1, bit))), bit))"""
    return let(
        f"right({shorter}, rest) = right({longer}, rest)",
        rest=f"length({longer}) - {prefix_length_sql} - 1",
    )


def _explode_signatures(vocabulary: DataFrame, num_parts: int) -> DataFrame:
    """Explode each ``entry`` into one row per ``signature``.

    ``role`` is the word's role in a candidate pair, and ``shorter`` is the pair's minimum word length.
    """
    dimensions_sql = """flatten(transform(array_distinct(split(entry.word, '')), letter -> transform(
        sequence(1, length(entry.word) - length(replace(entry.word, letter))),
        nth -> struct(ascii(letter) + nth AS number, xxhash64(letter, nth) AS bits))))"""
    part_hashes_sql = f"""transform(sequence(0, {num_parts - 1}), part ->
        aggregate(vector, 0L, (bits, one) -> if(one.number % {num_parts} = part, bits ^ one.bits, bits)))"""
    full_hash_sql = " ^ ".join(f"by_part[{part}]" for part in range(num_parts))
    signature_specs = [
        *(
            (_SAME_LENGTH, first, second)
            for first, second in combinations(range(num_parts), 2)
        ),
        *(
            (role, part, part)
            for role in (_SHORTER, _LONGER)
            for part in range(num_parts)
        ),
    ]
    partial_hash_sql = (
        "whole ^ by_part[first] ^ if(second = first, 0L, by_part[second])"
    )
    return (
        spread(vocabulary, "word")
        .select(F.struct("*").alias("entry"))
        .selectExpr("entry", f"explode(array({dimensions_sql})) AS vector")
        .selectExpr(
            "entry",
            "length(entry.word) AS size",
            f"explode(array({part_hashes_sql})) AS by_part",
        )
        .withColumn("whole", F.expr(full_hash_sql))
        .selectExpr(
            "*",
            f"inline(array({', '.join(f'struct{spec}' for spec in signature_specs)})) AS (role, first, second)",
        )
        .withColumn("shorter", F.expr(f"size - int(role = {_LONGER})"))
        .selectExpr(
            "entry",
            "role",
            "shorter",
            f"xxhash64(shorter, first, second, {partial_hash_sql}) AS signature",
        )
    )


def _propagate_roots(forms: DataFrame) -> DataFrame:
    """Propagate each ``root`` to its variants breadth-first, one tree level per iteration.

    Counts grow by at least a fixed factor from a variant to its form, so the trees are shallow. A form has
    a bounded number of neighbours, whereas a root may have any number of variants and is never a join key.
    """
    variants = forms.filter("form IS NOT NULL")
    levels = [forms.filter("form IS NULL").withColumn("root", F.col("word"))]
    num_children = True
    while num_children:
        parents = levels[-1].selectExpr("word AS form", "root")
        children, num_children = materialize_counted(
            variants.join(force_shuffle_join(parents), "form")
        )
        levels.append(children)
    return union_all(levels)
