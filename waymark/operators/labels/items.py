"""Convert tagged labels between words, items and segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName
from waymark.functions.arrays import bind
from waymark.functions.text import words


def role_runs(roles_to_merge: str | None = None) -> Column:
    """Group a tagged label's consecutive ``words`` into runs that share a role in ``descriptors``.

    Returns an ``array<struct<text, role, first_word, word_count>>``. If ``roles_to_merge`` is
    given, words with any other role are not merged.
    """
    should_merge = (
        "true"
        if roles_to_merge is None
        else f"instr('{roles_to_merge}', substring(descriptors, i, 1)) > 0"
    )
    run_starts = F.expr(
        f"""filter(sequence(1, size(words)), i -> i = 1 OR NOT (
            substring(descriptors, i, 1) = substring(descriptors, i - 1, 1) AND {should_merge}))"""
    )

    def build_runs(starts: Column) -> Column:
        def build_run(start: Column, index: Column) -> Column:
            word_count = (
                F.coalesce(F.get(starts, index + 1), F.expr("size(words) + 1")) - start
            )
            return F.struct(
                F.array_join(F.slice("words", start, word_count), " ").alias("text"),
                F.substring("descriptors", start, 1).alias("role"),
                start.alias("first_word"),
                word_count.alias("word_count"),
            )

        return F.transform(starts, build_run)

    return bind(run_starts, build_runs)


def with_items(tagged_labels: DataFrame) -> DataFrame:
    """Add ``items`` to labels tagged by the register: one per type or title run, and one per other word."""
    return tagged_labels.withColumn("items", role_runs("VT"))


def item_descriptors(items: ColumnOrName) -> Column:
    """Build a string with one role code per word, skipping items with null text."""
    role_codes = F.transform(
        items, lambda item: F.repeat(item.role, F.array_size(words(item.text)))
    )
    return F.array_join(role_codes, "")


def split_by_role(tagged_labels: DataFrame, only_role: str | None = None) -> DataFrame:
    """Explode labels to one row per maximal run of same-role words, optionally filtered to ``only_role``."""
    without_articles = "array_join(filter(words, (word, i) -> substring(descriptors, i + 1, 1) != 'A'), ' ')"
    labels = tagged_labels.withColumn("without_articles", F.expr(without_articles))
    runs = labels.select(
        "entry", "without_articles", F.posexplode(role_runs()).alias("place", "run")
    )
    segments = runs.selectExpr(
        "entry",
        "place + 1 AS segment_no",
        "run.role AS word_role",
        "run.text AS segment_text",
        "run.first_word",
        "run.word_count",
        "without_articles",
    )
    return (
        segments
        if only_role is None
        else segments.filter(F.col("word_role") == only_role)
    )
