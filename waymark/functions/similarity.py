"""String similarity scores for words and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName, column
from waymark.functions.arrays import bind
from waymark.functions.text import replace_text


def round_score(score: ColumnOrName, decimals: int = 6) -> Column:
    """Round a score for comparison, so that floating-point error never breaks a tie."""
    return F.floor(column(score) * 10**decimals + 0.5) / 10**decimals


def trigrams(label: ColumnOrName) -> Column:
    """Return the distinct character trigrams, padding each word with two spaces before and one after."""
    padded = F.concat(F.lit("  "), replace_text(label, " ", "  "), F.lit(" "))
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit("(?s)(?=(  [^ ]|.[^ ].))."), 1)
    )


def jaccard(set_a: ColumnOrName, set_b: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two deduplicated arrays, or 0 if both are empty."""
    # This formula evaluates the expensive set operation only once.
    total_size = F.array_size(set_a) + F.array_size(set_b)
    union_size = F.array_size(F.array_union(set_a, set_b))
    return F.coalesce(F.try_divide(total_size, union_size) - 1, F.lit(0.0))


def trigram_score(label_a: ColumnOrName, label_b: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two labels' trigram sets."""
    trigram_sets = F.array(trigrams(label_a), trigrams(label_b))
    return bind(trigram_sets, lambda sets: jaccard(sets[0], sets[1]))


def edit_score(label_a: ColumnOrName, label_b: ColumnOrName) -> Column:
    """Return ``(1 - d/m)**2`` for Levenshtein distance d and floored mean length m, or 0 if d >= m."""
    mean_length = F.greatest(
        F.shiftright(F.length(label_a) + F.length(label_b), 1), F.lit(1)
    )
    return F.pow(
        F.greatest(1 - F.levenshtein(label_a, label_b) / mean_length, F.lit(0.0)), 2
    )


def spelling(
    label_a: ColumnOrName, label_b: ColumnOrName, trigram: Column | None = None
) -> Column:
    """Return the higher of the trigram and edit scores. Pass ``trigram`` to use a precomputed score."""
    if trigram is None:
        trigram = trigram_score(label_a, label_b)
    return F.greatest(trigram, edit_score(label_a, label_b))


def blend_scores(spelling_score: ColumnOrName, phonetic_score: ColumnOrName) -> Column:
    """Average the spelling and phonetic scores, with the spelling score as a lower bound."""
    return F.greatest(
        spelling_score, (column(spelling_score) + column(phonetic_score)) / 2
    )
