"""Learn from the register the word roles, keywords and exceptions used to tag and abbreviate labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize_all
from waymark.operators.dictionary import mining
from waymark.operators.dictionary.entries import (
    complement_labels,
    street_labels,
    tagged_labels,
)
from waymark.operators.dictionary.words import word_roles
from waymark.operators.ranking import top_n_per_group


@dataclass(frozen=True)
class Grammar:
    """Word lookup tables for one label type. Their size grows with the register."""

    usage: DataFrame
    """``word``, ``default_role``, ``is_firstname``."""
    keywords: DataFrame
    """``keyword_group``, ``keyword``, ``abbreviation``."""
    exceptions: DataFrame
    """``word``, ``followed_by``, ``exception_role``."""


def learn_street_grammar(
    streets: DataFrame, lexicon: DataFrame, tagged: DataFrame | None = None
) -> Grammar:
    """Learn a grammar from the streets' own descriptors, or from ``tagged`` labels if given."""
    if tagged is None:
        tagged = tagged_labels(street_labels(streets))
    firstnames = mining.firstnames(streets, lexicon)
    usage, keywords = materialize_all(
        mining.compute_word_usage(word_roles(tagged), firstnames),
        mining.build_street_keywords(mining.street_types(streets, lexicon), lexicon),
    )
    return Grammar(
        usage, keywords, mining.learn_context_exceptions(tagged, usage, keywords)
    )


def learn_complement_grammar(
    addresses: DataFrame, street_grammar: Grammar, tagged: DataFrame | None = None
) -> Grammar:
    """Extend the street grammar with building keywords and the roles words have in complements."""
    if tagged is None:
        tagged = tagged_labels(complement_labels(addresses))
    street_firstnames = street_grammar.usage.filter("is_firstname").select(
        "word", "is_firstname"
    )
    usage = (
        word_roles(tagged)
        .join(street_firstnames, "word", "full")
        .selectExpr(
            "word", "default_role", "is_firstname OR default_role = 'P' AS is_firstname"
        )
    )
    top_abbreviations = top_n_per_group(
        mining.element_keywords(addresses),
        ["keyword_group", "keyword"],
        [F.desc("occurs"), F.asc_nulls_last("abbreviation")],
    )
    keywords = street_grammar.keywords.union(
        top_abbreviations.select(street_grammar.keywords.columns)
    )
    usage, keywords, exceptions = materialize_all(
        usage,
        keywords,
        street_grammar.exceptions,
    )
    return Grammar(usage, keywords, exceptions)
