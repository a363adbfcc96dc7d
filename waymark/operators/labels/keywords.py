"""Recognize street types, titles and other keywords in labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.lexical import is_article
from waymark.functions.text import words
from waymark.operators.dictionary.entries import explode_word_positions
from waymark.operators.dictionary.grammar import Grammar
from waymark.operators.dictionary.mining import find_phrases
from waymark.operators.ranking import top_n_per_group


def find_keywords(
    labels: DataFrame,
    grammar: Grammar,
    abbreviated: bool = False,
    types_anywhere: bool = False,
) -> DataFrame:
    """Find the best keyword match, if any, starting at each word position of each distinct label.

    Matches are ranked by most words, then full form over abbreviation, then group: building keywords
    come first, and a street type outranks a title only at the start of the label, unless
    ``types_anywhere`` is set. With ``abbreviated``, abbreviations that are not ordinary words also match.
    """
    phrases = grammar.keywords.selectExpr(
        "*", "keyword AS phrase", "false AS abbreviated"
    )
    if abbreviated:
        ordinary_words = grammar.usage.filter("default_role IN ('N', 'T')").selectExpr(
            "word AS phrase"
        )
        abbreviations = (
            grammar.keywords.filter(
                F.expr("length(abbreviation) > 1") & ~is_article("abbreviation")
            )
            .selectExpr("*", "abbreviation AS phrase", "true AS abbreviated")
            .join(ordinary_words, "phrase", "left_anti")
        )
        phrases = phrases.unionByName(abbreviations)

    matches = find_phrases(
        explode_word_positions(labels.select("entry", words("entry").alias("words"))),
        phrases,
    )
    priority = F.expr(f"""CASE WHEN startswith(keyword_group, 'GROUP') THEN 0
                 WHEN keyword_group = 'TYPE' THEN if(word_no = 1 OR {types_anywhere}, 1, 4)
                 WHEN keyword_group = 'TITLE' THEN 2
                 WHEN keyword_group = 'NAME' THEN 3
                 ELSE 5 END""")
    order_by = [
        F.desc("word_count"),
        "abbreviated",
        priority,
        "keyword",
        "keyword_group",
    ]
    columns = [
        "entry",
        "word_no",
        "keyword_group",
        "keyword",
        "word_count",
        "abbreviated",
    ]
    return top_n_per_group(matches.select(columns), ["entry", "word_no"], order_by)
