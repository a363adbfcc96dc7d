"""Mine keywords, first names and context rules from the register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.lexical import is_article, is_number, is_reserved, number_family
from waymark.functions.text import leading_word, words
from waymark.operators.dictionary.entries import tagged_words, explode_word_positions
from waymark.operators.ranking import most_frequent


def get_lexicon_lists(lexicon: DataFrame, *list_names: str) -> DataFrame:
    """Return the entries of the given curated lists, keeping the smallest replacement for a duplicate term."""
    entries = lexicon.filter(F.col("list_name").isin(*list_names))
    return entries.groupBy("list_name", "term").agg(
        F.expr("min(replacement) AS replacement")
    )


def get_lexicon_terms(lexicon: DataFrame, list_name: str, alias: str) -> DataFrame:
    """Return the terms of one stop list or allowlist, in a column named ``alias``."""
    return lexicon.filter(f"list_name = '{list_name}'").selectExpr(f"term AS {alias}")


def street_types(streets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the types of active streets, with their most common abbreviation and their frequency.

    The lexicon can override an abbreviation, and a plural uses the abbreviation of its singular.
    """
    typed_streets = streets.filter("street_type IS NOT NULL")
    overrides = get_lexicon_lists(lexicon, "TYPE_SHORT").withColumnRenamed(
        "term", "street_type"
    )
    types = (
        most_frequent(typed_streets.filter("active"), ["street_type"], "type_short")
        .join(overrides, "street_type", "left")
        .selectExpr(
            "street_type", "if(list_name IS NULL, type_short, replacement) AS own"
        )
    )
    plurals = types.selectExpr("street_type || 'S' AS street_type", "own AS singular")
    return (
        types.join(plurals, "street_type", "left")
        .join(typed_streets.groupBy("street_type").count(), "street_type")
        .select(
            "street_type",
            F.expr("if(own IS NULL, NULL, coalesce(singular, own)) AS abbreviation"),
            leading_word("street_type").alias("first_word"),
            F.expr("count AS occurs"),
        )
    )


def build_street_keywords(types: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Combine street types with lexicon titles and names as ``keyword_group``, ``keyword``, ``abbreviation``."""
    lexicon_keywords = get_lexicon_lists(lexicon, "TITLE", "NAME").toDF(
        "keyword_group", "keyword", "abbreviation"
    )
    return lexicon_keywords.union(
        types.selectExpr("'TYPE'", "street_type", "abbreviation")
    )


def element_keywords(addresses: DataFrame) -> DataFrame:
    """Return house-number extensions and building keywords, with one row per abbreviation in use."""
    occurrences = addresses.filter("active").selectExpr("""inline(CASE address_level
            WHEN 'HOUSENUMBER' THEN array(struct(
                'EXT' AS keyword_group, number_ext AS keyword, ext_short AS abbreviation))
            WHEN 'COMPLEMENT' THEN transform(
                filter(building, g -> g.group_no BETWEEN 1 AND 3),
                g -> struct(
                    'GROUP' || g.group_no AS keyword_group,
                    g.kind AS keyword,
                    g.kind_short AS abbreviation))
        END)""")
    return (
        occurrences.filter("keyword IS NOT NULL")
        .groupBy("keyword_group", "keyword", "abbreviation")
        .agg(F.expr("count(*) AS occurs"))
        .selectExpr(
            "*",
            "sum(occurs) OVER (PARTITION BY keyword_group, keyword) AS keyword_occurs",
        )
        .withColumn("first_word", leading_word("keyword"))
    )


def firstnames(streets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the words tagged as first names in the register, with the number of streets that tag each one."""
    firstname_words = F.expr(
        "filter(words, (word, i) -> substring(descriptors, i + 1, 1) = 'P')"
    )
    occurrences = (
        streets.filter("contains(descriptors, 'P')")
        .withColumn("words", words("street_name"))
        .select(F.explode(F.array_distinct(firstname_words)).alias("firstname"))
    )
    return (
        occurrences.filter(F.expr("length(firstname) > 1") & ~is_article("firstname"))
        .groupBy("firstname")
        .agg(F.expr("count(*) AS streets"))
        .join(
            get_lexicon_terms(lexicon, "NOT_FIRSTNAME", "firstname"),
            "firstname",
            "left_anti",
        )
    )


def compute_word_usage(
    street_roles: DataFrame, mined_firstnames: DataFrame
) -> DataFrame:
    """Return each street word's ``default_role`` and ``is_firstname`` flag.

    A word is a first name if it was mined as one and has that role at least 5% as often as its other
    roles. Occurrences as the last word are excluded, since any word can end a label.
    """
    firstname_flags = mined_firstnames.selectExpr(
        "firstname AS word", "true AS is_listed"
    )
    return street_roles.join(firstname_flags, "word", "left").selectExpr(
        "word",
        "default_role",
        "is_listed IS NOT NULL AND 20 * as_firstname >= uses - as_firstname - as_last"
        " AS is_firstname",
    )


def classify_words(labels: DataFrame, usage: DataFrame) -> DataFrame:
    """Return the lexical classes of each distinct word in the labels. Classes may overlap."""
    vocabulary = labels.select(F.explode(words("entry")).alias("word")).distinct()
    return vocabulary.join(usage, "word", "left").select(
        "word",
        number_family("word").alias("number_family"),
        is_article("word").alias("is_article"),
        is_reserved("word").alias("is_reserved"),
        F.expr("is_firstname IS TRUE AS is_firstname"),
    )


def find_phrases(positions: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join each row from ``explode_word_positions`` to every ``phrase`` that starts at that position.

    This is an equi-join on the phrase's first word. ``word_count`` is the phrase's length.
    """
    phrases = phrases.withColumn("phrase", words("phrase"))
    phrases = phrases.selectExpr(
        "*", "get(phrase, 0) AS word", "size(phrase) AS word_count"
    )
    matches = positions.join(phrases, "word").filter(
        "slice(words, word_no, word_count) = phrase"
    )
    return matches.drop("phrase")


def count_keyword_labels(dictionary: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count the rows and distinct labels that contain each title and name in the lexicon."""
    keys = ["list_name", "term"]
    terms = get_lexicon_lists(lexicon, "TITLE", "NAME").select(keys)
    positions = explode_word_positions(dictionary.withColumn("words", words("entry")))
    matches = find_phrases(positions, terms.selectExpr("*", "term AS phrase"))
    counts = (
        matches.select(*keys, "entry", "occurs")
        .distinct()
        .groupBy(keys)
        .agg(F.expr("sum(occurs) AS streets"), F.expr("count(*) AS distinct_names"))
    )
    return terms.join(counts, keys, "left").fillna(0, ["streets", "distinct_names"])


def following_words() -> Column:
    """Return the context after a row from ``explode_word_positions``: up to two articles and the next word."""
    first_is_article, second_is_article = (
        is_article(F.expr(f"get(words, word_no + {offset})")) for offset in (0, 1)
    )
    length = (
        F.when(first_is_article & second_is_article, 3)
        .when(first_is_article, 2)
        .otherwise(1)
    )
    context = F.array_join(F.slice("words", F.expr("word_no + 1"), length), " ")
    return F.when(F.expr("word_no < size(words)"), context)


def learn_context_exceptions(
    tagged: DataFrame, usage: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Learn the contexts in which a word's role differs from the one the tagger would assign.

    A first name takes a non-default role in contexts where that role is the majority. A name that matches
    a keyword's abbreviation stays a name in every context in which it was observed.
    """
    abbreviations = keywords.selectExpr(
        "abbreviation AS word", "true AS abbreviates"
    ).distinct()
    candidates = (
        usage.join(abbreviations, "word", "left")
        .selectExpr(
            "*",
            "abbreviates AND length(word) > 1 AND default_role = 'N' AS is_lookalike",
        )
        .filter("is_firstname OR is_lookalike")
    )
    keys = ["word", "followed_by", "default_role", "is_firstname", "is_lookalike"]
    contexts = (
        tagged_words(tagged)
        .filter("word_no < size(words)")
        .join(candidates, "word")
        .withColumn("followed_by", following_words())
        .groupBy(*keys, "role")
        .count()
        .groupBy(keys)
        .agg(
            F.expr("sum(count) AS uses"),
            F.expr("sum(if(role = 'N', count, 0)) AS as_name"),
            F.expr("max(struct(count, role)) AS top"),
        )
    )
    has_other_role = F.expr(
        "is_firstname AND 2 * top.count > uses AND top.role != default_role"
    )
    precedes_number = is_number(F.substring_index("followed_by", " ", 1))
    return (
        contexts.withColumn("is_outvoted", has_other_role & ~precedes_number)
        .filter("is_outvoted OR is_lookalike")
        .selectExpr(
            "word",
            "followed_by",
            "if(is_outvoted, 'FIRSTNAME', 'ABBREVIATION') AS rule_kind",
            "if(is_outvoted, top.role, 'N') AS exception_role",
            "uses",
            "if(is_outvoted, top.count, as_name) AS agreeing",
        )
    )
