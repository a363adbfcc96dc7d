"""Clean, tag and shorten labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.execution import materialize
from waymark.functions.text import clean_label, words
from waymark.operators.dictionary.entries import (
    complement_labels,
    street_labels,
    tagged_labels,
)
from waymark.operators.dictionary.grammar import (
    Grammar,
    learn_complement_grammar,
    learn_street_grammar,
)
from waymark.operators.dictionary.words import rank_words, word_roles
from waymark.operators.labels import cleaning, items, keywords, shortening, tagging
from waymark.operators.labels.shortening import (
    PLAIN_STREET,
    POSTAL_COMPLEMENT,
    READABLE_STREET,
)
from waymark.operators.territory.sources import edition, get_listed_municipalities
from waymark.plans.dictionaries import plan_street_abbreviations, train_street_tagger
from waymark.queries import VINTAGE
from waymark.sources.tables import Tables
from waymark.sources.warehouse import Warehouse

HOLDOUT_MODULUS = 5


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and uppercase raw streets, complements and towns, adding a code and a spacing flag."""
    fields = ["street", "complement", "municipality_name"]
    return cleaning.clean_fields(
        Tables(spark, data_dir).client_addresses, ["row_id"], fields
    )


def split_housenumbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw house numbers into a number and an extension, flagging missing or invalid ones."""
    parsed = cleaning.split_housenumbers(Tables(spark, data_dir).client_addresses)
    return parsed.select("row_id", "verdict", "housenumber", "number_ext")


def normalize_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize municipality names to postal labels and flag exceptions to the standard rule."""
    tables = Tables(spark, data_dir)
    municipalities = get_listed_municipalities(edition(tables.territory_lists, VINTAGE))
    return cleaning.normalize_municipalities(municipalities, tables.areas)


def find_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full or abbreviated street types, titles and lexicon names in client streets."""
    tables = Tables(spark, data_dir)
    labels = tables.client_addresses.select(
        clean_label("street").alias("entry")
    ).distinct()
    grammar = learn_street_grammar(tables.streets, tables.lexicon)
    matches = keywords.find_keywords(labels, grammar, abbreviated=True)
    return matches.withColumnRenamed("entry", "street_label")


def tag_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each word in the active street names with its role."""
    tables = Tables(spark, data_dir)
    grammar = learn_street_grammar(tables.streets, tables.lexicon)
    tagged = tagging.tag_streets(street_labels(tables.streets), grammar)
    return tagged.selectExpr("entry AS street_name", "tags")


def tag_complements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag word roles in each active complement and extract its entrance, building and estate."""
    tables = Tables(spark, data_dir)
    labels = complement_labels(tables.addresses)
    tagged = tagging.tag_complements(labels, _build_complement_grammar(tables))
    return tagged.drop("items", "word_groups").withColumnRenamed("entry", "complement")


def split_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the register's tagged street names by role, adding each name without articles."""
    tagged = tagged_labels(street_labels(Tables(spark, data_dir).streets))
    return items.split_by_role(tagged).withColumnRenamed("entry", "street_name")


def rank_abbreviation_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best abbreviation plan for each street name that is too long for a postal line."""
    return plan_street_abbreviations(Tables(spark, data_dir)).selectExpr(
        "entry AS street_name",
        "array_join(chosen, ',') AS edited_items",
        "saved",
        "score",
    )


def shorten_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shorten street names that exceed the 32-character limit."""
    shortened = shortening.shorten(
        plan_street_abbreviations(Tables(spark, data_dir)), PLAIN_STREET
    )
    return shortened.selectExpr(
        "entry AS street_name", "short_label", "short_descriptors", "fits"
    )


def shorten_readably(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shorten long street names to 32 characters using inferred roles, preserving rare titles."""
    tables = Tables(spark, data_dir)
    labels = street_labels(tables.streets)
    style = READABLE_STREET
    grammar = learn_street_grammar(tables.streets, tables.lexicon)
    tagged = materialize(
        tagging.tag_streets(
            shortening.filter_overlong_labels(labels, style.width), grammar
        )
    )
    ranks = rank_words(word_roles(tagged_labels(labels)))
    shortened = shortening.shorten(
        shortening.plan_edits(tagged, grammar.keywords, style, ranks), style
    )
    return shortened.selectExpr(
        "entry AS street_name", "short_label", "short_descriptors", "fits"
    )


def split_short_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each shortened street name by role."""
    shortened = shorten_labels(spark, data_dir).filter("short_label != ''")
    tagged = shortened.selectExpr(
        "*", "street_name AS entry", "short_descriptors AS descriptors"
    )
    segments = items.split_by_role(
        materialize(tagged.withColumn("words", words("short_label")))
    )
    return segments.withColumnRenamed("entry", "street_name")


def shorten_complements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shorten active complements that exceed the 38-character limit."""
    tables = Tables(spark, data_dir)
    grammar = _build_complement_grammar(tables)
    labels = shortening.filter_overlong_labels(
        complement_labels(tables.addresses), POSTAL_COMPLEMENT.width
    )
    tagged = materialize(
        tagging.tag_complements(labels, grammar).select("entry", "items")
    )
    plans = shortening.plan_edits(tagged, grammar.keywords, POSTAL_COMPLEMENT)
    return shortening.shorten(plans, POSTAL_COMPLEMENT).selectExpr(
        "entry AS complement", "short_label", "short_descriptors", "fits"
    )


def learn_street_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger on an 80/20 split of street names and predict roles for the holdout set."""
    streets = Tables(spark, data_dir).streets
    split = streets.filter("active").groupBy(F.expr("street_name AS entry"))
    split = split.agg(F.expr(f"min(street_id) % {HOLDOUT_MODULUS} = 0 AS held_out"))
    tagged = materialize(tagged_labels(street_labels(streets)).join(split, "entry"))
    training = tagged.filter("NOT held_out")
    holdout = tagged.filter("held_out")
    return train_street_tagger(Warehouse.scratch(spark), training, holdout).selectExpr(
        "entry AS street_name",
        "word_no",
        "word",
        "true_role",
        "baseline_role",
        "predicted_role",
    )


def _build_complement_grammar(tables: Tables) -> Grammar:
    street_grammar = learn_street_grammar(tables.streets, tables.lexicon)
    return learn_complement_grammar(tables.addresses, street_grammar)
