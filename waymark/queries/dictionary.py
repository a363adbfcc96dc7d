"""Word statistics and lexicon queries over the address register."""

from pyspark.sql import DataFrame, SparkSession

from waymark.execution import union_all
from waymark.operators.dictionary import mining, words
from waymark.operators.dictionary.entries import (
    ENTRY_KEYS,
    label_dictionary,
    number_labels,
    with_entry_id,
    register_labels,
    street_labels,
    tagged_labels,
)
from waymark.operators.dictionary.grammar import learn_street_grammar
from waymark.operators.dictionary.numbering import find_largest_gap
from waymark.operators.territory.sources import edition, get_listed_municipalities
from waymark.plans.dictionaries import (
    DICTIONARIES,
    DictionaryBuild,
    build_element_view,
    index_words,
)
from waymark.plans.steps import Steps
from waymark.queries import REGISTER_DATE, VINTAGE
from waymark.sources.tables import Tables
from waymark.sources.warehouse import Warehouse


def dictionary_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each active street, number and complement to its dictionary entry and usage count."""
    tables = Tables(spark, data_dir)
    labels = register_labels(tables.streets, tables.addresses).union(
        number_labels(tables.addresses)
    )
    joined = labels.join(with_entry_id(label_dictionary(labels)), ENTRY_KEYS)
    return joined.select(
        "element", "address_code", "area_code", "entry_id", "entry", "occurs"
    )


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from words to the street and complement labels that contain them."""
    tables = Tables(spark, data_dir)
    dictionary = label_dictionary(register_labels(tables.streets, tables.addresses))
    return index_words(Warehouse.scratch(spark), dictionary)


def word_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's counts by role, default role and frequency ranks."""
    tables = Tables(spark, data_dir)
    role_counts = words.word_roles(
        tagged_labels(register_labels(tables.streets, tables.addresses))
    )
    return words.rank_words(role_counts).drop("default_uses")


def word_counts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank street and complement words within each territory."""
    tables = Tables(spark, data_dir)
    municipalities = get_listed_municipalities(edition(tables.territory_lists, VINTAGE))
    zones = words.zone_territories(tables.areas, municipalities)
    return words.word_counts_by_level(
        register_labels(tables.streets, tables.addresses), zones
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of street names and words per territory."""
    tables = Tables(spark, data_dir)
    return words.approximate_vocabulary(street_labels(tables.streets), tables.areas)


def classify_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify street words by number family and flag articles, reserved words and first names."""
    tables = Tables(spark, data_dir)
    labels = street_labels(tables.streets)
    firstnames = mining.firstnames(tables.streets, tables.lexicon)
    usage = mining.compute_word_usage(
        words.word_roles(tagged_labels(labels)), firstnames
    )
    return mining.classify_words(labels, usage)


def mine_street_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the street types in use, with their usual abbreviation and frequency."""
    tables = Tables(spark, data_dir)
    return mining.street_types(tables.streets, tables.lexicon)


def mine_firstnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first names that occur in street names."""
    tables = Tables(spark, data_dir)
    return mining.firstnames(tables.streets, tables.lexicon)


def mine_element_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract house-number extensions and building keywords, with abbreviations and counts."""
    return mining.element_keywords(Tables(spark, data_dir).addresses)


def count_keyword_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streets that contain each title or name in the lexicon."""
    tables = Tables(spark, data_dir)
    dictionary = label_dictionary(street_labels(tables.streets))
    return mining.count_keyword_labels(dictionary, tables.lexicon)


def mine_context_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contexts in which a first name or apparent abbreviation has a different role."""
    tables = Tables(spark, data_dir)
    return learn_street_grammar(tables.streets, tables.lexicon).exceptions


def greatest_number_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest gap between consecutive house numbers on each street."""
    housenumbers = Tables(spark, data_dir).addresses.filter(
        "active AND address_level = 'HOUSENUMBER' AND street_code IS NOT NULL"
    )
    return find_largest_gap(housenumbers, ["street_code"], "housenumber")


def element_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active streets, house numbers and complements with repaired entry, roles and zone."""
    warehouse = Warehouse.scratch(spark)
    tables = Tables(spark, data_dir)
    build = DictionaryBuild(Steps(warehouse, REGISTER_DATE), tables)
    build.repair()
    build.list_entries()
    return union_all(
        build_element_view(warehouse, tables.areas, element) for element in DICTIONARIES
    )
