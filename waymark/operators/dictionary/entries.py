"""Extract the register's labels, per row and as dictionaries of distinct entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize_counted
from waymark.functions.text import number_label, words
from waymark.operators.ranking import assign_ids

ENTRY_KEYS = ["element", "entry"]
HAS_LABEL = "exists(building, g -> g.kind IS NOT NULL OR g.wording IS NOT NULL)"


def complement_label() -> Column:
    """Concatenate the ``kind`` and ``wording`` values of ``building`` in order, or return null if there are none."""
    parts = "array_compact(flatten(transform(building, g -> array(g.kind, g.wording))))"
    return F.expr(f"if(array_size({parts}) > 0, array_join({parts}, ' '), NULL)")


def street_labels(streets: DataFrame) -> DataFrame:
    """Return one row per active street, in the schema shared by all label types."""
    return streets.filter("active").selectExpr(
        "'STREET' AS element",
        "street_code AS address_code",
        "area_code",
        "street_name AS entry",
        "descriptors",
        "publishable",
    )


def complement_labels(addresses: DataFrame) -> DataFrame:
    """Return one row per active complement that has a label, in the ``street_labels`` schema."""
    complements = addresses.filter(
        f"active AND address_level = 'COMPLEMENT' AND {HAS_LABEL}"
    )
    return complements.withColumn("entry", complement_label()).selectExpr(
        "'COMPLEMENT' AS element",
        "address_code",
        "area_code",
        "entry",
        "array_join(building.descriptors, '') AS descriptors",
        "publishable",
    )


def number_labels(addresses: DataFrame) -> DataFrame:
    """Return one row per active house number, in the ``street_labels`` schema."""
    housenumbers = addresses.filter(
        "active AND address_level = 'HOUSENUMBER' AND housenumber IS NOT NULL"
    )
    return housenumbers.withColumn(
        "entry", number_label("housenumber", "number_ext")
    ).selectExpr(
        "'HOUSENUMBER' AS element",
        "address_code",
        "area_code",
        "entry",
        "string(NULL) AS descriptors",
        "publishable",
    )


def register_labels(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the labels of all active streets and complements."""
    return street_labels(streets).unionByName(complement_labels(addresses))


def label_dictionary(labels: DataFrame) -> DataFrame:
    """Return the distinct labels with their row counts in ``occurs``."""
    return labels.groupBy(ENTRY_KEYS).agg(F.expr("count(*) AS occurs"))


def with_entry_id(dictionary: DataFrame, id_column: str = "entry_id") -> DataFrame:
    """Assign a unique id to each dictionary entry."""
    materialized, row_count = materialize_counted(dictionary)
    return assign_ids(materialized, ENTRY_KEYS, id_column, row_count)


def tagged_labels(labels: DataFrame) -> DataFrame:
    """Return the distinct labels with their ``words`` and most frequent ``descriptors``.

    Only rows with one role letter per word are counted; labels with no such row are dropped.
    """
    tagged = labels.filter(F.length("descriptors") == F.array_size(words("entry")))
    return (
        tagged.filter("descriptors != ''")
        .groupBy(ENTRY_KEYS)
        .agg(F.mode("descriptors", deterministic=True).alias("descriptors"))
        .withColumn("words", words("entry"))
    )


def explode_word_positions(labels: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per label and ``word``, with a 1-based ``word_no``."""
    exploded = labels.selectExpr("*", "posexplode(words) AS (word_no, word)")
    return exploded.withColumn("word_no", F.expr("word_no + 1"))


def tagged_words(tagged: DataFrame) -> DataFrame:
    """Explode tagged labels into word positions and add each word's ``role``."""
    return explode_word_positions(tagged).withColumn(
        "role", F.expr("substring(descriptors, word_no, 1)")
    )
