"""Normalize raw labels, house numbers and official names to their postal form."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.lexical import EXTENSION_PATTERN
from waymark.functions.text import (
    clean_label,
    has_bad_spacing,
    label_code,
    null_if_empty,
    postal_form,
    words,
)

_HOUSENUMBER_PATTERN = rf"\A0*([1-9][0-9]*) *({EXTENSION_PATTERN})?\z"


def clean_fields(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Unpivot non-null fields and return each one's cleaned text, label code, spacing flag and word count."""
    unpivoted = rows.unpivot(list(keys), list(fields), "field_name", "raw").filter(
        "raw IS NOT NULL"
    )
    cleaned = clean_label("raw")
    return unpivoted.select(
        *keys,
        "field_name",
        cleaned.alias("cleaned"),
        label_code("raw").alias("label_code"),
        has_bad_spacing("raw").alias("bad_spacing"),
        F.array_size(words(cleaned)).alias("word_count"),
    )


def split_housenumbers(rows: DataFrame) -> DataFrame:
    """Parse a raw ``housenumber`` such as ``12 bis`` into a number and a ``number_ext``.

    ``verdict`` is MISSING, VALID or INVALID. An existing ``number_ext`` takes precedence over
    an extension parsed from the house number.
    """
    normalized = F.upper(F.trim("housenumber"))
    number = F.regexp_extract(normalized, _HOUSENUMBER_PATTERN, 1).try_cast("int")
    suffix = F.when(
        number.isNotNull(),
        null_if_empty(F.regexp_extract(normalized, _HOUSENUMBER_PATTERN, 2)),
    )
    status = (
        F.when(number.isNotNull(), "VALID")
        .when(normalized != "", "INVALID")
        .otherwise("MISSING")
    )
    extension = F.coalesce(null_if_empty(clean_label("number_ext")), suffix)
    return rows.withColumns(
        {"verdict": status, "housenumber": number, "number_ext": extension}
    )


def normalize_municipalities(municipalities: DataFrame, areas: DataFrame) -> DataFrame:
    """Derive each municipality's postal label from its official name.

    If its zones use a different label, usually a manually shortened one, that label takes precedence
    and ``is_exception`` is set. Boroughs are labelled after their city and are never exceptions.
    """
    postal_names = (
        areas.filter("active AND former_name IS NULL")
        .groupBy("municipality_code")
        .agg(F.expr("min(town_name) AS town_name"))
    )
    is_exception = (
        "city_code IS NULL AND town_name IS NOT NULL AND NOT town_name <=> plain_form"
    )
    return (
        municipalities.withColumn("plain_form", postal_form("territory_name"))
        .join(postal_names, "municipality_code", "left")
        .selectExpr(
            "municipality_code",
            "plain_form",
            f"{is_exception} AS is_exception",
            f"if({is_exception}, town_name, plain_form) AS normalized",
        )
    )
