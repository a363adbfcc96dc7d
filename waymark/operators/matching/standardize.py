"""Normalize client rows of any schema to the standard address schema."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import run_concurrently, look_up, materialize_lookup
from waymark.functions.text import clean_label, null_if_empty, postal_form
from waymark.operators.labels.cleaning import split_housenumbers
from waymark.operators.ranking import most_frequent
from waymark.operators.spatial.points import with_parsed_point

# The fields that a client file may supply.
INPUT_FIELDS = (
    "client_ref",
    "complement",
    "housenumber",
    "number_ext",
    "street",
    "postcode",
    "municipality_code",
    "municipality_name",
    "municipality_old_name",
    "geo_x",
    "geo_y",
    "geo_srid",
    "geo_text",
)
AREA_FIELDS = ("postcode", "municipality_code", "municipality_name", "old_name")
ADDRESS_FIELDS = ("complement", "housenumber", "number_ext", "street", *AREA_FIELDS)


class Lookups(NamedTuple):
    """Register lookup tables used for standardization, each keyed by its first column."""

    postcodes: DataFrame
    codes: DataFrame
    names: DataFrame
    types: DataFrame

    @classmethod
    def of(cls, areas: DataFrame, streets: DataFrame) -> "Lookups":
        """Build lookups of active postcodes, municipality codes, unambiguous names and street types."""
        zones = areas.filter("active")
        names = zones.groupBy(F.expr("town_name AS municipality_name")).agg(
            F.expr("min(municipality_code) AS code_of_name"),
            F.expr("max(municipality_code) rival"),
        )
        streets_with_type = streets.filter(
            "active AND street_type IS NOT NULL AND type_short IS NOT NULL"
        )
        return cls(
            zones.selectExpr("postcode", "true AS postcode_known").distinct(),
            zones.groupBy("municipality_code").agg(
                F.expr("min(town_name) AS name_of_code")
            ),
            names.filter("code_of_name = rival").drop("rival"),
            most_frequent(streets_with_type, ["type_short"], "street_type"),
        )

    def stored(self) -> "Lookups":
        """Materialize and count the tables so small ones can be joined without shuffling client rows."""
        return Lookups(
            *run_concurrently(
                self.codes.sparkSession,
                *(partial(materialize_lookup, table) for table in self),
            )
        )


def map_fields(
    rows: DataFrame, mapping: Mapping[str, str | Column], keep: Sequence[str]
) -> DataFrame:
    """Select the ``INPUT_FIELDS`` as strings from the columns or expressions in ``mapping``.

    An unmapped field defaults to the column of the same name, or null if there is none.
    """
    unknown_fields = mapping.keys() - set(INPUT_FIELDS)
    if unknown_fields:
        raise ValueError(f"unknown address fields: {sorted(unknown_fields)}")

    def resolve_column(field: str) -> Column:
        source = mapping.get(field, field if field in rows.columns else F.lit(None))
        return F.expr(f"`{source}`") if isinstance(source, str) else source

    return rows.select(
        *keep, *(resolve_column(field).cast("string") for field in INPUT_FIELDS)
    ).toDF(*keep, *INPUT_FIELDS)


def standardize(
    rows: DataFrame,
    lookups: Lookups,
    mapping: Mapping[str, str | Column] | None = None,
    keep: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return the ``keep`` columns, the first being the row id, and the cleaned ``ADDRESS_FIELDS``.

    Unknown codes are discarded, municipality codes and names are filled in from each other, and
    abbreviated street types are expanded. ``deepest_level`` is the most granular address level in
    the row, ``missing_ref`` flags a null or blank ``client_ref`` (the client cannot identify the
    row), and ``point`` holds the client-supplied coordinates, if any.
    """
    cleaned_columns = {
        "complement": null_if_empty(clean_label("complement")),
        "street": null_if_empty(clean_label("street")),
        "municipality_name": postal_form("municipality_name"),
        "old_name": postal_form("municipality_old_name"),
    }
    rows = split_housenumbers(with_parsed_point(map_fields(rows, mapping or {}, keep)))
    rows = rows.withColumns(cleaned_columns).withColumn(
        "type_short", F.substring_index("street", " ", 1)
    )
    for table in lookups:
        rows = look_up(rows, table, table.columns[0], spread_by=keep[0])
    enrichment_exprs = {
        "postcode": "if(postcode_known, postcode, NULL)",
        "municipality_code": "if(name_of_code IS NULL, code_of_name, municipality_code)",
        "municipality_name": "coalesce(municipality_name, name_of_code)",
        "street": "coalesce(street_type || substring(street, length(type_short) + 1), street)",
    }
    return rows.withColumns(
        {name: F.expr(sql) for name, sql in enrichment_exprs.items()}
    ).selectExpr(
        *keep,
        *ADDRESS_FIELDS,
        """CASE WHEN complement IS NOT NULL THEN 'COMPLEMENT'
                WHEN housenumber IS NOT NULL THEN 'HOUSENUMBER'
                WHEN street IS NOT NULL THEN 'STREET'
                WHEN municipality_code IS NOT NULL THEN 'AREA' END AS deepest_level""",
        "coalesce(trim(client_ref), '') = '' AS missing_ref",
        "point",
    )
