"""Input tables: the address register, territory sources, client files and logs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.outlines import OUTLINE_TYPE
from waymark.sources.filesystem import FileSystem

SCHEMAS = {
    "areas": """
        area_code string, postcode string, municipality_code string, former_code string,
        town_name string, former_name string, municipality_date date, reference_date date,
        active boolean""",
    "streets": """
        street_code string, street_id bigint, area_code string, street_name string,
        short_name string, street_type string, type_short string, descriptors string,
        reference_date date, active boolean, publishable boolean""",
    "addresses": """
        address_code string, parent_code string, address_level string, area_code string,
        street_code string, number_code string, housenumber int, number_ext string,
        ext_short string,
        building array<struct<
            group_no: int, kind: string, kind_short: string, wording: string, descriptors: string>>,
        x double, y double, geo_class smallint, site_code string, reference_date date,
        active boolean, publishable boolean""",
    "address_changes": """
        change_id bigint, address_code string, movement string, changed_at timestamp_ntz,
        received_at timestamp_ntz, address_level string, parent_code string, area_code string,
        element_name string, housenumber int, number_ext string, x double, y double,
        geo_class smallint""",
    "delivery_points": """
        point_id bigint, address_code string, x double, y double, srid int, geo_class smallint,
        point_state smallint, visible boolean, boxes_standard int, boxes_other int,
        boxes_no_ads int, created_at timestamp_ntz, modified_at timestamp_ntz""",
    "client_addresses": """
        row_id bigint, file_name string, received_at timestamp_ntz, client_ref string,
        complement string, housenumber string, number_ext string, street string, postcode string,
        municipality_code string, municipality_name string, municipality_old_name string,
        geo_x string, geo_y string, geo_srid string, geo_text string""",
    "territory_lists": """
        territory_code string, territory_level string, vintage int, territory_name string,
        city_code string, district_code string, canton_code string, department_code string,
        region_code string, legal_form string, member_codes array<string>, hub_code string,
        directorate_code string""",
    "boundaries": f"""
        municipality_code string, vintage int, municipality_name string, department_code string,
        region_code string, group_code string, population bigint, srid int,
        outline {OUTLINE_TYPE}""",
    "code_events": """
        event_kind string, effective string, type_before string, code_before string,
        article_before string, name_before string, type_after string, code_after string,
        article_after string, name_after string""",
    "load_log": """
        run_id bigint, dataset string, run_status string, started_at timestamp_ntz,
        ended_at timestamp_ntz, data_begin timestamp_ntz, data_end timestamp_ntz,
        rows_processed bigint, inputs array<struct<dataset: string, data_end: timestamp_ntz>>,
        run_notes string""",
    "downloads": """
        download_id bigint, origin string, subject string, url string, fetched_at timestamp_ntz,
        html string, payload binary, header_line int, last_line int""",
    "territory_overrides": """
        override_id bigint, override_kind string, territory_code string, imposed string""",
    "lexicon": "list_name string, term string, replacement string",
}


def nullify_non_finite_coordinates(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite ``x`` and ``y`` values with null."""
    return df.withColumns(
        {
            axis: F.expr(f"if(abs({axis}) < double('inf'), {axis}, NULL)")
            for axis in ("x", "y")
        }
    )


def _table(
    name: str, description: str, has_coordinates: bool = False
) -> cached_property:
    def read(self: "Tables") -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return nullify_non_finite_coordinates(df) if has_coordinates else df

    read.__doc__ = description
    return cached_property(read)


class Tables:
    """Lazily reads ``<folder>/<table>.parquet``. Keyword arguments override individual tables."""

    areas = _table("areas", "Address zones, the base level of the territory hierarchy.")
    streets = _table("streets", "One row per street and zone.")
    addresses = _table(
        "addresses", "The tree of zones, streets, numbers and complements.", True
    )
    address_changes = _table("address_changes", "The register's movements.", True)
    delivery_points = _table("delivery_points", "Places with mailboxes.", True)
    client_addresses = _table(
        "client_addresses", "Rows sent in for matching, as typed."
    )
    territory_lists = _table(
        "territory_lists", "The official lists, by level and yearly edition."
    )
    boundaries = _table("boundaries", "Municipality outlines by yearly edition.")
    code_events = _table("code_events", "The raw file of municipality changes.")
    load_log = _table("load_log", "Runs that loaded or built a dataset.")
    downloads = _table("downloads", "Fetched pages and files.")
    territory_overrides = _table("territory_overrides", "Hand-kept parents and names.")
    lexicon = _table("lexicon", "Hand-kept word lists and corrections.")

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        unknown_tables = overrides.keys() - SCHEMAS.keys()
        if unknown_tables:
            raise ValueError(f"unknown tables: {sorted(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._stand_ins = overrides
        vars(self).update(overrides)

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.folder, **self._stand_ins | overrides)

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def versions(self, *names: str) -> dict[str, object]:
        """Return a fingerprint per table, which jobs use to detect changed inputs and rerun."""
        fs = FileSystem(self.spark)
        versions = {
            name: self.folder and fs.fingerprint(self.path(name)) for name in names
        }
        for name in versions.keys() & self._stand_ins:
            versions[name] = [versions[name], self._stand_ins[name].semanticHash()]
        return versions
