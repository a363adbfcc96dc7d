"""Queries that publish and diff consecutive snapshots, and export and sample addresses."""

from pyspark.sql import DataFrame, SparkSession

from waymark.execution import run_concurrently, materialize, materialize_all
from waymark.operators import addresses
from waymark.operators.changes import snapshot_diff
from waymark.operators.dictionary.entries import ENTRY_KEYS
from waymark.operators.territory.navigation import LINK_KEYS
from waymark.operators.territory.rollup import TERRITORY_KEYS
from waymark.operators.territory.sources import edition
from waymark.plans import publishing
from waymark.plans.reports import export
from waymark.plans.steps import Steps
from waymark.plans.territories import derive_base_table, release_territories
from waymark.queries import (
    EDITION,
    GEOGRAPHY_DATE,
    PREVIOUS_EDITION,
    REGISTER_DATE,
    VINTAGE,
)
from waymark.sources.tables import Tables
from waymark.sources.warehouse import Warehouse

SAMPLE_SIZE = 20
SAMPLE_SEED = 1


def publish_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the previous and current territory editions and return their diff with stable IDs."""
    warehouse = Warehouse.scratch(spark)
    tables = Tables(spark, data_dir)
    previous = release_territories(Steps(warehouse, PREVIOUS_EDITION), tables)
    current = release_territories(Steps(warehouse, EDITION), tables)
    return snapshot_diff(previous.table, current.table, TERRITORY_KEYS).selectExpr(
        *TERRITORY_KEYS,
        "change_sign",
        "new.territory_name",
        "new.attributes.legal_form",
        "new.population",
        "old.territory_name AS old_name",
        "old.attributes.legal_form AS old_legal_form",
        "old.population AS old_population",
        "old.territory_id AS first_id",
        "new.territory_id",
    )


def publish_territory_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the previous and current territory graph edges and return their diff."""
    warehouse = Warehouse.scratch(spark)
    tables = Tables(spark, data_dir)
    previous, current = (
        publishing.publish_links(
            warehouse, derive_base_table(tables, edition_date.year), edition_date
        ).table
        for edition_date in (PREVIOUS_EDITION, EDITION)
    )
    return snapshot_diff(previous, current, LINK_KEYS).drop("old", "new")


def publish_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and diff the address hierarchy before and after register changes, with stable IDs."""
    warehouse = Warehouse.scratch(spark)
    before, lazy_after = _get_before_after_snapshots(Tables(spark, data_dir))
    previous, after = run_concurrently(
        spark,
        lambda: publishing.publish_addresses(warehouse, before, REGISTER_DATE),
        lambda: materialize(lazy_after),
    )
    current = publishing.publish_addresses(warehouse, after, GEOGRAPHY_DATE)
    return snapshot_diff(
        previous.table.drop("parent_id"), current.table, ["address_code"]
    ).selectExpr(
        "address_code",
        "change_sign",
        *_latest_value_exprs(*publishing.ADDRESS_FIELDS),
        "old.address_id AS first_id",
        "new.address_id",
        "new.parent_id",
    )


def publish_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish street, number and complement entries; return usage counts before and after changes."""
    warehouse = Warehouse.scratch(spark)
    snapshots = _get_before_after_snapshots(Tables(spark, data_dir))
    before, after = materialize_all(*map(addresses.snapshot_entries, snapshots))
    previous = publishing.publish_dictionaries(warehouse, before).join(
        before, ENTRY_KEYS
    )
    current = publishing.publish_dictionaries(warehouse, after).join(
        after, ENTRY_KEYS, "left"
    )
    return snapshot_diff(previous, current, ENTRY_KEYS).selectExpr(
        *ENTRY_KEYS,
        "coalesce(old.uses, 0) AS uses_before",
        "coalesce(new.uses, 0) AS uses_after",
        "old IS NULL AS is_new",
        "old.entry_id AS first_id",
        "new.entry_id",
    )


def publish_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and diff street and house number coordinates before and after register changes."""
    warehouse = Warehouse.scratch(spark)
    tables = Tables(spark, data_dir)
    before = addresses.register_snapshot(tables.addresses)
    after = addresses.apply_movements(before, tables.address_changes)
    previous = publishing.publish_coordinates(warehouse, before)
    current = publishing.publish_coordinates(warehouse, after)
    return snapshot_diff(previous.table, current.table, ["address_code"]).selectExpr(
        "address_code", "change_sign", *_latest_value_exprs("point_kind", "x", "y")
    )


def export_address_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized active addresses as gzipped delimited text and read them back."""
    tables = Tables(spark, data_dir)
    territory_lists = edition(tables.territory_lists, VINTAGE)
    view = addresses.address_view(
        tables.addresses, tables.streets, tables.areas, territory_lists
    )
    return export(Warehouse.scratch(spark), "addresses", view, compression="gzip")


def delivery_point_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery points with their address, mailbox counts and a zoning eligibility flag."""
    tables = Tables(spark, data_dir)
    return addresses.delivery_point_view(
        tables.delivery_points, tables.addresses, tables.streets, tables.areas
    )


def sample_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of house numbers per municipality for manual review."""
    tables = Tables(spark, data_dir)
    return addresses.sample_addresses(
        tables.addresses, tables.areas, SAMPLE_SIZE, SAMPLE_SEED
    )


def _get_before_after_snapshots(tables: Tables) -> tuple[DataFrame, DataFrame]:
    snapshot = addresses.register_snapshot(tables.addresses, tables.streets)
    before = materialize(snapshot.select("address_code", *publishing.ADDRESS_FIELDS))
    return before, addresses.apply_movements(before, tables.address_changes)


def _latest_value_exprs(*names: str) -> list[str]:
    return [f"if(new IS NULL, old.{name}, new.{name}) AS {name}" for name in names]
