"""Trace municipality codes, zones and measures through mergers and splits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.execution import materialize
from waymark.operators.lineage import events, feeds, paths, updating
from waymark.operators.territory.sources import edition, get_listed_municipalities
from waymark.plans import territories
from waymark.plans.territories import get_current_events
from waymark.queries import (
    GEOGRAPHY_DATE,
    HISTORY_START,
    PREVIOUS_EDITION,
    PREVIOUS_VINTAGE,
    VINTAGE,
)
from waymark.sources.tables import Tables
from waymark.sources.warehouse import Warehouse

CHAIN_START = date(2000, 1, 1)
OFFICIAL_FEED_END = date(2020, 1, 1)


def codes_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each changed municipality from its 2009 code to its current codes, with weights."""
    return _trace_all_codes(
        Tables(spark, data_dir), HISTORY_START, GEOGRAPHY_DATE, paths.FORWARD
    )


def codes_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each changed municipality from its current code to its 2009 codes, with weights."""
    return _trace_all_codes(
        Tables(spark, data_dir), GEOGRAPHY_DATE, HISTORY_START, paths.BACKWARD
    )


def codes_by_merger_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged code to its final successor using only merger events."""
    return feeds.resolve_mergers(
        _filter_merger_events(get_current_events(Tables(spark, data_dir)))
    )


def chain_code_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve codes from 2000 through fixed overrides, the official feed, then the merger list."""
    tables = Tables(spark, data_dir)
    changes = materialize(get_current_events(tables))
    territory_lists = tables.territory_lists
    listed_codes = territory_lists.filter("territory_level = 'COM'").select(
        "territory_code"
    )
    codes = (
        changes.selectExpr("code_before AS start_code").union(listed_codes).distinct()
    )
    return feeds.chain_feeds(
        codes.withColumn("start_date", F.lit(CHAIN_START)),
        feeds.build_successor_overrides(codes, territory_lists.select("city_code")),
        changes.filter(F.col("effective") <= OFFICIAL_FEED_END),
        _filter_merger_events(changes),
    )


def resolve_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the municipality codes in client files, including retired ones, to current codes."""
    tables = Tables(spark, data_dir)
    client_addresses = tables.client_addresses.filter("municipality_code IS NOT NULL")
    requests = client_addresses.selectExpr(
        "municipality_code", "date(received_at) AS from_date"
    ).distinct()
    current_municipalities = get_listed_municipalities(
        edition(tables.territory_lists, VINTAGE)
    )
    return updating.resolve_codes(
        requests, get_current_events(tables), current_municipalities, GEOGRAPHY_DATE
    )


def codes_by_predecessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old municipality codes to current ones using only the zones' former codes."""
    tables = Tables(spark, data_dir)
    previous_municipalities = get_listed_municipalities(
        edition(tables.territory_lists, PREVIOUS_VINTAGE)
    )
    return feeds.map_codes_by_predecessor(
        tables.areas, previous_municipalities.select("municipality_code")
    )


def merger_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipalities absorbed into each merged municipality since 2009."""
    return events.merger_members(
        get_current_events(Tables(spark, data_dir)), HISTORY_START
    )


def update_zones_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending events and return every zone with its counts of moved streets and addresses."""
    warehouse = Warehouse.scratch(spark)
    tables = Tables(spark, data_dir)
    return territories.update_zones(warehouse, tables, GEOGRAPHY_DATE).select(
        "area_code",
        "outcome",
        "municipality_code",
        "former_code",
        "town_name",
        "former_name",
        "streets_moved",
        "addresses_moved",
    )


def restate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the previous year's population by current municipality, department and country."""
    warehouse = Warehouse.scratch(spark)
    tables = Tables(spark, data_dir)
    measures = edition(tables.boundaries, PREVIOUS_VINTAGE).selectExpr(
        "'COM' AS territory_level",
        "municipality_code AS territory_code",
        "double(population) AS population",
        "1L AS source_codes",
        f"DATE '{PREVIOUS_EDITION}' AS geography_date",
    )
    warehouse.replace("census", measures)
    changes = get_current_events(tables)
    return territories.restate_measures(
        warehouse, "census", ["population"], changes, GEOGRAPHY_DATE
    )


def _filter_merger_events(changes: DataFrame) -> DataFrame:
    in_period = (F.col("effective") > HISTORY_START) & (
        F.col("effective") <= GEOGRAPHY_DATE
    )
    return changes.filter("event_kind IN (31, 32, 33)").filter(in_period)


def _trace_all_codes(
    tables: Tables, start: date, target: date, direction: paths.Direction
) -> DataFrame:
    changes = get_current_events(tables)
    start_codes = changes.selectExpr(
        f"{direction.origin} AS start_code", f"DATE '{start}' AS start_date"
    )
    traced_codes = paths.trace_codes(start_codes.distinct(), changes, target, direction)
    return traced_codes.select("start_code", "end_code", "weight", "steps")
