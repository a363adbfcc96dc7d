"""Population, mailboxes and other measures by territory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize
from waymark.functions.aggregates import common_value
from waymark.functions.codes import COUNTRY
from waymark.operators.addresses import apply_movements, with_mailbox_totals
from waymark.operators.ranking import rank_by_value
from waymark.operators.spatial import coverage
from waymark.operators.territory.levels import FRANCE
from waymark.operators.territory.maintenance import Aggregate
from waymark.operators.territory.rollup import roll_up
from waymark.operators.territory.sources import repair_boundary_attributes

ADDRESS_MEASURES = {
    "zones": Aggregate.SUM,
    "streets": Aggregate.SUM,
    "housenumbers": Aggregate.SUM,
    "top_number": Aggregate.MAX,
}
MAP_CLASSES = 5


def compute_delivery_measures(
    points: DataFrame, addresses: DataFrame, base: DataFrame
) -> DataFrame:
    """Aggregate in-service points, their mailboxes and precision by territory and modification year.

    Points are pre-aggregated within each zone, so only the aggregates are exploded across levels.
    """
    zone_counts = (
        with_mailbox_totals(points.filter("point_state = 1"))
        .join(addresses.selectExpr("address_code", "area_code AS za"), "address_code")
        .groupBy(
            "za", F.year("modified_at").alias("modified_year"), "geo_class", "srid"
        )
        .agg(F.expr("count(*) AS points"), F.expr("sum(mailboxes) AS mailboxes"))
    )
    aggregates = {
        "points": F.sum("points"),
        "mailboxes": F.sum("mailboxes"),
        "best_class": F.expr("int(max(geo_class))"),
        "mean_class": F.expr(
            "sum(geo_class * points) / sum(if(geo_class IS NULL, NULL, points))"
        ),
        "common_srid": common_value("srid"),
    }
    return roll_up(
        zone_counts.join(base, "za"), FRANCE.levels, aggregates, ["modified_year"]
    )


def with_address_counts(base: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add the ``ADDRESS_MEASURES`` columns to a base table, computed per zone from ``addresses``."""
    counts = addresses.groupBy(F.expr("area_code AS za")).agg(
        F.expr("count_if(address_level = 'STREET') AS streets"),
        F.expr("count_if(address_level = 'HOUSENUMBER') AS housenumbers"),
        F.expr(
            "max(if(address_level = 'HOUSENUMBER', housenumber, NULL)) AS top_number"
        ),
    )
    return (
        base.join(counts, "za", "left")
        .fillna(0, ["streets", "housenumbers"])
        .withColumn("zones", F.expr("1L"))
    )


def recount_affected_zones(
    base: DataFrame, addresses: DataFrame, movements: DataFrame
) -> DataFrame:
    """Apply ``movements`` and rerun ``with_address_counts`` for affected or ``changed`` zones only."""
    addresses = addresses.select(
        "address_code", "address_level", "area_code", "housenumber"
    )
    old_addresses = addresses.join(movements, "address_code", "left_semi")
    affected_zones = (
        old_addresses.select("area_code")
        .union(movements.select("area_code"))
        .union(base.filter("changed").select("za"))
    )
    affected_zones = materialize(affected_zones.distinct())
    updated_addresses = apply_movements(
        addresses.join(affected_zones, "area_code", "left_semi"), movements
    )
    return with_address_counts(
        base.join(affected_zones.toDF("za"), "za"), updated_addresses
    )


def compute_client_penetration(
    matched_clients: DataFrame,
    addresses: DataFrame,
    usable_points: DataFrame,
    base: DataFrame,
    levels: Sequence[str],
) -> DataFrame:
    """Compute client penetration and the number of prospect mailboxes per territory.

    ``matched_clients`` holds the ``number_code`` of each matched client row. ``penetration`` is the share of
    active, publishable house numbers with a client. ``prospect_boxes`` counts mailboxes that accept
    advertising at house numbers without one. ``map_class`` is the territory's quintile within its level,
    starting at 1 for the lowest ``penetration``; ties share a class. Passing ``usable_points`` with
    ``number_code`` already joined avoids a shuffle of all addresses.
    """
    client_counts = (
        matched_clients.dropna()
        .groupBy("number_code")
        .agg(F.expr("count(*) AS client_rows"))
    )
    if "number_code" not in usable_points.columns:
        usable_points = usable_points.join(
            addresses.select("address_code", "number_code"), "address_code"
        )
    mailbox_counts = with_mailbox_totals(
        usable_points.filter("number_code IS NOT NULL")
    )
    mailbox_counts = mailbox_counts.groupBy("number_code").agg(
        F.expr("sum(mailboxes - no_ads) AS boxes")
    )
    house_numbers = addresses.filter(
        "active AND publishable AND address_level = 'HOUSENUMBER'"
    )
    zone_totals = (
        house_numbers.selectExpr("address_code AS number_code", "area_code AS za")
        .join(client_counts, "number_code", "left")
        .join(mailbox_counts, "number_code", "left")
        .groupBy("za")
        .agg(
            F.expr("count(*) AS housenumbers"),
            F.expr("count(client_rows) AS reached"),
            F.expr("sum(coalesce(client_rows, 0)) AS client_rows"),
            F.expr(
                "sum(if(client_rows IS NULL, coalesce(boxes, 0), 0)) AS prospect_boxes"
            ),
        )
    )
    totals = roll_up(zone_totals.join(base, "za"), levels, zone_totals.columns[1:])
    totals = materialize(totals.selectExpr("*", "-reached / housenumbers AS shortfall"))
    ranked = rank_by_value(totals, ["territory_level"], "shortfall", "rank")
    return ranked.join(
        totals.groupBy("territory_level").count(), "territory_level"
    ).selectExpr(
        *(
            "territory_level",
            "territory_code",
            "housenumbers",
            "reached",
            "client_rows",
        ),
        "reached / housenumbers AS penetration",
        "prospect_boxes",
        f"int(1 + {MAP_CLASSES}L * (rank - 1) DIV count) AS map_class",
    )


def compute_population_totals(boundaries: DataFrame) -> DataFrame:
    """Compute the municipality count and population per territory from one edition of boundaries."""
    levels = {
        "COM": "municipality_code",
        "DEP": "department_code",
        "REG": "region_code",
        "EPCI": "group_code",
        "PAYS": f"'{COUNTRY}'",
    }
    aggregates = {"municipalities": F.count("*"), "population": F.sum("population")}
    return roll_up(repair_boundary_attributes(boundaries), levels, aggregates)


def build_municipality_profiles(
    municipalities: DataFrame,
    boundaries: DataFrame,
    outlines: DataFrame,
    altitudes: DataFrame,
    usable_points: DataFrame,
) -> DataFrame:
    """Build one profile per municipality, ranked within its department by ``reachable`` mailboxes.

    A mailbox is reachable unless it has opted out of advertising.
    """
    neighbours = coverage.find_neighbours(outlines, {"COM": "municipality_code"})
    grouped_points = with_mailbox_totals(usable_points).groupBy("municipality_code")
    metric_tables = (
        boundaries.select("municipality_code", "population"),
        coverage.with_area(outlines).select("municipality_code", "area_km2"),
        altitudes.select("municipality_code", "z_min", "z_max"),
        neighbours.groupBy("territory_code")
        .count()
        .toDF("municipality_code", "neighbours"),
        grouped_points.agg(
            F.expr("sum(mailboxes) AS mailboxes"), F.expr("sum(no_ads) AS no_ads")
        ),
    )
    profiles = municipalities.select(
        "municipality_code", "territory_name", "department_code"
    )
    for metrics in metric_tables:
        profiles = profiles.join(metrics, "municipality_code", "left")
    profiles = profiles.fillna(0, ["neighbours", "mailboxes", "no_ads"])
    profiles = materialize(profiles.selectExpr("*", "mailboxes - no_ads AS reachable"))
    return rank_by_value(profiles, ["department_code"], "reachable", "department_rank")
