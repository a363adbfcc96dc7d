"""Build a coverage from imprecisely digitized outlines by snapping nearby vertices together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize
from waymark.operators.graph import connected_components
from waymark.operators.spatial.edges import (
    OUTLINE_KEYS,
    clean_outlines,
    collect_outlines,
    explode_edges,
)
from waymark.operators.spatial.joins import join_near

SNAP_DISTANCE_M = 1.0


def snap_borders(outlines: DataFrame, distance: float = SNAP_DISTANCE_M) -> DataFrame:
    """Compute the vertex moves that make nearby borders of cleaned outlines coincide.

    Vertices of different municipalities within ``distance`` are linked. Each connected component
    snaps to its vertex with the smallest municipality code, x and y.
    """
    vertices = outlines.selectExpr(
        *OUTLINE_KEYS, "inline(flatten(flatten(outline)))"
    ).distinct()
    vertices = materialize(
        vertices.selectExpr("*", "concat_ws(' ', srid, x, y) AS node")
    )
    positions = vertices.groupBy("srid", "x", "y", "node").agg(
        F.expr("if(count(*) = 1, max(municipality_code), NULL) AS sole_owner")
    )
    links = join_near(positions, positions, ["srid"], distance, crowded=True).filter(
        "a.node < b.node AND (a.sole_owner = b.sole_owner) IS NOT TRUE"
    )
    clustered = vertices.join(
        connected_components(links.select("a.node", "b.node")), "node"
    )
    target = F.expr("min(struct(municipality_code, x, y)) AS target")
    return (
        clustered.join(clustered.groupBy("component").agg(target), "component")
        .filter("x != target.x OR y != target.y")
        .selectExpr(
            "municipality_code",
            "x",
            "y",
            "target.x AS new_x",
            "target.y AS new_y",
            "target.municipality_code AS target_code",
            "hypot(target.x - x, target.y - y) AS moved_m",
        )
    )


def move_vertices(outlines: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply the vertex ``moves`` from ``snap_borders`` to the outlines."""
    vertices = explode_edges(outlines, OUTLINE_KEYS).withColumnsRenamed(
        {"x1": "x", "y1": "y"}
    )
    snapped = vertices.join(moves, ["municipality_code", "x", "y"], "left")
    snapped = snapped.withColumns(
        {axis: F.coalesce(f"new_{axis}", axis) for axis in "xy"}
    )
    return clean_outlines(collect_outlines(snapped, OUTLINE_KEYS))
