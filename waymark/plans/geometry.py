"""Build the outlines, areas and neighbours of all territories."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import run_concurrently, materialize, materialize_all, union_all
from waymark.functions.arrays import array_sum
from waymark.functions.outlines import ellipsoid_area, ring_length, world_outline
from waymark.functions.projection import LOCAL_SRIDS
from waymark.operators.addresses import usable_points
from waymark.operators.spatial import coverage, noding
from waymark.operators.spatial.auditing import audit_outlines
from waymark.operators.spatial.dissolving import assemble_outlines
from waymark.operators.spatial.edges import OUTLINE_KEYS, clean_outlines
from waymark.operators.spatial.fragments import assign_pieces, merge_pieces
from waymark.operators.spatial.gaps import fill_gaps, find_gaps
from waymark.operators.spatial.simplifying import simplify_coverage
from waymark.operators.spatial.snapping import move_vertices, snap_borders
from waymark.operators.spatial.topology import borders, build_topology
from waymark.operators.spatial.zoning import build_zone_outlines
from waymark.operators.territory.levels import FRANCE
from waymark.operators.territory.rollup import TERRITORY_KEYS, explode_levels, roll_up
from waymark.operators.territory.sources import edition, repair_boundary_attributes
from waymark.plans.steps import Steps
from waymark.plans.territories import derive_base_table
from waymark.sources.tables import Tables
from waymark.sources.warehouse import Warehouse

_IS_VALID_OUTLINE = "outline_status = 'OK'"
_ZONE_OWNERS = ["municipality_code", "area_code"]
_LEVEL_COLUMNS = {level: level.lower() for level in FRANCE.levels}


def load_municipality_outlines(tables: Tables, vintage: int) -> DataFrame:
    """Load one edition's boundaries that have an outline, with cleaned geometry and repaired attributes."""
    return clean_outlines(
        repair_boundary_attributes(edition(tables.boundaries, vintage))
    )


def load_zoning_points(tables: Tables, inherit: Sequence[str] = ()) -> DataFrame:
    """Load the delivery points usable for building zones, with the address columns listed in ``inherit``."""
    return usable_points(
        tables.delivery_points, tables.addresses, tables.areas, inherit
    )


def build_geometry(
    steps: Steps,
    tables: Tables,
    absorb_fragments: bool = False,
    snap: bool = False,
    to_edges: bool = False,
) -> DataFrame:
    """Build zone outlines, fill small gaps, simplify, and dissolve to higher levels, persisting each stage.

    ``zone_outlines`` are exact and in local coordinates. The returned ``territory_outlines`` are
    simplified and in degrees, for every level from the zones up. They and ``territory_neighbours`` derive
    from one stored topology, ``zone_arcs``. With ``absorb_fragments``, a zone's small detached fragments merge
    into the surrounding zone. With ``snap`` or ``to_edges``, the edition is preprocessed by ``snap_edition``.
    """
    spark = steps.store.spark
    vintage = steps.edition.year
    municipality_outlines = load_municipality_outlines(tables, vintage)
    if snap or to_edges:
        municipality_outlines = snap_edition(steps, tables, to_edges).filter(
            _IS_VALID_OUTLINE
        )
    input_versions = tables.versions(
        "areas", "addresses", "boundaries", "delivery_points"
    )
    base, zones = run_concurrently(
        spark,
        lambda: steps.table(
            "geometry_base",
            lambda: derive_base_table(tables, vintage),
            notes=input_versions | tables.versions("territory_lists"),
        ),
        lambda: steps.table(
            "zone_outlines",
            lambda: _measure_zones(tables, municipality_outlines, absorb_fragments),
            notes=input_versions
            | {
                "absorb_fragments": absorb_fragments,
                "snap": snap,
                "to_edges": to_edges,
            },
        ),
    )
    zone_outlines = zones.filter("outline IS NOT NULL").select(
        *_ZONE_OWNERS, "srid", "outline"
    )
    filled = steps.table(
        "filled_zone_outlines",
        lambda: fill_gaps(
            zone_outlines, find_gaps(zone_outlines, _ZONE_OWNERS), _ZONE_OWNERS
        ),
        ["zone_outlines"],
    )
    simplified = steps.table(
        "simplified_zone_outlines",
        lambda: simplify_coverage(filled, ["area_code"]),
        ["filled_zone_outlines"],
    )

    base = base.withColumn("area_code", F.col("za"))
    exact_zones = zones.join(base, "area_code")
    simplified_zones = simplified.join(base, "area_code")
    arcs = steps.table(
        "zone_arcs",
        lambda: build_topology(simplified_zones, list(_LEVEL_COLUMNS.values())),
        ["simplified_zone_outlines", "geometry_base"],
    )
    outlines, _ = run_concurrently(
        spark,
        lambda: steps.table(
            "territory_outlines",
            lambda: _roll_up_geometry(exact_zones, simplified_zones, arcs),
            ["zone_arcs"],
        ),
        lambda: steps.table(
            "territory_neighbours",
            lambda: _find_all_neighbours(simplified_zones, arcs),
            ["zone_arcs"],
        ),
    )
    return outlines


def snap_edition(steps: Steps, tables: Tables, to_edges: bool = False) -> DataFrame:
    """Write ``snapped_boundaries``: every row of the edition with its ``moved_vertices`` count.

    Outlines that are empty or self-intersecting, before or after snapping, are quarantined: the row gets
    that ``outline_status`` and a null outline, and the source goes to ``broken_outlines``. With ``to_edges``,
    nearby vertices of neighbouring outlines are also inserted into edges.
    """

    def build_snapped_tables() -> dict[str, DataFrame]:
        source_outlines = edition(tables.boundaries, steps.edition.year).select(
            *OUTLINE_KEYS, "outline"
        )
        source_outlines = materialize(audit_outlines(source_outlines, OUTLINE_KEYS))
        vertex_moves = materialize(snap_borders(source_outlines))
        snapped = move_vertices(source_outlines, vertex_moves)
        if to_edges:
            snapped = materialize(snapped)
            snapped = noding.insert_vertices(
                snapped, materialize(noding.find_insertions(snapped))
            )
        audited = audit_outlines(snapped, OUTLINE_KEYS)
        audited = audited.selectExpr(
            *OUTLINE_KEYS, "outline AS snapped", "outline_status AS after"
        )
        status_expr = (
            f"if({_IS_VALID_OUTLINE}, coalesce(after, 'EMPTY'), outline_status)"
        )
        joined = materialize(
            source_outlines.join(audited, OUTLINE_KEYS, "left")
            .join(
                vertex_moves.groupBy("municipality_code").count(),
                "municipality_code",
                "left",
            )
            .withColumn("outline_status", F.expr(status_expr))
        )
        return {
            "snapped_boundaries": joined.selectExpr(
                *OUTLINE_KEYS,
                "int(coalesce(count, 0)) AS moved_vertices",
                "outline_status",
                f"if({_IS_VALID_OUTLINE}, snapped, NULL) AS outline",
            ),
            "broken_outlines": joined.filter(f"NOT {_IS_VALID_OUTLINE}").select(
                source_outlines.columns
            ),
        }

    steps.tables(
        "snapped_boundaries",
        build_snapped_tables,
        notes=tables.versions("boundaries") | {"to_edges": to_edges},
    )
    return steps.store.read("snapped_boundaries")


def repair_coverage(steps: Steps, tables: Tables) -> DataFrame:
    """Turn an edition's misaligned boundaries into an edge-matched coverage, persisting each stage.

    Returns ``snapped_boundaries`` with the ``simplified`` outlines from ``simplified_boundaries`` and
    the neighbour lists ``before`` and ``after`` snapping from ``municipality_neighbours``.
    """
    snapped = snap_edition(steps, tables)
    code_col = "municipality_code"
    inputs = ["snapped_boundaries"]
    valid_outlines = snapped.filter(_IS_VALID_OUTLINE)

    def list_neighbours(outlines: DataFrame, output_col: str) -> DataFrame:
        pairs = coverage.find_neighbours(outlines, {"COM": code_col})
        neighbour_lists = coverage.collect_neighbour_lists(
            explode_levels(valid_outlines, {"COM": code_col}), pairs
        )
        return neighbour_lists.selectExpr(
            f"territory_code AS {code_col}", f"neighbours AS {output_col}"
        )

    unsnapped = load_municipality_outlines(tables, steps.edition.year).join(
        valid_outlines, code_col, "left_semi"
    )
    neighbour_lists = list_neighbours(unsnapped, "before").join(
        list_neighbours(valid_outlines, "after"), code_col
    )
    neighbour_lists, simplified = run_concurrently(
        steps.store.spark,
        lambda: steps.table("municipality_neighbours", lambda: neighbour_lists, inputs),
        lambda: steps.table(
            "simplified_boundaries",
            lambda: simplify_coverage(valid_outlines, [code_col]),
            inputs,
        ),
    )
    simplified = simplified.selectExpr(code_col, "outline AS simplified")
    return snapped.join(neighbour_lists, code_col, "left").join(
        simplified, code_col, "left"
    )


def update_neighbours(
    store: Warehouse,
    outlines: DataFrame,
    levels: Mapping[str, str],
    missing_only: bool = False,
) -> DataFrame:
    """Write each territory's neighbour list to ``territory_neighbours``, and return the neighbour pairs.

    With ``missing_only``, only the territories without a list, and their neighbours, are upserted.
    """
    pairs, territories = materialize_all(
        coverage.find_neighbours(outlines, levels),
        explode_levels(outlines, levels).select(TERRITORY_KEYS).distinct(),
    )
    if missing_only and store.exists("territory_neighbours"):
        existing = store.read("territory_neighbours").filter("neighbours IS NOT NULL")
        missing = territories.join(existing, TERRITORY_KEYS, "left_anti")
        adjacent = pairs.join(missing, TERRITORY_KEYS).select(
            "territory_level", "neighbour_code"
        )
        neighbour_lists = coverage.collect_neighbour_lists(
            missing.union(adjacent).distinct(), pairs
        )
        store.merge("territory_neighbours", neighbour_lists, TERRITORY_KEYS)
    else:
        store.replace(
            "territory_neighbours", coverage.collect_neighbour_lists(territories, pairs)
        )
    return pairs


def snap_outlines(store: Warehouse, outlines: DataFrame) -> DataFrame:
    """Snap nearby borders together, write ``snapped_outlines``, and return the moved vertices."""
    outlines = materialize(outlines.select(*OUTLINE_KEYS, "outline"))
    vertex_moves = materialize(snap_borders(outlines))
    store.replace("snapped_outlines", move_vertices(outlines, vertex_moves))
    return vertex_moves


def snap_to_edges(store: Warehouse, outlines: DataFrame) -> DataFrame:
    """Merge nearby vertices, insert the others into nearby edges, and write ``snapped_outlines``.

    Returns every outline with its ``inserted`` vertex count, its perimeter, and its shared border
    length just before and after insertion. Collapsed outlines have a null ``outline``.
    """
    outlines = materialize(outlines.select(*OUTLINE_KEYS, "outline"))
    snapped = materialize(move_vertices(outlines, snap_borders(outlines)))
    insertions = materialize(noding.find_insertions(snapped))
    noded = store.replace(
        "snapped_outlines", noding.insert_vertices(snapped, insertions)
    )
    metric_dfs = (
        insertions.groupBy(OUTLINE_KEYS).agg(F.expr("int(count(*)) AS inserted")),
        noding.compute_shared_lengths(snapped, "shared_before_m"),
        noding.compute_shared_lengths(noded, "shared_after_m"),
        noded.withColumn(
            "perimeter_m", array_sum(F.transform(F.flatten("outline"), ring_length))
        ),
    )
    report = outlines.select(OUTLINE_KEYS)
    for metric_df in metric_dfs:
        report = report.join(metric_df, OUTLINE_KEYS, "left")
    return report.fillna(0)


def fill_outlines(store: Warehouse, outlines: DataFrame) -> DataFrame:
    """Fill small gaps, write ``filled_outlines``, and return a summary of all gaps."""
    outlines = outlines.select(*OUTLINE_KEYS, "outline")
    gaps = find_gaps(outlines, ["municipality_code"])
    store.replace("filled_outlines", fill_gaps(outlines, gaps, ["municipality_code"]))
    return gaps.summary.drop("gap")


def _measure_zones(
    tables: Tables, municipality_outlines: DataFrame, absorb_fragments: bool
) -> DataFrame:
    areas = tables.areas.filter("active").select(
        "area_code", "municipality_code", "active"
    )
    # Add a placeholder zone for each municipality without zones, so it is not mistaken for a gap.
    unzoned = municipality_outlines.join(areas, "municipality_code", "left_anti")
    areas = areas.union(
        unzoned.selectExpr("'-' || municipality_code", "municipality_code", "true")
    )
    zones = build_zone_outlines(
        load_zoning_points(tables), areas, municipality_outlines
    )
    if absorb_fragments:
        zones = materialize(zones)
        pieces = assign_pieces(zones, "area_code", OUTLINE_KEYS)
        merged = merge_pieces(pieces, "area_code", OUTLINE_KEYS)
        zones = zones.drop("outline").join(merged, ["area_code", *OUTLINE_KEYS], "left")
    area_km2 = ellipsoid_area("outline", "srid") / 1e6
    return zones.withColumn("area_km2", area_km2.cast("decimal(14, 2)"))


def _roll_up_geometry(
    exact_zones: DataFrame, simplified_zones: DataFrame, arcs: DataFrame
) -> DataFrame:
    """Compute each territory's area and its outline in degrees, from zones joined to their level codes."""
    keys = [*TERRITORY_KEYS, "srid"]
    higher_levels = {level: _LEVEL_COLUMNS[level] for level in FRANCE.levels[1:]}
    outline_dfs = explode_levels(simplified_zones, ["ZA"]), assemble_outlines(
        borders(arcs, higher_levels), keys
    )
    world_outlines = (
        union_all(df.select(*keys, "outline") for df in outline_dfs)
        .filter(F.col("srid").isin(*LOCAL_SRIDS))
        .withColumn("outline", world_outline("outline", "srid"))
        .groupBy(TERRITORY_KEYS)
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(srid, outline))).outline) AS outline"
            )
        )
    )
    aggregates = {
        "municipalities": F.count_distinct("com"),
        "area_km2": F.expr("double(sum(area_km2))"),
    }
    return roll_up(exact_zones, FRANCE.levels, aggregates).join(
        world_outlines, TERRITORY_KEYS, "left"
    )


def _find_all_neighbours(zones: DataFrame, arcs: DataFrame) -> DataFrame:
    territories = (
        explode_levels(zones, _LEVEL_COLUMNS).select(TERRITORY_KEYS).distinct()
    )
    return coverage.collect_neighbour_lists(
        territories, coverage.find_neighbours_from_topology(arcs, _LEVEL_COLUMNS)
    )
