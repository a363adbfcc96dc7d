"""Altitude ranges of municipalities, from manual values and fetched pages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import percent_encode
from waymark.operators.dictionary.mining import get_lexicon_lists
from waymark.operators.ranking import top_n_per_group
from waymark.operators.territory.rollup import roll_up
from waymark.operators.territory.sources import PARENT_COLUMNS

# Altitude sources, highest priority first.
SOURCES = ("MANUAL", "ENCYCLOPEDIA", "ATLAS")


def resolve_altitude_ranges(
    municipalities: DataFrame, pages: DataFrame, members: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return each municipality's ``z_min``, ``z_max`` and ``z_source``, null if no range is valid.

    ``pages`` holds extracted altitudes; the latest valid record per code and source is used. The
    atlas predates mergers, so its range covers a municipality and the ``members`` merged into it.
    """
    latest_pages = top_n_per_group(
        pages.filter("is_valid"),
        ["municipality_code", "origin"],
        [F.desc("fetched_at"), F.desc("download_id")],
    )
    successors = members.selectExpr(
        "member_code AS municipality_code",
        "'ATLAS' AS origin",
        "municipality_code AS heir",
    )
    fetched = latest_pages.join(
        successors, ["municipality_code", "origin"], "left"
    ).selectExpr(
        "explode(array_compact(array(municipality_code, heir))) AS municipality_code",
        "origin AS z_source",
        "z_min",
        "z_max",
    )
    altitude_sql = r"try_cast(regexp_extract(replacement, r'\A-?[0-9]+\z', 0) AS int)"
    manual = get_lexicon_lists(lexicon, "ALTITUDE_MIN", "ALTITUDE_MAX").selectExpr(
        "term",
        "'MANUAL'",
        f"if(list_name = 'ALTITUDE_MIN', {altitude_sql}, NULL)",
        f"if(list_name = 'ALTITUDE_MAX', {altitude_sql}, NULL)",
    )
    ranges = (
        fetched.union(manual)
        .groupBy("municipality_code", "z_source")
        .agg(F.expr("min(z_min) AS z_min"), F.expr("max(z_max) AS z_max"))
        .filter("z_min <= z_max")
    )
    source_priority = F.array_position(F.lit(list(SOURCES)), F.col("z_source"))
    best_ranges = top_n_per_group(ranges, ["municipality_code"], [source_priority])
    resolved = municipalities.join(best_ranges, "municipality_code", "left")
    return resolved.select("municipality_code", "z_min", "z_max", "z_source")


def roll_up_altitudes(municipalities: DataFrame, ranges: DataFrame) -> DataFrame:
    """Roll up altitude ranges by territory; ``missing`` counts municipalities without a range."""
    parent_levels = {
        level: PARENT_COLUMNS[level] for level in ("ARR", "CV", "DEP", "REG")
    }
    return roll_up(
        municipalities.join(ranges, "municipality_code", "left"),
        {"COM": "municipality_code", **parent_levels},
        {
            "z_min": F.min("z_min"),
            "z_max": F.max("z_max"),
            "z_source": F.expr("if(territory_level = 'COM', max(z_source), NULL)"),
            "missing": F.expr("count_if(z_min IS NULL)"),
        },
    )


def build_page_keys(municipalities: DataFrame, territory_lists: DataFrame) -> DataFrame:
    """Build each municipality's lookup ``page_key``, appending the department to duplicate names."""
    departments = territory_lists.filter("territory_level = 'DEP'").selectExpr(
        "territory_code AS department_code",
        "'_(' || territory_name || ')' AS qualifier",
    )
    title = F.expr(
        "replace(territory_name || coalesce(if(count > 1, qualifier, ''), ''), ' ', '_')"
    )
    name_counts = municipalities.groupBy("territory_name").count()
    return (
        municipalities.join(name_counts, "territory_name", "left")
        .join(departments, "department_code", "left")
        .select("municipality_code", percent_encode(title).alias("page_key"))
    )


def find_municipalities_to_refresh(
    page_keys: DataFrame, ranges: DataFrame, events: DataFrame, since: date
) -> DataFrame:
    """Return municipalities with no altitude range or with a boundary change after ``since``.

    ``page_keys`` is the output of ``build_page_keys``.
    """
    is_boundary_change = "event_kind IN (20, 21) OR event_kind BETWEEN 30 AND 34"
    boundary_changes = events.filter(is_boundary_change).filter(
        F.col("effective") > since
    )
    boundary_changes = boundary_changes.selectExpr(
        "code_after AS municipality_code", "true AS reshaped"
    ).distinct()
    latest_events = events.groupBy(F.expr("code_before AS municipality_code")).agg(
        F.expr("max(struct(effective, event_kind)) AS last")
    )
    return (
        page_keys.join(ranges, "municipality_code", "left")
        .join(boundary_changes, "municipality_code", "left")
        .filter("z_min IS NULL OR reshaped")
        .join(latest_events, "municipality_code", "left")
        .selectExpr(
            "municipality_code",
            "if(z_min IS NULL, 'MISSING', 'EVENT') AS reason",
            "last.effective AS last_date",
            "last.event_kind AS last_kind",
            "page_key",
        )
    )
