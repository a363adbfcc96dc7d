"""Update client codes, zones and measures to the geography in effect on a later date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import postal_form
from waymark.operators.lineage.events import drop_noop_changes
from waymark.operators.lineage.paths import trace_codes
from waymark.operators.updates import update_where

MONTHS_TO_RETRY = 12


def resolve_codes(
    requests: DataFrame, events: DataFrame, current_codes: DataFrame, target: date
) -> DataFrame:
    """Resolve each distinct ``municipality_code``, as of its ``from_date``, to its codes at ``target``.

    ``resolution`` is FOLLOWED if an event applies, or CURRENT if the code is in ``current_codes``.
    Senders keep using retired codes, so any other code is RETRIED with the shortest lookback
    (``months_back``) for which an event applies. If there is none, it is UNKNOWN with weight 0.
    """
    last_events = (
        drop_noop_changes(events)
        .filter(F.col("effective") <= target)
        .groupBy(F.expr("code_before AS municipality_code"))
        .agg(F.expr("max(effective) AS last_event"))
    )
    current_flags = current_codes.selectExpr("municipality_code", "true AS is_current")
    precedes_last_event = "n -> add_months(from_date, -n) < last_event"
    lookback_sql = (
        f"get(filter(sequence(0, {MONTHS_TO_RETRY}), {precedes_last_event}), 0)"
    )
    start_codes = (
        requests.join(last_events, "municipality_code", "left")
        .join(current_flags, "municipality_code", "left")
        .selectExpr("*", f"{lookback_sql} AS months")
        .selectExpr(
            "municipality_code AS start_code",
            "from_date",
            "add_months(from_date, -if(is_current, 0, coalesce(months, 0))) AS start_date",
            """CASE WHEN months = 0 THEN 'FOLLOWED' WHEN is_current THEN 'CURRENT'
                    WHEN months > 0 THEN 'RETRIED' ELSE 'UNKNOWN' END AS resolution""",
            "if(is_current, 0, months) AS months_back",
        )
    )
    return trace_codes(start_codes, events, target).selectExpr(
        "start_code AS municipality_code",
        "from_date",
        "end_code",
        "if(resolution = 'UNKNOWN', 0D, weight) AS weight",
        "resolution",
        "months_back",
    )


def update_zones(areas: DataFrame, events: DataFrame, target: date) -> DataFrame:
    """Apply events up to ``target`` to each zone, adding ``outcome`` and the original row as ``before``.

    A zone is UPDATED only if it has a single, non-deleted path. SPLIT and DELETED zones need manual
    review and are left unchanged, as are INACTIVE and SAME zones.
    """
    join_keys = ["start_code", "start_date", "start_memory"]
    zones = areas.selectExpr(
        "*",
        "struct(*) AS before",
        "municipality_code AS start_code",
        "municipality_date AS start_date",
        "coalesce(former_code, municipality_code) AS start_memory",
    )
    outcome_sql = """CASE WHEN max(steps) = 0 THEN 'SAME' WHEN bool_or(deleted) THEN 'DELETED'
                      WHEN sum(paths) > 1 THEN 'SPLIT' ELSE 'UPDATED' END"""
    outcomes = (
        trace_codes(zones.filter("active").select(join_keys).distinct(), events, target)
        .withColumn("name", postal_form("name"))
        .groupBy(join_keys)
        .agg(
            F.expr(f"{outcome_sql} AS verdict"),
            F.expr(
                "min(struct(end_code, name, remembered != end_code AS absorbed)) AS path"
            ),
        )
    )
    updates = {
        "municipality_code": "path.end_code",
        "municipality_date": f"DATE '{target}'",
        "town_name": "coalesce(path.name, town_name)",
        "former_name": "if(path.absorbed, town_name, former_name)",
        "former_code": "if(path.absorbed, coalesce(former_code, municipality_code), former_code)",
    }
    return (
        zones.join(outcomes, join_keys, "left")
        .withColumn("outcome", F.expr("if(active, verdict, 'INACTIVE')"))
        .transform(update_where, "outcome = 'UPDATED'", updates)
        .select(*areas.columns, "outcome", "before")
    )


def restate(
    measures: DataFrame, measure_columns: Sequence[str], events: DataFrame, target: date
) -> DataFrame:
    """Allocate measures keyed by ``municipality_code`` and ``geography_date`` to successor codes.

    ``measure_columns`` are multiplied by each successor's weight. The code and date are updated to
    ``target``, and the original code is kept as ``source_code``. Measures of deleted municipalities
    are dropped.
    """
    renames = {"municipality_code": "start_code", "geography_date": "start_date"}
    join_keys = list(renames.values())
    measures = measures.withColumnsRenamed(renames)
    crosswalk = trace_codes(
        measures.select(join_keys).distinct(), events, target
    ).filter("weight > 0")
    return (
        measures.join(crosswalk.select(*join_keys, "end_code", "weight"), join_keys)
        .withColumns({name: F.col(name) * F.col("weight") for name in measure_columns})
        .withColumn("geography_date", F.lit(target))
        .withColumnsRenamed(
            {"start_code": "source_code", "end_code": "municipality_code"}
        )
        .drop("start_date", "weight")
    )
