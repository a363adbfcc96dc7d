"""Compare snapshots and describe what changed between them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from waymark.execution import union_all
from waymark.functions import ColumnOrName
from waymark.operators.territory.sources import (
    check_memberships,
    edition,
    get_listed_municipalities,
)

AREA_TOLERANCE_M2 = 100


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key in either snapshot, with its ``change_sign`` and its ``old`` and ``new`` row.

    The sign is ``+`` added, ``-`` removed, ``!`` changed or ``=`` unchanged. Columns common to both
    snapshots, including maps, are compared with null-safe equality. Keys must not be null.
    """

    def build_equality_sql(name: str) -> str:
        if isinstance(new.schema[name].dataType, MapType):
            return f"sort_array(map_entries(old.{name})) <=> sort_array(map_entries(new.{name}))"
        return f"old.{name} <=> new.{name}"

    compared_columns = [
        name for name in new.columns if name in old.columns and name not in keys
    ]
    is_unchanged = " AND ".join(map(build_equality_sql, compared_columns)) or "true"
    joined = old.selectExpr(*keys, "struct(*) AS old").join(
        new.selectExpr(*keys, "struct(*) AS new"), list(keys), "full"
    )
    sign = f"""CASE WHEN old IS NULL THEN '+' WHEN new IS NULL THEN '-'
                    WHEN {is_unchanged} THEN '=' ELSE '!' END"""
    return joined.selectExpr(*keys, f"{sign} AS change_sign", "old", "new")


def before_image(row: ColumnOrName) -> Column:
    """Serialize a row for the history tables as JSON with explicit nulls."""
    return F.to_json(row, {"ignoreNullFields": "false"}).alias("before_image")


def detect_source_drift(
    territory_lists: DataFrame,
    boundaries: DataFrame,
    events: DataFrame,
    old_vintage: int,
    new_vintage: int,
) -> DataFrame:
    """Compare two editions of the sources, returning one row per check (``probe``) and municipality it reports.

    ``boundaries`` must be audited, with repaired names and a ``plane_area``. Geometries are compared
    by area only. The EVENT check reports listed codes that a later event has superseded.
    """

    def run_checks(source: DataFrame, **conditions: str) -> DataFrame:
        old, new = (edition(source, vintage) for vintage in (old_vintage, new_vintage))
        checks_sql = ", ".join(
            f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        return snapshot_diff(old, new, ["municipality_code"]).selectExpr(
            f"explode(array_compact(array({checks_sql}))) AS probe",
            "municipality_code",
            "change_sign",
        )

    def has_changed(*columns: str) -> str:
        all_equal = " AND ".join(f"old.{name} <=> new.{name}" for name in columns)
        return f"change_sign = '!' AND NOT ({all_equal})"

    municipalities = get_listed_municipalities(territory_lists)
    later_events = events.filter(F.col("effective") > date(new_vintage, 1, 1))
    superseded = edition(municipalities, new_vintage).join(
        later_events, F.expr("municipality_code = code_before"), "left_semi"
    )
    boundary_attributes = boundaries.drop("outline").selectExpr(
        "*", "plane_area IS NULL AS unmeasured"
    )
    return union_all(
        [
            run_checks(
                municipalities,
                LIST=f"change_sign != '!' OR {has_changed('territory_name')}",
                PARENTS=has_changed(
                    "district_code", "canton_code", "department_code", "region_code"
                ),
            ),
            run_checks(
                check_memberships(territory_lists), GROUP=has_changed("group_code")
            ),
            run_checks(
                boundary_attributes,
                BOUNDARY=f"change_sign != '!' OR {has_changed('municipality_name')}",
                POPULATION="old.population != new.population",
                GEOMETRY=f"abs(old.plane_area - new.plane_area) > {AREA_TOLERANCE_M2}"
                f" OR {has_changed('srid', 'unmeasured')}",
            ),
            superseded.selectExpr(
                "'EVENT' AS probe", "municipality_code", "'!' AS change_sign"
            ),
        ]
    )
