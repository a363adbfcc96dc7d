"""Incrementally update a roll-up from the changed zones, without re-aggregating the rest.

The *ledger* stores each zone's last contribution to each measure, as a struct of the ``value`` and the
zone's ``codes`` at every level. A changed entry propagates up the hierarchy as two signed deltas: a
retraction of the old value under its old codes, and an addition of the new value under its new codes.
Each measure has its own entry, so a measure omitted from one update can catch up in a later one.
"""

from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize_counted, union_all
from waymark.operators.territory.rollup import TERRITORY_KEYS, explode_levels

ZONE_COLUMN = "za"


class Aggregate(StrEnum):
    """Aggregate functions for combining a measure's per-zone values. All ignore nulls."""

    SUM = "sum"
    MAX = "max"
    MIN = "min"


Measures = Mapping[str, Aggregate]


def build_ledger(
    zones: DataFrame, levels: Sequence[str], measures: Measures
) -> DataFrame:
    """Build ledger entries from each zone's level codes and measure values."""
    codes_sql = f"array({', '.join(levels).lower()}) AS codes"
    return zones.selectExpr(
        ZONE_COLUMN,
        *(f"struct({name} AS value, {codes_sql}) AS {name}" for name in measures),
    )


def find_changed_entries(
    ledger: DataFrame, incoming: DataFrame, measures: Measures
) -> DataFrame:
    """Return the full ledger row of each new or changed zone, with its previous entries in ``old``."""
    previous = ledger.select(
        ZONE_COLUMN, F.struct(*ledger.drop(ZONE_COLUMN).columns).alias("old")
    )
    has_changed = " OR ".join(f"NOT old.{name} <=> {name}" for name in measures)
    entry_columns = (
        name if name in measures else f"old.{name}"
        for name in ledger.drop(ZONE_COLUMN).columns
    )
    return (
        incoming.join(previous, ZONE_COLUMN, "left")
        .filter(has_changed)
        .select(ZONE_COLUMN, *entry_columns, "old")
    )


def compute_updated_rows(
    stored: DataFrame,
    ledger: DataFrame,
    changes: DataFrame,
    levels: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Apply ``changes`` to the ``stored`` roll-up and return only the rows whose measures changed.

    Most territories are updated from signed deltas. A territory is recomputed from its zones' entries
    only if it may have lost its last value, has lost its minimum or maximum, or may have a stale stored
    value. Territories left without zones keep their values, and no new territories are inserted.
    """
    signed_entries = union_all(
        _explode_by_territory(changes, levels, name, entry_column).withColumn(
            "sign", F.lit(sign)
        )
        for name in measures
        for entry_column, sign in ((f"old.{name}", -1), (name, 1))
    )
    deltas = signed_entries.groupBy(TERRITORY_KEYS).agg(
        *(F.expr(_delta(*measure)) for measure in measures.items())
    )
    recompute_flags = [
        f"{_needs_recompute(*measure)} AS {measure[0]}_doubt"
        for measure in measures.items()
    ]
    affected = stored.join(deltas, TERRITORY_KEYS).selectExpr("*", *recompute_flags)
    recompute_condition = " OR ".join(f"{name}_doubt" for name in measures)
    affected, recompute_count = materialize_counted(affected, recompute_condition)

    values = {
        name: _apply_delta(name, aggregate) for name, aggregate in measures.items()
    }
    if recompute_count:
        entries = ledger.join(changes, ZONE_COLUMN, "left_anti").unionByName(
            changes.drop("old")
        )
        contributions = union_all(
            _explode_by_territory(entries, levels, name, name) for name in measures
        )
        contributions = contributions.join(
            affected.filter(recompute_condition), TERRITORY_KEYS, "left_semi"
        )
        aggregates_sql = ", ".join(
            f"{aggregate}({name}.value) AS {name}"
            for name, aggregate in measures.items()
        )
        recomputed = contributions.groupBy(TERRITORY_KEYS).agg(
            F.expr(f"struct({aggregates_sql}) AS recount")
        )
        affected = affected.join(recomputed, TERRITORY_KEYS, "left")
        values = {
            name: f"if({name}_doubt, if(recount IS NULL, {name}, recount.{name}), {value})"
            for name, value in values.items()
        }
    changed_rows = affected.filter(
        " OR ".join(f"NOT {name} <=> {value}" for name, value in values.items())
    )
    return changed_rows.withColumns(
        {name: F.expr(value) for name, value in values.items()}
    ).select(stored.columns)


def _explode_by_territory(
    entries: DataFrame, levels: Sequence[str], name: str, entry_column: str
) -> DataFrame:
    level_codes = {
        level: f"{entry_column}.codes[{index}]" for index, level in enumerate(levels)
    }
    return explode_levels(entries, level_codes).selectExpr(
        *TERRITORY_KEYS, f"struct({entry_column}.value) AS {name}"
    )


def _delta(name: str, aggregate: Aggregate) -> str:
    """Return SQL that aggregates the removed (``left``) and added (``came``) values and counts their zones."""
    conditions = {"left": "sign < 0", "came": "sign > 0"}
    fields = (
        f"""{aggregate}({name}.value) FILTER (WHERE {condition}) AS {change_type},
            count({name}) FILTER (WHERE {condition}) AS zones_{change_type}"""
        for change_type, condition in conditions.items()
    )
    return f"struct({', '.join(fields)}) AS {name}_delta"


def _apply_delta(name: str, aggregate: Aggregate) -> str:
    removed = f"{name}_delta.left"
    added = f"{name}_delta.came"
    if aggregate == Aggregate.SUM:
        return (
            f"coalesce({name} - coalesce({removed}, 0) + coalesce({added}, 0), {added})"
        )
    return f"{'greatest' if aggregate == Aggregate.MAX else 'least'}({name}, {added})"


def _needs_recompute(name: str, aggregate: Aggregate) -> str:
    removed = f"{name}_delta.left"
    added = f"{name}_delta.came"
    replacement_check = {
        Aggregate.SUM: "IS NOT NULL",
        Aggregate.MAX: f">= {name}",
        Aggregate.MIN: f"<= {name}",
    }[aggregate]
    # A territory that only gains zones may have been empty, in which case its stored values are stale.
    has_only_additions = f"{name}_delta.zones_came > 0 AND {name}_delta.zones_left = 0"
    return f"(({removed} = {name}) IS TRUE AND ({added} {replacement_check}) IS NOT TRUE OR {has_only_additions})"
