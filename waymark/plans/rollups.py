"""Materialized roll-ups with incremental, per-column updates from changed zones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize, materialize_counted
from waymark.operators.territory.levels import FRANCE
from waymark.operators.territory.maintenance import (
    ZONE_COLUMN,
    Measures,
    find_changed_entries,
    build_ledger,
    compute_updated_rows,
)
from waymark.operators.territory.rollup import TERRITORY_KEYS, roll_up
from waymark.scratch import scratch_scope
from waymark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StoredRollup:
    """A ``table`` of ``measures`` aggregated at every level, plus a ledger table of per-zone values."""

    store: Warehouse
    table: str
    measures: Measures
    levels: Sequence[str] = tuple(FRANCE.levels)

    @property
    def ledger(self) -> str:
        """The name of the ledger table."""
        return f"{self.table}_ledger"

    def build(self, zones: DataFrame) -> DataFrame:
        """Rebuild the roll-up from ``zones``, which has one row per zone with its level codes and measures."""
        aggregations = {
            name: F.expr(f"{aggregate}({name})")
            for name, aggregate in self.measures.items()
        }
        with scratch_scope(self.store.spark):
            zones = materialize(zones)
            ledger = build_ledger(zones, self.levels, self.measures)
            return self.store.replace_all(
                {
                    self.table: roll_up(zones, self.levels, aggregations),
                    self.ledger: ledger,
                }
            )[0]

    def update(self, zones: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Incrementally update ``columns`` from the current rows of zones that may have changed or moved.

        Pass a deleted zone with null measures and null codes above its own level. Only changed rows are
        written, so the update is idempotent. An interrupted update must be retried with the same zones
        before any other update runs. Returns the full roll-up.
        """
        if not columns or not set(columns) <= self.measures.keys():
            raise ValueError(f"choose columns among {sorted(self.measures)}")
        store = self.store
        measures = {name: self.measures[name] for name in columns}
        with scratch_scope(store.spark):
            ledger = store.read(self.ledger)
            changed, changed_count = materialize_counted(
                find_changed_entries(
                    ledger, build_ledger(zones, self.levels, measures), measures
                )
            )
            if changed_count:
                updates = compute_updated_rows(
                    store.read(self.table), ledger, changed, self.levels, measures
                )
                store.merge(
                    self.table,
                    updates,
                    TERRITORY_KEYS,
                    batch=f"after ledger {store.version(self.ledger)}",
                )
                store.merge(self.ledger, changed.drop("old"), [ZONE_COLUMN])
        return store.read(self.table)
