"""Logged, restartable steps for long-running jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from waymark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Steps:
    """Runs steps for one ``edition`` of the data, skipping up-to-date steps unless ``force`` is set.

    A step reruns when one of its ``inputs`` was rerun or its ``notes`` (settings and source file
    versions) have changed. An interrupted job therefore resumes at its first incomplete step when
    restarted.
    """

    store: Warehouse
    edition: date
    force: bool = False

    @classmethod
    def of_vintage(cls, store: Warehouse, vintage: int, force: bool = False) -> "Steps":
        """Create a runner for a yearly edition, which describes the country as of 1 January."""
        return cls(store, date(vintage, 1, 1), force)

    def run(
        self,
        dataset: str,
        action: Callable[[], int | None],
        inputs: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> bool:
        """Run an action that writes its own tables and returns its row count. Return True if it ran."""
        return self.store.log.run(
            dataset, self.edition, action, inputs, notes, self.force
        )

    def tables(
        self,
        dataset: str,
        compute: Callable[[], dict[str, DataFrame]],
        inputs: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> bool:
        """Run a step that overwrites several tables, logging the first table's row count."""

        def write_tables() -> int:
            tables = compute()
            self.store.replace_all(tables)
            return self.store.rows_written(next(iter(tables)))

        return self.run(dataset, write_tables, inputs, notes)

    def table(
        self,
        table: str,
        compute: Callable[[], DataFrame],
        inputs: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Run a step named after the table it overwrites, and return the stored table."""
        self.tables(table, lambda: {table: compute()}, inputs, notes)
        return self.store.read(table)
