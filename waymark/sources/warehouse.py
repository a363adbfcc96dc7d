"""Versioned Parquet tables with atomic overwrite, append and upsert.

Each write goes to a new subfolder and is committed by creating a small manifest that lists the
table's subfolders. A job can therefore read the table it is overwriting, and an interrupted job
leaves the previous version intact. Files are never deleted. Assumes one writer per table at a time.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.execution import run_concurrently, union_all
from waymark.scratch import allocate_scratch_path
from waymark.sources.filesystem import FileSystem
from waymark.sources.run_log import RunLog

DELETED = "_deleted"

# Change sets are merged on read. Once a table has this many, the next merge compacts it.
MAX_CHANGE_SETS = 6


class LoadMode(StrEnum):
    """How a load handles an existing table."""

    REPLACE_ROWS = "replace_rows"
    REPLACE_TABLE = "replace_table"
    APPEND = "append"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict = field(default_factory=dict)
    folders: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    change_sets: Sequence[str] = ()
    keys: Sequence[str] = ()
    batch: str | None = None
    rows_written: int = 0


class Warehouse:
    """Manages the tables and the run log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.files = FileSystem(spark)
        self.log = RunLog(spark, f"{root}/run_log")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, application-scoped warehouse in the shared checkpoint directory."""
        return cls(spark, allocate_scratch_path(spark, "warehouse"))

    def version(self, table: str) -> int:
        """Return the table's version, which is its number of committed writes."""
        return self._manifest(table).version

    def exists(self, table: str) -> bool:
        """Return whether the table has at least one committed write."""
        return self.version(table) > 0

    def last_batch(self, table: str) -> str | None:
        """Return the ``batch`` ID of the latest write, used to detect replayed batches."""
        return self._manifest(table).batch

    def rows_written(self, table: str) -> int:
        """Return the row count of the latest write."""
        return self._manifest(table).rows_written

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        return self._frame(table, self._manifest(table))

    def read_or_empty(self, table: str, template_df: DataFrame) -> DataFrame:
        """Read the table. If it is missing, return an empty DataFrame with the template's schema."""
        manifest = self._manifest(table)
        return (
            self._frame(table, manifest) if manifest.version else template_df.limit(0)
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        batch: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored table."""
        empty_manifest = _Manifest(
            self.version(table), rows.schema.jsonValue(), partition_by=partition_by
        )
        return self._write(table, empty_manifest, "folders", rows, batch)

    def replace_all(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Overwrite independent tables concurrently and return them in input order."""
        return run_concurrently(
            self.spark, *(partial(self.replace, *item) for item in tables.items())
        )

    def replace_edition(self, table: str, vintage: int, rows: DataFrame) -> DataFrame:
        """Overwrite one yearly vintage of a table, leaving the other vintages unchanged."""
        manifest = self._manifest(table)
        retained_folders = [
            folder
            for folder in manifest.folders
            if not folder.startswith(f"{vintage}-")
        ]
        manifest = replace(
            manifest, schema=rows.schema.jsonValue(), folders=retained_folders
        )
        return self._write(table, manifest, "folders", rows, prefix=str(vintage))

    def append(
        self, table: str, rows: DataFrame, batch: str | None = None
    ) -> DataFrame:
        """Append rows and return the table. Replaying the latest ``batch`` overwrites that batch."""
        manifest = self._manifest(table)
        if not manifest.version:
            return self.replace(table, rows, batch=batch)
        if manifest.change_sets:
            self.replace(table, self._frame(table, manifest), manifest.partition_by)
            manifest = self._manifest(table)
        if batch is not None and batch == manifest.batch:
            manifest = replace(manifest, folders=manifest.folders[:-1])
        rows = _conform_to_schema(rows, StructType.fromJson(manifest.schema))
        return self._write(table, manifest, "folders", rows, batch)

    def merge(
        self,
        table: str,
        changes_df: DataFrame,
        keys: Sequence[str],
        batch: str | None = None,
    ) -> DataFrame:
        """Upsert ``changes_df`` on the non-null merge ``keys`` and return the table.

        Rows whose optional ``_deleted`` column is true are tombstones that delete their key. Only
        the changes are written, unless compaction is due. Replaying the latest ``batch`` is a no-op.
        """
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        manifest = self._manifest(table)
        if not manifest.version:
            return self.replace(table, _drop_deleted_rows(changes_df), batch=batch)
        if batch is not None and batch == manifest.batch:
            return self._frame(table, manifest)
        changes_df = _conform_to_schema(changes_df, _change_schema(manifest))
        keys_changed = manifest.change_sets and list(manifest.keys) != list(keys)
        if keys_changed or len(manifest.change_sets) >= MAX_CHANGE_SETS:
            merged_df = _apply_changes(self._frame(table, manifest), changes_df, keys)
            return self.replace(table, merged_df, manifest.partition_by, batch)
        return self._write(
            table, replace(manifest, keys=keys), "change_sets", changes_df, batch
        )

    def load(
        self, table: str, rows: DataFrame, mode: LoadMode, batch: str | None = None
    ) -> DataFrame:
        """Write rows in the given mode. Only ``REPLACE_TABLE`` may change the stored schema."""
        if mode == LoadMode.APPEND:
            return self.append(table, rows, batch)
        if mode == LoadMode.REPLACE_ROWS and self.exists(table):
            rows = _conform_to_schema(rows, self.read(table).schema)
        return self.replace(table, rows, batch=batch)

    def export_path(self, name: str) -> str:
        """Return an unused path for the next version of an exported report."""
        folder = f"{self.root}/exports/{name}"
        return f"{folder}/{len(self.files.names(folder)) + 1:06d}"

    def _manifest(self, table: str) -> _Manifest:
        folder = f"{self.root}/{table}/manifests"
        file_names = self.files.names(folder)
        return (
            _Manifest(**self.files.read_json(f"{folder}/{file_names[-1]}"))
            if file_names
            else _Manifest()
        )

    def _write(
        self,
        table: str,
        manifest: _Manifest,
        manifest_field: str,
        rows: DataFrame,
        batch: str | None = None,
        prefix: str = "data",
    ) -> DataFrame:
        """Write a new subfolder, then commit a manifest that lists it under ``manifest_field``."""
        folder = f"{prefix}-{uuid.uuid4().hex}"
        observation = Observation()
        writer = rows.observe(observation, F.expr("count(*) AS rows")).write
        writer.partitionBy(*manifest.partition_by).parquet(
            f"{self.root}/{table}/{folder}"
        )
        manifest = replace(
            manifest,
            version=manifest.version + 1,
            batch=batch,
            rows_written=observation.get["rows"],
            **{manifest_field: [*getattr(manifest, manifest_field), folder]},
        )
        file_name = f"{manifest.version:09d}.json"
        self.files.create_json(
            f"{self.root}/{table}/manifests", file_name, asdict(manifest)
        )
        return self._frame(table, manifest)

    def _frame(self, table: str, manifest: _Manifest) -> DataFrame:
        if not manifest.version:
            raise FileNotFoundError(f"no table {table} in {self.root}")
        schema = StructType.fromJson(manifest.schema)
        paths = [f"{self.root}/{table}/{folder}" for folder in manifest.folders]
        if manifest.partition_by:
            folder_dfs = (
                self.spark.read.schema(schema).parquet(path) for path in paths
            )
            df = union_all(folder_dfs).select(*schema.names)
        else:
            df = self.spark.read.schema(schema).parquet(*paths)
        for folder in manifest.change_sets:
            reader = self.spark.read.schema(_change_schema(manifest))
            df = _apply_changes(
                df, reader.parquet(f"{self.root}/{table}/{folder}"), manifest.keys
            )
        return df


def _change_schema(manifest: _Manifest) -> StructType:
    return StructType.fromJson(manifest.schema).add(DELETED, "boolean").toNullable()


def _drop_deleted_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)


def _apply_changes(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    unchanged_df = df.join(changes_df.select(*keys), list(keys), "left_anti").select(
        *df.columns
    )
    return unchanged_df.unionByName(_drop_deleted_rows(changes_df))


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast rows to a stored schema. Fill missing columns with null and raise on unknown ones."""
    unknown_columns = set(rows.columns) - set(schema.names)
    if unknown_columns:
        raise ValueError(f"the stored table has no column {sorted(unknown_columns)}")
    quoted_names = {name: f"`{name}`" for name in rows.columns}
    cast_columns = (
        F.expr(quoted_names.get(f.name, "NULL")).cast(f.dataType)
        for f in schema.toNullable()
    )
    return rows.select(*cast_columns).toDF(*schema.names)
