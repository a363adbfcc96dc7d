"""Helpers for building small tables, reading shared data sets and comparing results."""

import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymark.queries.catalogue import Query
from waymark.session import CHECKPOINT_SETTING
from waymark.sources.tables import SCHEMAS

_recorded_plans: ContextVar[list[str]] = ContextVar("plans")


class DataSet:
    """A folder of input tables, with cached Spark query and DuckDB SQL results."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self._run = cache(self._execute)
        self.sql = cache(self._sql)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{folder / name}.parquet'"
            )

    def table(self, name: str) -> list[dict]:
        """Return the rows of an input table."""
        return self.sql(f"FROM {name}")

    def result(self, query: Query) -> list[dict]:
        """Return the result rows of a query."""
        return self._run(query)[0]

    def plans(self, query: Query) -> list[str]:
        """Return the physical plans of a query, as described in ``executed_plans``."""
        return self._run(query)[1]

    def _execute(self, query: Query) -> tuple[list[dict], list[str]]:
        with _capture_plans() as plans:
            result_df = query(self.spark, str(self.folder))
        plans.append(physical_plan(result_df))
        return collect_dicts(result_df), plans

    def _sql(self, statement: str) -> list[dict]:
        cursor = self._database.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def shared_data_set(name: str) -> Path:
    """Return the path of a shared data set, or skip the test if ``TEST_DATA_DIR`` is not set."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR does not name a folder of data sets")
    return Path(folder) / name


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plans(job: Callable[..., DataFrame], *args: object) -> list[str]:
    """Run a job and return the physical plan of each write, followed by that of its result."""
    with _capture_plans() as plans:
        result_df = job(*args)
    return [*plans, physical_plan(result_df)]


def with_plan_recording(write_method: Callable) -> Callable:
    """Wrap a ``DataFrameWriter`` method to record its plan while plan capture is active."""

    def wrapper(writer: DataFrameWriter, *path: str, **options: object) -> None:
        if (plans := _recorded_plans.get(None)) is not None:
            plans.append(physical_plan(writer._df))
        write_method(writer, *path, **options)

    return wrapper


@contextmanager
def _capture_plans() -> Iterator[list[str]]:
    token = _recorded_plans.set([])
    try:
        yield _recorded_plans.get()
    finally:
        _recorded_plans.reset(token)


def scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the intermediate tables currently in the checkpoint directory."""
    return set(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("*/*"))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def make_table(
    spark: SparkSession, name: str, rows: Iterable[dict], **defaults
) -> DataFrame:
    """Build an input table from partial rows, filling missing columns with defaults or nulls."""
    schema = StructType.fromDDL(SCHEMAS[name])
    values = [
        tuple((defaults | row).get(column) for column in schema.names) for row in rows
    ]
    return spark.createDataFrame(values, schema).coalesce(2)


def write_tables(folder: Path, tables: dict[str, Iterable[dict]]) -> None:
    """Write input tables to Parquet from partial rows, filling missing columns with nulls."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet"
        )


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    """Group rows by one key or a tuple of several. Missing keys map to an empty list."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def assert_same_rows(
    actual: Sequence[dict], expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order.

    Expected rows are either full tuples or dictionaries with a subset of the columns.
    """
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        actual = [{name: row[name] for name in expected[0]} for row in actual]
        expected = [tuple(row.values()) for row in expected]
    sorted_actual = sorted((tuple(row.values()) for row in actual), key=_sort_key)
    for actual_row, expected_row in zip(sorted_actual, sorted(expected, key=_sort_key)):
        matches = (
            _is_same(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(sorted_actual) == len(
        expected
    ), f"got {len(sorted_actual)} rows, expected {len(expected)}"


def _is_same(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so rounding errors cannot reorder rows."""
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    null_flags = [value is None for value in row]
    return (
        null_flags,
        exact_values,
        [round(value, 3) for value in row if isinstance(value, float)],
    )
