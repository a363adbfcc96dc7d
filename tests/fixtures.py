"""Shared fixtures. ``TEST_DATA_DIR`` sets the data directory and ``TEST_DATA_SETS`` selects the data sets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.odd_country import write_edge_case_tables
from tests.support import DataSet, with_plan_recording, shared_data_set
from waymark.queries.catalogue import all_queries
from waymark.queries.quality_sql import PROPAGATE_LABEL_FIXES, REPAIR_LINKS
from waymark.session import CHECKPOINT_SETTING, SINGLE_MACHINE_SETTINGS, build_session
from waymark.sources.tables import SCHEMAS, Tables
from waymark.sources.warehouse import Warehouse

EDGE_CASE_DATA_SET = "odd_country"
DATA_SETS = os.environ.get("TEST_DATA_SETS", f"{EDGE_CASE_DATA_SET},sf0.01").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        **SINGLE_MACHINE_SETTINGS,
        # Fail on any join that has no equi-join key.
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.log.level": "ERROR",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "parquet", with_plan_recording(DataFrameWriter.parquet)
        )
        yield build_session("local[*]", settings)


@pytest.fixture(scope="session")
def odd_country(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Tables:
    folder = tmp_path_factory.mktemp(EDGE_CASE_DATA_SET, numbered=False)
    write_edge_case_tables(folder)
    return Tables(spark, str(folder))


@pytest.fixture(scope="session", params=DATA_SETS)
def data(request: pytest.FixtureRequest, spark: SparkSession) -> DataSet:
    if request.param == EDGE_CASE_DATA_SET:
        data_set = DataSet(
            spark, Path(request.getfixturevalue(EDGE_CASE_DATA_SET).folder)
        )
    else:
        data_set = DataSet(spark, shared_data_set(request.param))
    queries = all_queries().values()
    if len(request.session.items) > len(queries):
        # A full run needs every result, so precompute them. Failures resurface in each query's own test.
        with ThreadPoolExecutor(max_workers=6) as pool:
            pool.map(data_set.result, queries)
    return data_set


@pytest.fixture(scope="session")
def repaired(data: DataSet, tmp_path_factory: pytest.TempPathFactory) -> DataSet:
    """Return a copy of the data set with labels fixed and complements relinked using SQL."""
    labels_sql = f"({PROPAGATE_LABEL_FIXES}) fixed"
    building_sql = """[{'group_no': 1, 'kind': NULL::VARCHAR, 'kind_short': NULL::VARCHAR,
        'wording': label, 'descriptors': array_to_string([g.descriptors FOR g IN building], '')}]"""
    table_queries = {name: f"FROM {name}" for name in SCHEMAS} | {
        "streets": f"""SELECT streets.* REPLACE (label AS street_name)
            FROM streets JOIN {labels_sql} ON element = 'STREET' AND address_code = street_code""",
        "addresses": f"""SELECT a.* REPLACE (
                coalesce(new_street_code, street_code) AS street_code, {building_sql} AS building)
            FROM addresses a LEFT JOIN ({REPAIR_LINKS}) moves USING (address_code)
            LEFT JOIN {labels_sql} ON element = 'COMPLEMENT' AND fixed.address_code = a.address_code""",
    }
    folder = tmp_path_factory.mktemp("repaired")
    for name, query in table_queries.items():
        data.sql(f"COPY ({query}) TO '{folder / name}.parquet'")
    return DataSet(data.spark, folder)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stopped_at(store: Warehouse, monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that interrupts a job just before it commits a new table version."""

    @contextmanager
    def interrupt_commit(table: str) -> Iterator[None]:
        create_json = store.files.create_json

        def create_json_or_raise(folder: str, name: str, document: object) -> None:
            if folder == f"{store.root}/{table}/manifests":
                raise InterruptedError(table)
            create_json(folder, name, document)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(store.files, "create_json", create_json_or_raise)
            yield

    return interrupt_commit


@pytest.fixture
def set_option(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, str], None]:
    """Override a Spark session setting for the duration of one test."""

    def set_conf(name: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, name, spark.conf.get(name)))
        spark.conf.set(name, value)

    return set_conf
