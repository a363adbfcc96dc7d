"""Fixtures for the corpus operators."""

from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import shared_data_set


@pytest.fixture(scope="session")
def corpus_dir() -> Path:
    return shared_data_set("sf0.01")


@pytest.fixture
def documents(spark: SparkSession) -> Callable[[Iterable], DataFrame]:
    """Return a DataFrame factory that accepts (doc_id, text) pairs, or texts to be assigned ids starting at 0."""

    def create_documents(rows: Iterable) -> DataFrame:
        rows = [
            row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
        ]
        return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)

    return create_documents
