"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests import odd_records
from wardlens.session import build_session
from wardlens.sources.schemas import TABLES, get_schema


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session that uses a time zone with DST and spreads even small tables over multiple partitions."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the medium sample dataset."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to the largest sample dataset, which has enough rows to train models."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def make_input(spark, tmp_path_factory):
    """Factory that writes an input directory from tuple or dict rows. Unspecified tables are written empty."""

    def write_tables(**tables) -> str:
        input_dir = tmp_path_factory.mktemp("input")
        for name in TABLES:
            schema = to_arrow_schema(get_schema(name))
            rows = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in tables.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), input_dir / f"{name}.parquet"
            )
        return str(input_dir)

    return write_tables


@pytest.fixture(scope="session")
def odd_dir(make_input) -> str:
    """Path to a small edge-case dataset with nulls, ties, duplicates and boundary values."""
    return make_input(**odd_records.tables())


@pytest.fixture(scope="session")
def empty_dir(make_input) -> str:
    """Path to a dataset of empty tables."""
    return make_input()


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def side_by_side(request, spark):
    """Call ``run_case(**params)`` concurrently for each selected case of a test; small jobs mostly wait on Spark."""
    with ThreadPoolExecutor(4) as pool:

        def submit_cases(test_func, run_case) -> dict[frozenset, Future]:
            cases = [
                item.callspec.params
                for item in request.session.items
                if item.function is test_func
            ]
            return {
                frozenset(params.values()): pool.submit(run_case, **params)
                for params in cases
            }

        yield submit_cases


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
