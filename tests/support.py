"""Test helpers for collecting results, comparing them with reference SQL, and simulating job failures."""

from __future__ import annotations

import inspect
import math
import re
import tracemalloc
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from wardlens.sources import files


def sql_file(job) -> Path:
    """Return the path of a job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in an input directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def query(data_dir: str, statement: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(data_dir, statement).to_pandas()


def to_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert to pandas, indexed and sorted by ``index_cols`` if given. The index must be unique."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index_cols), verify_integrity=True).sort_index()
        if index_cols
        else pdf
    )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list,
    tolerance: float = 1e-9,
):
    """Assert that rows match in any order. Also compare column names and types unless ``expected`` is a list."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    if isinstance(expected, list):
        expected_rows = sorted(expected, key=_sort_key)
    else:
        expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
        assert _column_types(actual) == _column_types(expected)
        expected_rows = rows(expected.select(actual.column_names))
    actual_rows = rows(actual)
    assert len(actual_rows) == len(expected_rows)
    for a, b in zip(actual_rows, expected_rows):
        assert _is_close(a, b, tolerance), f"{a} != {b}"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(table: str, after: bool = False):
    """Inject a failure just before (or ``after``) the matching table is committed, and expect the block to raise."""
    original_rename = files.rename

    def rename_or_fail(spark, source, target):
        matches = re.search(table, target)
        if after or not matches:
            original_rename(spark, source, target)
        if matches:
            raise SimulatedJobFailure(f"stopped at {target}")

    with mock.patch.object(files, "rename", rename_or_fail), pytest.raises(
        Exception, match="stopped at"
    ):
        yield


def snapshot_data_files(directory: Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of each committed data file under a directory."""
    part_files = (
        path
        for path in directory.rglob("part-*")
        if "/_" not in str(path.relative_to(directory.parent))
    )
    return {(path, path.stat().st_mtime_ns) for path in part_files}


@contextmanager
def traced_memory():
    """Yield a function that returns the block's peak Python and NumPy memory usage so far, in bytes."""
    tracemalloc.start()
    try:
        yield lambda: tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        f.name: (
            f"list<{f.type.value_type}>" if pa.types.is_list(f.type) else str(f.type)
        )
        for f in table.schema
    }


def _sort_key(row) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
