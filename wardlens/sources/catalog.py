"""Publish input tables as catalog views so that they can be queried with SQL."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.numeric import quoted
from wardlens.session import run_concurrently
from wardlens.sources import files
from wardlens.sources.results import ResultStore
from wardlens.sources.tables import find_table, read_table


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    namespace: str,
    output_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Create or replace a ``namespace.table`` view for each table, including any extra columns.

    All schemas are validated before any view is created. Views reference Parquet files in place, and replacing
    a view deletes no data. CSV files, and files whose types differ from the declared schema, are first
    converted into a new directory under ``output_dir``, which defaults to the namespace location.
    """
    tables = list(tables)
    dfs = run_concurrently(
        spark,
        [
            partial(read_table, spark, data_dir, table, keep_further=True)
            for table in tables
        ],
    )
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}")

    def ensure_parquet(table: str, df: DataFrame) -> str:
        path = find_table(spark, data_dir, table)
        if path.endswith(".parquet") and set(spark.read.parquet(path).dtypes) == set(
            df.dtypes
        ):
            return path
        results = ResultStore(
            spark, output_dir or spark.catalog.getDatabase(namespace).locationUri
        )
        results.store(versioned_name := f"{table}-{uuid.uuid4().hex}", df)
        return f"{results.path}/{versioned_name}"

    def create_view(table: str, df: DataFrame) -> DataFrame:
        view_name = f"{quoted(namespace)}.{table}"
        path = files.qualify_path(spark, ensure_parquet(table, df))
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.{quoted(path)}"
        )
        return spark.table(view_name)

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(create_view, *pair) for pair in zip(tables, dfs)]
            ),
        )
    )
