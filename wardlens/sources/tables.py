"""Read input tables by name. All jobs use this module, so they all support Parquet, gzip CSV and catalog tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wardlens.functions.text import ENGLISH_STOP_WORDS
from wardlens.operators.partitioning import ensure_min_partitions
from wardlens.session import apply_default_settings
from wardlens.sources import files
from wardlens.sources.csv import read_csv
from wardlens.sources.schemas import SchemaError, require_columns, get_schema

# Extensions tried when locating a table, which may be a single file or a directory of files.
FILE_EXTENSIONS = (".parquet", ".csv.gz", ".gz", ".csv")
# Pass "catalog:NAME" instead of a directory to read tables from a Spark catalog namespace.
CATALOG_PREFIX = "catalog:"
# Surrogate keys that are just row numbers, so a CSV extract may omit them.
ROW_NUMBER_COLUMNS = {"adult_notes": "note_id"}
MAX_STOP_WORDS = 20_000

log = logging.getLogger(__name__)


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether ``table`` exists in ``data_dir``."""
    return any(_iter_table_sources(spark, data_dir, table))


def find_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the table's path in the input directory, or its qualified name prefixed with ``catalog:``."""
    source = next(_iter_table_sources(spark, data_dir, table), None)
    if source is None:
        raise FileNotFoundError(
            f"{data_dir} holds no table {table} (files may end in {', '.join(FILE_EXTENSIONS)})"
        )
    return source


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    costly_rows: bool = False,
    keep_further: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema. ``keep_further`` keeps any extra columns after the declared ones.

    Gzip is not splittable, so gzip input with too few files is repartitioned after reading. Set ``costly_rows`` when
    rows are expensive to process, such as notes to tokenise, to also repartition other input too small for Spark to split.
    """
    apply_default_settings(spark)
    source = find_table(spark, data_dir, table)
    schema = get_schema(table)
    if source.startswith(CATALOG_PREFIX):
        df = conform_to_schema(
            spark.table(source.removeprefix(CATALOG_PREFIX)),
            schema,
            source,
            keep_further,
        )
    elif source.endswith(".parquet"):
        df = conform_to_schema(
            _read_parquet_ntz(spark, source), schema, source, keep_further
        )
    else:
        df = read_csv(
            spark, source, schema, ROW_NUMBER_COLUMNS.get(table), keep_further
        )
    return ensure_min_partitions(df) if costly_rows or source.endswith(".gz") else df


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str, keep_further: bool = False
) -> DataFrame:
    """Conform ``df`` to ``schema``, casting compatible numeric types. Other mismatches raise ``SchemaError``."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    require_columns(df.columns, schema.names, source)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if mismatches:
        raise SchemaError(
            f"{source} has columns of the wrong type: {'; '.join(mismatches)}"
        )
    extra_fields = [
        field
        for field in df.schema
        if keep_further and field.name.lower() not in schema.names
    ]
    return df.to(StructType([*schema, *extra_fields]))


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the stop words, defaulting to English. The list is inlined in an expression, so its size is limited."""
    if not has_table(spark, data_dir, "stop_words"):
        log.info("%s has no stop_words, so the English stop list is used", data_dir)
        return tuple(sorted(ENGLISH_STOP_WORDS))
    rows = read_table(spark, data_dir, "stop_words").dropna().take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"The stop list may hold at most {MAX_STOP_WORDS} words")
    return tuple(sorted(row.word for row in rows))


def _iter_table_sources(
    spark: SparkSession, data_dir: str, table: str
) -> Iterator[str]:
    if not str(data_dir).startswith(CATALOG_PREFIX):
        paths = (f"{data_dir}/{table}{extension}" for extension in FILE_EXTENSIONS)
        yield from (path for path in paths if files.exists(spark, path))
    elif spark.catalog.tableExists(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table}"):
        yield f"{data_dir}.{table}"


def _read_parquet_ntz(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, loading time-zone-aware timestamps as UTC ``timestamp_ntz`` regardless of session time zone."""
    df = spark.read.parquet(path)
    column_types = {field.name: field.dataType for field in df.schema}
    ntz_overrides = {
        name: TimestampNTZType()
        for name, data_type in column_types.items()
        if data_type == TimestampType()
    }
    if not ntz_overrides:
        return df
    return spark.read.schema(
        StructType(
            [StructField(*field) for field in (column_types | ntz_overrides).items()]
        )
    ).parquet(path)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    return (
        isinstance(actual, NumericType)
        if isinstance(expected, DoubleType)
        else actual == expected
    )
