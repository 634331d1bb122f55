"""Ingest the study's CSV extracts and save them as tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import finite, quoted
from wardlens.functions.splits import split_name
from wardlens.operators.joins import attach_labels
from wardlens.session import create_local_dataframe
from wardlens.sources.csv import read_csv
from wardlens.sources.results import ResultStore
from wardlens.sources.schemas import EXTRACT_TABLES, TABLES
from wardlens.sources.tables import find_table, has_table, read_table

_TYPE_NAMES = {"bigint": "integer", "double": "float", "string": "text"}


def load_note_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the note extract to ``notes``, partitioned by ``split``. The load is idempotent."""
    notes = read_table(spark, data_dir, "adult_notes").withColumn("split", split_name())
    return ResultStore.open(
        spark, output_dir, job="load extracts", input=data_dir
    ).store("notes", notes, ["split"])


def load_chart_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hypertension readings with their admission's split and label, and return all rows.

    Rows with both ``hadm_id`` and ``itemid`` go to ``readings``, partitioned by ``itemid``. The rest go to
    ``quarantine`` with a ``status`` identifying the missing key. The load is idempotent.
    """
    charts = read_table(spark, data_dir, "hypertension_charts").withColumn(
        "valuenum", finite("valuenum")
    )
    status = F.when(F.col("hadm_id").isNull(), "no_admission").when(
        F.col("itemid").isNull(), "no_item"
    )
    labels = read_table(spark, data_dir, "hypertension_patients")
    results = ResultStore.open(spark, output_dir, job="load extracts", input=data_dir)
    # Persist before the join, because Spark skips skew join optimisation in the final stage of a cached plan.
    labelled = attach_labels(charts.persist(), labels, "hadm_id").withColumn(
        "status", status.otherwise("ok")
    )
    try:
        valid_readings = results.store(
            "readings", labelled.where(F.col("status") == "ok"), ["itemid"]
        )
        return valid_readings.union(
            results.store("quarantine", labelled.where(F.col("status") != "ok"))
        )
    finally:
        charts.unpersist()


def load_bedside_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``chartevents`` with any extra columns, replacing infinite values with null. The load is idempotent."""
    readings = read_table(spark, data_dir, "chartevents", keep_further=True).withColumn(
        "valuenum", finite("valuenum")
    )
    return ResultStore.open(
        spark, output_dir, job="load extracts", input=data_dir
    ).store("chartevents", readings)


def load_undeclared(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = EXTRACT_TABLES,
) -> DataFrame:
    """Load CSV files with inferred schemas, write them under ``inferred`` and return a profile of each column."""
    results = ResultStore.open(
        spark, output_dir, job="load extracts", input=data_dir
    ).folder("inferred")
    stored = results.tables(
        **{
            name: partial(read_csv, spark, find_table(spark, data_dir, name))
            for name in tables
        }
    )
    return reduce(
        DataFrame.union, (_describe_table(name, df) for name, df in stored.items())
    )


def convert_tables(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Convert all known tables in ``data_dir`` into a Parquet input directory and return their row counts.

    Studies read their input several times, so converting up front avoids repeatedly parsing large CSV extracts.
    """
    results = ResultStore.open(spark, output_dir, job="load extracts", input=data_dir)
    table_names = [table for table in TABLES if has_table(spark, data_dir, table)]
    read_input = partial(read_table, spark, data_dir, keep_further=True)
    stored = results.tables(
        **{f"{table}.parquet": partial(read_input, table) for table in table_names}
    )
    return create_local_dataframe(
        spark,
        zip(table_names, (df.count() for df in stored.values())),
        "table string, n_rows bigint",
    )


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    def profile_column(position: int, name: str, dtype: str) -> Column:
        value = F.col(quoted(name))
        numeric_value = (F.lit(None) if dtype == "string" else value).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(_TYPE_NAMES[dtype]).alias("inferred_type"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(value)).alias("n_missing"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )

    profiles = F.array(
        *(
            profile_column(position, *column)
            for position, column in enumerate(df.dtypes, 1)
        )
    )
    return df.agg(profiles.alias("lines")).select(
        F.lit(table_name).alias("table_name"), F.inline("lines")
    )
