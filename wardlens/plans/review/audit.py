"""Publish the record tables and check their referential integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.catalog import publish_tables
from wardlens.sources.schemas import RECORD_TABLES

NAMESPACE = "icu_records"

# Each entry is (key column, parent table, child tables that reference it).
FOREIGN_KEYS = (
    (
        "subject_id",
        "patients",
        ("admissions", "icustays", "diagnoses_icd", "noteevents", "chartevents"),
    ),
    (
        "hadm_id",
        "admissions",
        ("icustays", "diagnoses_icd", "noteevents", "chartevents"),
    ),
    ("icustay_id", "icustays", ("chartevents",)),
    ("icd9_code", "d_icd_diagnoses", ("diagnoses_icd",)),
)


def published_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "admissions",
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one table to the catalog and read it back by name."""
    return publish_tables(spark, data_dir, [table], namespace, output_dir)[table]


def record_tables_load(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the seven record tables unchanged and count the null and orphaned values of each foreign key."""
    tables = publish_tables(spark, data_dir, RECORD_TABLES, namespace, output_dir)
    audits = [
        audit_foreign_keys(
            {name: tables[name] for name in children}, key_column, tables[parent]
        )
        for key_column, parent, children in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, audits)


def audit_foreign_keys(
    children: dict[str, DataFrame], key_column: str, parent: DataFrame
) -> DataFrame:
    """Count each child table's total rows, null keys and orphaned keys (those missing from ``parent``).

    Rows are aggregated by ``key_column`` before the join, so hot keys do not skew it.
    """
    # A placeholder row with a count of 0 ensures that empty tables still appear in the audit.
    placeholder = parent.sparkSession.range(1).select(F.lit(None), F.lit(0))
    child_keys = [
        child.select(key_column, F.lit(1).alias("n"))
        .union(placeholder)
        .withColumn("table_name", F.lit(name))
        for name, child in children.items()
    ]
    is_null = F.col(key_column).isNull()
    return (
        reduce(DataFrame.union, child_keys)
        .groupBy("table_name", key_column)
        .agg(F.sum("n").alias("n"))
        .join(parent.select(key_column, F.lit(True).alias("known")), key_column, "left")
        .groupBy("table_name", F.lit(key_column).alias("column_name"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("n_null"),
            F.sum(
                F.when(~is_null & F.col("known").isNull(), F.col("n")).otherwise(0)
            ).alias("n_orphan"),
        )
    )
