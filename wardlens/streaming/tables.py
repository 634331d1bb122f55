"""Schemas and merge functions for the tables that are upserted as records arrive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.times import year_month
from wardlens.operators.ordering import top_n_per_group
from wardlens.operators.scaling import pool_stats
from wardlens.plans.hypertension.features import FEATURES
from wardlens.sources.incremental import (
    MAX_PENDING,
    HashBuckets,
    MergeFunction,
    UpsertTable,
    keep_latest_by,
)
from wardlens.sources.results import ResultStore

HOUR_KEYS = ("subject_id", "itemid", "hour_start")


def newest_readings(versions: DataFrame) -> DataFrame:
    """Deduplicate readings by patient, item and chart time, keeping the latest ``storetime``.

    Ties are broken by the highest ``row_id``.
    """
    newest_first = [F.desc_nulls_last("storetime"), F.desc("row_id")]
    return top_n_per_group(
        versions, ["subject_id", "itemid", "charttime"], newest_first, 1
    )


def pool_hours(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates from multiple batches into one row per patient, item and hour."""
    return parts.groupBy(*HOUR_KEYS).agg(
        F.sum("n_values").alias("n_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.expr("sum(mean_value * n_values) / sum(n_values)").alias("mean_value"),
    )


@dataclass(frozen=True)
class TableLayout:
    """Schema, merge function and partitioning for an upsert table.

    Growing tables are partitioned by month (``by_month_of``) or hash bucket (``by_bucket_of``)
    so that upserts leave most partitions untouched.
    """

    schema: str
    merge: MergeFunction
    by_month_of: str | None = None
    by_bucket_of: str | None = None
    max_pending: int = MAX_PENDING
    is_searched: bool = False


_COUNT_MIN_MAX_DDL = "n_values bigint, min_value double, max_value double"
TABLE_LAYOUTS = {
    "ranges": TableLayout(
        f"subject_id bigint, itemid int, {_COUNT_MIN_MAX_DDL}, last_charttime timestamp_ntz",
        keep_latest_by("subject_id", "itemid"),
        by_bucket_of="subject_id",
    ),
    "features": TableLayout(
        f"hadm_id bigint, {', '.join(f'{name} double' for name in FEATURES)}, train int, hypertension int",
        keep_latest_by("hadm_id"),
        by_bucket_of="hadm_id",
    ),
    "hourly": TableLayout(
        f"subject_id bigint, itemid int, hour_start timestamp_ntz, {_COUNT_MIN_MAX_DDL}, mean_value double",
        pool_hours,
        by_month_of="hour_start",
    ),
    "series_scores": TableLayout(
        "vital string, hadm_id bigint, n_readings bigint, probability double",
        keep_latest_by("vital", "hadm_id"),
        by_bucket_of="hadm_id",
    ),
    "series_ends": TableLayout(
        "hadm_id bigint, itemid int, n_readings bigint, probability double, state array<double>, "
        "last struct<untimed: boolean, charttime: timestamp_ntz, valuenum: double>",
        keep_latest_by("hadm_id", "itemid"),
        by_bucket_of="hadm_id",
        is_searched=True,
    ),
    "vocabulary": TableLayout(
        "term string, doc_freq bigint, total_count bigint, first_charttime timestamp_ntz",
        keep_latest_by("term"),
        by_bucket_of="term",
    ),
    "readings": TableLayout(
        "subject_id bigint, itemid int, charttime timestamp_ntz, row_id bigint, hadm_id bigint, icustay_id bigint, "
        "storetime timestamp_ntz, valuenum double, valueuom string",
        newest_readings,
        by_month_of="charttime",
    ),
    "statistics": TableLayout(
        f"itemid int, {_COUNT_MIN_MAX_DDL}, mean_value double, std_value double",
        partial(pool_stats, key="itemid"),
        max_pending=1,
    ),
    "stay_scores": TableLayout(
        "icustay_id bigint, n_missing int, probability double",
        keep_latest_by("icustay_id"),
        by_bucket_of="icustay_id",
    ),
}


def open_table(
    results: ResultStore, name: str, buckets: HashBuckets | None = None
) -> UpsertTable:
    """Open a table from ``TABLE_LAYOUTS`` in a job's output directory, defaulting to that directory's hash buckets."""
    layout, partition_expr = TABLE_LAYOUTS[name], None
    if layout.by_month_of:
        partition_expr = year_month(layout.by_month_of)
    elif layout.by_bucket_of:
        buckets = buckets or HashBuckets.of(results, layout.by_bucket_of)
        partition_expr = buckets.number()
    schema = StructType.fromDDL(layout.schema)
    lookup_buckets = buckets if layout.is_searched else None
    return UpsertTable(
        results.folder(name),
        schema,
        layout.merge,
        partition_expr,
        layout.max_pending,
        lookup_buckets,
    )


def read_latest_snapshot(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table as of its last committed batch. Safe to call while its job is running."""
    # Pass a placeholder bucket count: readers use whichever buckets exist and must not initialize the stored count.
    return open_table(
        ResultStore(spark, output_dir),
        name,
        HashBuckets(TABLE_LAYOUTS[name].by_bucket_of, 1),
    ).read()
