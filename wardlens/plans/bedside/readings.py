"""Bedside reading statistics per admission, patient and item. Duplicate and corrected readings are all included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import is_finite
from wardlens.functions.splits import is_train
from wardlens.operators.estimates import approx_auc
from wardlens.operators.ordering import (
    OrderedGroups,
    position,
    running_max,
    running_min,
)
from wardlens.operators.partitioning import sketch_salt
from wardlens.operators.series import series_stats
from wardlens.sources.schemas import VITALS
from wardlens.sources.tables import read_table

PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# Percentile rank error is under 0.04% (99% confidence); distinct counts have a relative standard error of 0.6%.
PERCENTILE_SKETCH_SIZE = 8192
SKETCH_BITS = 15


def admission_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and mean per admission and item, excluding single-row series."""
    return series_stats(read_table(spark, data_dir, "chartevents"), "hadm_id")


def patient_vital_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each patient's readings of each vital sign chronologically, with a running min and max.

    A series spans all of a patient's stays and may be spread over any number of tasks.
    """
    readings = (
        read_table(spark, data_dir, "chartevents")
        .where(F.col("itemid").isin(list(VITALS)) & is_finite("valuenum"))
        .select("row_id", "subject_id", "itemid", "charttime", "valuenum")
    )
    ordered = OrderedGroups.of_mostly_small(
        readings, ["subject_id", "itemid"], [F.asc_nulls_last("charttime"), "row_id"]
    )
    return ordered.add(
        position=position(),
        min_so_far=running_min("valuenum"),
        max_so_far=running_max("valuenum"),
    ).rows()


def approx_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's exact count, min and max, and its approximate distinct patient count and percentiles.

    A large gap between p01 and the min, or p99 and the max, indicates outliers that would distort min-max scaling.
    """
    readings = read_table(spark, data_dir, "chartevents").where(
        F.col("itemid").isNotNull() & is_finite("valuenum")
    )
    salted_aggs = (
        readings.select("*", sketch_salt())
        .groupBy("itemid", "lane")
        .agg(
            F.count("*").alias("n_values"),
            F.hll_sketch_agg("subject_id", SKETCH_BITS).alias("patients"),
            F.min("valuenum").alias("min_value"),
            F.kll_sketch_agg_double("valuenum", PERCENTILE_SKETCH_SIZE).alias("values"),
            F.max("valuenum").alias("max_value"),
        )
    )
    merged_sketch = F.kll_merge_agg_double("values", PERCENTILE_SKETCH_SIZE)
    return salted_aggs.groupBy("itemid").agg(
        F.sum("n_values").alias("n_values"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("n_patients"),
        F.min("min_value").alias("min_value"),
        *(
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(q)).alias(name)
            for name, q in PERCENTILES.items()
        ),
        F.max("max_value").alias("max_value"),
    )


def approx_item_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's AUC for ICU mortality on the training stays, using individual readings as scores."""
    labels = (
        read_table(spark, data_dir, "adult_icu")
        .where(is_train())
        .select("icustay_id", "mort_icu")
    )
    readings = read_table(spark, data_dir, "chartevents").where(
        F.col("itemid").isNotNull()
    )
    return approx_auc(
        readings.join(labels, "icustay_id"), "itemid", "mort_icu", "valuenum"
    )
