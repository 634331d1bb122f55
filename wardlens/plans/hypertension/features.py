"""Aggregate raw readings into one row of vital-sign features per admission.

A *series* is the readings of one admission and item. It needs at least two rows, counting those with missing values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import all_finite, finite
from wardlens.functions.splits import is_binary, is_train, split_name
from wardlens.operators.joins import outer_join_on_key, attach_labels
from wardlens.operators.metrics import cutoff_sweep
from wardlens.operators.scaling import (
    column_stats,
    scale_by_key,
    scale_columns,
    value_stats,
)
from wardlens.operators.series import (
    filter_min_group_size,
    item_features,
    pivot_items,
    rename_with_suffix,
    series_stats,
)
from wardlens.session import checkpoint, create_local_dataframe
from wardlens.sources.results import ResultStore
from wardlens.sources.schemas import STATISTICS, VITALS
from wardlens.sources.tables import read_table

LABEL = "hypertension"
FEATURES = tuple(
    f"{vital}_{statistic}" for vital in VITALS.values() for statistic in STATISTICS
)
FEATURE_SETS = {
    **{
        vital: tuple(f"{vital}_{statistic}" for statistic in STATISTICS)
        for vital in VITALS.values()
    },
    "all": FEATURES,
}


def read_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the study's chart readings."""
    return read_table(spark, data_dir, "hypertension_charts")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the study's admissions with their train/test split and label."""
    return read_table(spark, data_dir, "hypertension_patients")


def is_vital() -> Column:
    """Return a predicate matching rows for the four vital signs."""
    return F.col("itemid").isin(list(VITALS))


def vital_name() -> Column:
    """Map ``itemid`` to its vital-sign name, aliased as ``vital``."""
    return F.coalesce(
        *(F.when(F.col("itemid") == code, name) for code, name in VITALS.items())
    ).alias("vital")


def labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its admission's split and label; both are null for unmatched readings."""
    return attach_labels(
        read_charts(spark, data_dir), read_labels(spark, data_dir), "hadm_id"
    )


def readings_of_full_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings used to build features: those whose series has at least two rows."""
    return filter_min_group_size(read_charts(spark, data_dir), ["hadm_id", "itemid"])


def series_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, min, max and mean for each series with at least two rows."""
    return series_stats(read_charts(spark, data_dir), "hadm_id")


def mean_by_item_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot vital-sign means to one row per admission, with columns named by item code."""
    return pivot_items(
        series_summaries(spark, data_dir),
        "hadm_id",
        {"mean": "mean_value"},
        list(VITALS),
    )


def mean_by_vital_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``mean_by_item_code`` with readable column names such as ``heartrate_mean``."""
    return rename_with_suffix(
        mean_by_item_code(spark, data_dir), "hadm_id", VITALS, "_mean"
    )


def admission_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join labels and reading counts per admission, to show admissions missing from either extract."""
    counts = (
        read_charts(spark, data_dir)
        .dropna(subset="hadm_id")
        .groupBy("hadm_id")
        .agg(F.count("*").alias("n_rows"))
    )
    return outer_join_on_key([read_labels(spark, data_dir), counts], "hadm_id")


def vital_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return min, max and mean of the four vital signs, with split and label, per admission that has a series."""
    features = item_features(series_summaries(spark, data_dir), "hadm_id", VITALS)
    return attach_labels(features, read_labels(spark, data_dir), "hadm_id")


def scaled_vital_features(
    spark: SparkSession, data_dir: str, method: str = "min_max"
) -> DataFrame:
    """Return the feature matrix with its twelve features scaled using training-set statistics."""
    matrix = checkpoint(vital_feature_matrix(spark, data_dir))
    return scale_columns(
        matrix, column_stats(matrix.where(is_train()), FEATURES), method
    )


def all_items_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a wide ``features`` table with three columns per item in the data, and return it unpivoted."""
    results = ResultStore.open(spark, output_dir, job="wide features", input=data_dir)
    wide = results.table(
        "features",
        lambda: item_features(
            checkpoint(series_summaries(spark, data_dir)),
            "hadm_id",
            VITALS,
            all_items=True,
        ),
    )
    if wide.columns == ["hadm_id"]:
        return create_local_dataframe(
            spark, [], "hadm_id bigint, column_name string, value double"
        )
    name_value_pairs = F.arrays_zip(F.lit(wide.columns[1:]), F.array(*wide.columns[1:]))
    return wide.select(
        "hadm_id", F.inline(name_value_pairs).alias("column_name", "value")
    )


def complete_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split, or the first applicable exclusion reason, for each admission and feature set."""
    features = item_features(
        series_stats(read_charts(spark, data_dir).where(is_vital()), "hadm_id"),
        "hadm_id",
        VITALS,
    )

    def build_status(feature_set: str) -> Column:
        exclusion_reason = (
            F.when(~is_binary("train"), "no_split")
            .when(~is_binary(LABEL), "no_label")
            .when(~all_finite(FEATURE_SETS[feature_set]), "incomplete")
        )
        return F.struct(
            F.lit(feature_set).alias("feature_set"),
            exclusion_reason.otherwise(split_name()).alias("status"),
        )

    admissions = read_labels(spark, data_dir).join(features, "hadm_id", "left")
    return admissions.select(
        "hadm_id", F.inline(F.array(*map(build_status, FEATURE_SETS)))
    )


def z_score_by_item(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a z-score ``z`` to train and test vital readings, using each item's training mean and standard deviation.

    The statistics are written to ``statistics`` so that ``scale_by_key`` can apply them to new readings.
    """
    splits = read_labels(spark, data_dir).where(is_binary("train"))
    readings = (
        read_charts(spark, data_dir)
        .where(is_vital())
        .join(splits, "hadm_id")
        .select(
            "hadm_id",
            "itemid",
            "charttime",
            "train",
            finite("valuenum").alias("valuenum"),
        )
    )
    results = ResultStore.open(spark, output_dir, job="item scaling", input=data_dir)
    stats = results.store(
        "statistics", value_stats(readings.where(is_train()), "itemid")
    )
    return scale_by_key(readings, stats, "itemid").withColumnRenamed("scaled", "z")


def f1_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training F1 of the rule 'peak value above a cut-off' for every cut-off of every vital sign."""
    peaks = series_stats(
        read_charts(spark, data_dir).where(is_vital()), "hadm_id", min_rows=1
    )
    train_peaks = peaks.join(read_labels(spark, data_dir).where(is_train()), "hadm_id")
    return cutoff_sweep(
        train_peaks.select(vital_name(), LABEL, "max_value"),
        "vital",
        LABEL,
        "max_value",
    )
