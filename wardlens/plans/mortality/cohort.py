"""Cohort selection and consistency checks across the study's extracts."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.splits import SPLITS, is_binary, split_name
from wardlens.operators.joins import left_join_suffixed
from wardlens.operators.rows import drop_incomplete, split_by_flag, fill_missing_groups
from wardlens.session import checkpoint
from wardlens.sources.schemas import STAY_FEATURES
from wardlens.sources.tables import read_table

LABEL = "mort_icu"
EXTRACT_LABELS = {
    "adult_icu": LABEL,
    "adult_notes": LABEL,
    "hypertension_patients": "hypertension",
}

log = logging.getLogger(__name__)


def stay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 57 model features of every stay, in order, without the label or split flag."""
    return read_table(spark, data_dir, "adult_icu").select("icustay_id", *STAY_FEATURES)


def stay_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test stays with their labels, excluding stays with any other split flag."""
    stays = read_table(spark, data_dir, "adult_icu")
    train_df, test_df = (
        df.select("icustay_id", split_name().alias("split"), LABEL)
        for df in split_by_flag(stays)
    )
    return train_df.union(test_df)


def usable_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays usable for training or testing: those with a binary label and all 57 features."""
    return drop_incomplete(
        read_table(spark, data_dir, "adult_icu"), STAY_FEATURES, LABEL
    )


def stays_with_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join stays to notes, suffixing the label and split columns with ``_x`` (stay) and ``_y`` (note)."""
    stays = read_table(spark, data_dir, "adult_icu").select(
        "icustay_id", "train", LABEL
    )
    return left_join_suffixed(
        stays, read_table(spark, data_dir, "adult_notes"), "icustay_id"
    )


def split_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and class distribution for each split of each labelled extract."""
    extracts = [
        read_table(spark, data_dir, table).select(
            F.lit(table).alias("table_name"),
            split_name().alias("split"),
            F.col(label).alias("label"),
        )
        for table, label in EXTRACT_LABELS.items()
    ]
    counts = (
        reduce(DataFrame.union, extracts)
        .groupBy("table_name", "split")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
            F.count_if(F.col("label") == 0).alias("n_negative"),
            F.count_if(~is_binary("label")).alias("n_unlabelled"),
        )
    )
    return fill_missing_groups(
        counts, counts.columns[2:], table_name=list(EXTRACT_LABELS), split=SPLITS
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label and split mismatches between stays and their notes, grouped by the stay's split.

    ``n_with_training_note`` in the test row counts stays whose notes leak into the training set. Label
    mismatches are logged as an error but do not fail the job.
    """
    note_counts = (
        read_table(spark, data_dir, "adult_notes")
        .groupBy(
            "icustay_id",
            F.col("train").alias("note_train"),
            F.col(LABEL).alias("note_label"),
        )
        .count()
    )
    pair_conditions = {
        "n_pairs": F.lit(True),
        "n_label_mismatch": F.col(LABEL) != F.col("note_label"),
        "n_label_null": F.col(LABEL).isNull() | F.col("note_label").isNull(),
        "n_split_mismatch": ~F.col("train").eqNullSafe(F.col("note_train")),
    }
    report = (
        read_table(spark, data_dir, "adult_icu")
        .join(note_counts, "icustay_id", "left")
        .groupBy("icustay_id", split_name().alias("split"))
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in pair_conditions.items()
            ),
            F.bool_or(F.col("note_train") == 1).alias("has_training_note"),
        )
        .groupBy("split")
        .agg(
            F.count("*").alias("n_stays"),
            F.count_if(F.col("n_pairs").isNull()).alias("n_without_note"),
            *(F.sum(name).alias(name) for name in pair_conditions),
            F.count_if("has_training_note").alias("n_with_training_note"),
        )
    )
    report = checkpoint(fill_missing_groups(report, report.columns[1:], split=SPLITS))
    n_mismatches = sum(row.n_label_mismatch for row in report.collect())
    if n_mismatches:
        log.error("%d notes carry another label than their stay", n_mismatches)
    return report
