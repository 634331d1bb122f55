"""Inputs for the mortality and hypertension studies, built directly from the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.times import year_difference
from wardlens.operators.joins import first_day_join
from wardlens.operators.series import item_features, series_stats
from wardlens.sources.results import work_table
from wardlens.sources.schemas import (
    ADMISSION_TYPE_FLAGS,
    DISCHARGE_SUMMARY,
    ETHNICITY_FLAGS,
    STAY_FLAGS,
    VITALS,
)
from wardlens.sources.tables import read_table

# ICD-9 categories of hypertensive disease.
HYPERTENSION_CATEGORIES = ("401", "402", "403", "404", "405")
ADULT_AGE = 16


def mortality_cohort_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mortality label, age and twelve study flags per adult stay with a matching patient and admission.

    Age is the calendar-year difference at the start of the stay. The label is 1 if the date of death falls within
    the stay's dates, inclusive, and null if the patient has died but the stay has no end time.
    """
    stays = read_table(spark, data_dir, "icustays")
    admissions = read_table(spark, data_dir, "admissions")
    ethnicity_cols = [name for name in ETHNICITY_FLAGS if name != "eth_other"]
    flags = {
        name: _flag(F.col("ethnicity").startswith(name.removeprefix("eth_").upper()))
        for name in ethnicity_cols
    }
    flags["eth_other"] = 1 - sum(flags.values())
    for name in ADMISSION_TYPE_FLAGS:
        flags[name] = _flag(
            F.col("admission_type") == name.removeprefix("admtype_").upper()
        )
    admission_flags = _mark_earliest(
        admissions, "subject_id", "admittime", "hadm_id", "first_hosp_stay"
    ).withColumns(flags)

    died_in_icu = (
        F.col("dod")
        .cast("date")
        .between(F.col("intime").cast("date"), F.col("outtime").cast("date"))
    )
    label = F.when(
        F.col("dod").isNull() | F.col("outtime").isNotNull(), _flag(died_in_icu)
    )
    return (
        _mark_earliest(stays, "hadm_id", "intime", "icustay_id", "first_icu_stay")
        .join(read_table(spark, data_dir, "patients"), "subject_id")
        .withColumns(
            {
                "mort_icu": label,
                "age": year_difference("dob", "intime").cast("double"),
                "adult_icu": F.lit(1),
            }
        )
        .where(F.col("age") >= ADULT_AGE)
        .join(
            work_table(admission_flags.select("hadm_id", "first_hosp_stay", *flags)),
            "hadm_id",
        )
        .select("icustay_id", "subject_id", "hadm_id", "mort_icu", "age", *STAY_FLAGS)
    )


def first_day_vital_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and mean of the four vital signs over the patient's readings in each stay's first 24 hours."""
    stays = read_table(spark, data_dir, "icustays").select(
        "icustay_id", "subject_id", "intime"
    )
    readings = _read_vital_readings(spark, data_dir).select(
        "subject_id", "itemid", "charttime", "valuenum"
    )
    first_day = first_day_join(stays, readings, "subject_id", "intime", "charttime")
    features = item_features(
        series_stats(first_day, "icustay_id"), "icustay_id", VITALS
    )
    return stays.drop("intime").join(features, "icustay_id", "left")


def first_day_notes_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the notes from each stay's first 24 hours in chronological order.

    Discharge summaries are excluded to prevent label leakage. The category is trimmed and matched case-insensitively.
    """
    stays = read_table(spark, data_dir, "icustays").select(
        "icustay_id", "hadm_id", "intime"
    )
    is_summary = F.lower(F.trim("category")).eqNullSafe(DISCHARGE_SUMMARY.lower())
    notes = read_table(spark, data_dir, "noteevents").where(
        F.col("text").isNotNull() & ~is_summary
    )
    sorted_notes = F.sort_array(F.collect_list(F.struct("charttime", "row_id", "text")))
    texts = (
        first_day_join(stays, notes, "hadm_id", "intime", "charttime")
        .groupBy("icustay_id")
        .agg(
            F.count("*").alias("n_notes"),
            F.array_join(sorted_notes["text"], "\n").alias("chartext"),
        )
    )
    return (
        stays.select("icustay_id")
        .join(texts, "icustay_id", "left")
        .fillna(0, ["n_notes"])
    )


def hypertension_cohort_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each admission from its diagnosis codes, and count its vital signs with enough readings.

    The label is null for an admission with no diagnosis codes.
    """
    vitals = (
        read_vital_series(spark, data_dir)
        .groupBy("hadm_id")
        .agg(F.count("*").cast("int").alias("n_vitals"))
    )
    return (
        read_table(spark, data_dir, "admissions")
        .select("hadm_id", "subject_id")
        .join(read_coded_labels(spark, data_dir), "hadm_id", "left")
        .join(vitals, "hadm_id", "left")
        .fillna(0, ["n_codes", "n_vitals"])
    )


def read_coded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ICD-9 code count and a hypertension flag for each admission with diagnoses."""
    is_hypertension = F.substring("icd9_code", 1, 3).isin(*HYPERTENSION_CATEGORIES)
    return (
        read_table(spark, data_dir, "diagnoses_icd")
        .groupBy("hadm_id")
        .agg(
            F.count_distinct("icd9_code").alias("n_codes"),
            F.max(is_hypertension.cast("int")).alias("hypertension"),
        )
    )


def read_vital_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``series_stats`` per admission and vital sign from the bedside records."""
    return series_stats(_read_vital_readings(spark, data_dir), "hadm_id")


def _read_vital_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chartevents").where(
        F.col("itemid").isin(list(VITALS))
    )


def _mark_earliest(
    df: DataFrame, group_col: str, time_col: str, key: str, flag_col: str
) -> DataFrame:
    """Flag each group's first row, ordered by time (nulls last) and then by key.

    Unlike a window function, the aggregation does not shuffle a whole group into one partition.
    """
    earliest_key = F.min(F.struct(F.col(time_col).isNull(), time_col, key))[key]
    earliest = (
        df.groupBy(group_col)
        .agg(earliest_key.alias(key))
        .select(key, F.lit(1).alias(flag_col))
    )
    return df.join(earliest, key, "left").fillna(0, [flag_col])


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
