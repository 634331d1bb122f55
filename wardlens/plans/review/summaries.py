"""Cohort-wide summaries of patient demographics and ICU stay outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.splits import is_binary
from wardlens.functions.times import hours_between, year_difference
from wardlens.operators.joins import outer_join_on_key, lookup_join
from wardlens.operators.ordering import top_n_per_group
from wardlens.plans.review import reports
from wardlens.sources.results import work_table
from wardlens.sources.tables import read_table


def demographic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission, patient and death counts and the exact median age at death per demographic field and value.

    Ages are whole years, so the median's aggregation buffer stays a small histogram regardless of group size.
    """
    patients = read_table(spark, data_dir, "patients").select(
        "subject_id",
        "gender",
        F.col("dod").isNotNull().alias("died"),
        year_difference("dob", "dod").alias("age"),
    )
    return (
        read_table(spark, data_dir, "admissions")
        .join(patients, "subject_id")
        .unpivot(
            ["subject_id", "died", "age"],
            list(reports.DEMOGRAPHIC_FIELDS),
            "attribute",
            "value",
        )
        .groupBy("attribute", "value", "subject_id", "died", "age")
        .count()
        .groupBy("attribute", "value")
        .agg(
            F.sum("count").alias("n_admissions"),
            F.count("*").alias("n_patients"),
            F.count_if("died").alias("n_deceased"),
            F.median("age").alias("median_age"),
        )
    )


def diagnosis_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise admissions, stays, mean length of stay and deaths per primary diagnosis in the ICD-9 lookup table."""
    labels = (
        read_table(spark, data_dir, "adult_icu")
        .where(is_binary("mort_icu"))
        .select("icustay_id", "mort_icu")
    )
    stay_hours = F.when(
        F.col("outtime") >= F.col("intime"), hours_between("intime", "outtime")
    )
    # Pre-aggregate stays per admission so that the join with diagnoses is one-to-many.
    admission_stats = (
        read_table(spark, data_dir, "icustays")
        .join(labels, "icustay_id", "left")
        .groupBy("hadm_id")
        .agg(
            F.count("*").alias("n_stays"),
            F.sum(stay_hours).alias("hours"),
            F.count(stay_hours).alias("n_timed"),
            F.count("mort_icu").alias("n_labelled"),
            F.sum("mort_icu").alias("n_deaths"),
        )
    )
    count_columns = ["n_stays", "n_labelled", "n_deaths"]
    outcomes = (
        read_table(spark, data_dir, "diagnoses_icd")
        .where(F.col("seq_num") == 1)
        .select("icd9_code", "hadm_id")
        .distinct()
        .join(admission_stats, "hadm_id", "left")
        .groupBy("icd9_code")
        .agg(
            F.count("*").alias("n_admissions"),
            F.try_divide(F.sum("hours"), F.sum("n_timed")).alias("mean_stay_hours"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
        )
    )
    return lookup_join(
        outcomes, read_table(spark, data_dir, "d_icd_diagnoses"), "icd9_code"
    ).select(
        "icd9_code",
        "short_title",
        "n_admissions",
        "n_stays",
        "mean_stay_hours",
        "n_labelled",
        "n_deaths",
    )


def stay_case_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's length and heart rate range with its admission's first primary diagnosis and latest summary."""
    diagnoses = top_n_per_group(
        reports.primary_diagnosis(spark, data_dir), ["hadm_id"], ["row_id"], 1
    )
    latest_first = [F.desc_nulls_last("storetime"), F.desc("row_id")]
    summaries = top_n_per_group(
        reports.discharge_summaries(spark, data_dir), ["hadm_id"], latest_first, 1
    ).select(
        "hadm_id",
        F.col("row_id").alias("note_row_id"),
        F.col("text").alias("discharge_summary"),
    )
    diagnosis_titles = diagnoses.select("hadm_id", "icd9_code", "long_title")
    admission_details = work_table(
        outer_join_on_key([diagnosis_titles, summaries], "hadm_id")
    )
    heart_rate_ranges = reports.item_range(
        read_table(spark, data_dir, "chartevents"), ["icustay_id"]
    )
    return (
        reports.stay_lengths(spark, data_dir)
        .join(heart_rate_ranges, "icustay_id", "left")
        .join(admission_details, "hadm_id", "left")
        .select(
            "icustay_id",
            "icustay_seconds",
            "icd9_code",
            "long_title",
            "note_row_id",
            "discharge_summary",
            "min_hr",
            "max_hr",
        )
    )
