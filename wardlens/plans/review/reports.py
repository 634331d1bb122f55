"""Build the four patient reports and their intermediate tables, for selected patients or the whole cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import is_finite
from wardlens.functions.times import seconds_between, year_difference
from wardlens.operators.joins import fanout_join, lookup_join
from wardlens.operators.rows import filter_equals
from wardlens.sources.schemas import DISCHARGE_SUMMARY, HEART_RATE_ITEM_ID
from wardlens.sources.tables import read_table

Patients = Sequence[int] | None
DEMOGRAPHIC_FIELDS = (
    "ethnicity",
    "gender",
    "language",
    "insurance",
    "religion",
    "marital_status",
)


def read_records(
    spark: SparkSession, data_dir: str, table: str, patients: Patients = None
) -> DataFrame:
    """Read a record table, pushing the ``patients`` filter down to the scan. None selects all patients."""
    records = read_table(spark, data_dir, table)
    return (
        records
        if patients is None
        else records.where(F.col("subject_id").isin(list(patients)))
    )


def patient_ages(
    spark: SparkSession, data_dir: str, patients: Patients = None
) -> DataFrame:
    """Return each patient's age at death as an unadjusted calendar-year difference, or null for living patients."""
    patient_records = read_records(spark, data_dir, "patients", patients)
    return patient_records.select(
        "subject_id", "gender", year_difference("dob", "dod").alias("age")
    )


def patient_admissions(
    spark: SparkSession, data_dir: str, patients: Patients = None
) -> DataFrame:
    """Join admissions to each patient's gender and age at death, dropping admissions with no matching patient."""
    admissions = read_records(spark, data_dir, "admissions", patients)
    return admissions.join(patient_ages(spark, data_dir, patients), "subject_id")


def subject_demographics(
    spark: SparkSession, data_dir: str, patients: Patients = None
) -> DataFrame:
    """Return demographics and age at death per admission, since demographics are recorded at each admission."""
    admissions = patient_admissions(spark, data_dir, patients)
    return admissions.select("subject_id", "hadm_id", *DEMOGRAPHIC_FIELDS, "age")


def titled_diagnoses(
    spark: SparkSession, data_dir: str, patients: Patients = None
) -> DataFrame:
    """Return diagnoses of any rank with their titles. Codes must match the ICD-9 lookup table exactly."""
    diagnoses = read_records(spark, data_dir, "diagnoses_icd", patients)
    with_titles = lookup_join(
        diagnoses, read_table(spark, data_dir, "d_icd_diagnoses"), "icd9_code"
    )
    return with_titles.select(
        *diagnoses.columns, "dictionary_row_id", "short_title", "long_title"
    )


def primary_diagnosis(
    spark: SparkSession, data_dir: str, patients: Patients = None
) -> DataFrame:
    """Return primary diagnoses (``seq_num = 1``) with their titles. An admission may have none or several."""
    return filter_equals(titled_diagnoses(spark, data_dir, patients), seq_num=1)


def stay_lengths(
    spark: SparkSession, data_dir: str, patients: Patients = None
) -> DataFrame:
    """Return each stay's length in whole seconds: negative if its timestamps are reversed, null if one is missing."""
    return with_stay_length(read_records(spark, data_dir, "icustays", patients))


def discharge_summaries(
    spark: SparkSession, data_dir: str, patients: Patients = None
) -> DataFrame:
    """The notes whose category is exactly 'Discharge summary'."""
    return filter_equals(
        read_records(spark, data_dir, "noteevents", patients),
        category=DISCHARGE_SUMMARY,
    )


def stay_with_summary(
    spark: SparkSession, data_dir: str, patients: Patients = None
) -> DataFrame:
    """Pair each stay and its length with every discharge summary for that patient, across all admissions."""
    stays = read_records(spark, data_dir, "icustays", patients)
    return pair_stays_with_summaries(
        stays, discharge_summaries(spark, data_dir, patients)
    )


def stay_summary_links(
    spark: SparkSession, data_dir: str, patients: Patients = None
) -> DataFrame:
    """Return the ``stay_with_summary`` pairs without the note text, flagging those from the same admission."""
    stays = read_records(spark, data_dir, "icustays", patients).select(
        "subject_id", "icustay_id", "hadm_id"
    )
    summaries = discharge_summaries(spark, data_dir, patients).select(
        "subject_id",
        F.col("row_id").alias("note_row_id"),
        F.col("hadm_id").alias("note_hadm_id"),
    )
    return fanout_join(
        stays, summaries, "subject_id", ("icustay_id", "note_row_id")
    ).select(
        "subject_id",
        "icustay_id",
        "note_row_id",
        F.expr("hadm_id <=> note_hadm_id").alias("same_admission"),
    )


def measurement_range(
    spark: SparkSession,
    data_dir: str,
    patients: Patients = None,
    itemid: int = HEART_RATE_ITEM_ID,
) -> DataFrame:
    """Return each patient's min and max for ``itemid`` (heart rate by default), or nulls if there are no readings."""
    ranges = item_range(
        read_records(spark, data_dir, "chartevents", patients), ["subject_id"], itemid
    )
    cohort = read_records(spark, data_dir, "patients", patients).select("subject_id")
    return cohort.join(ranges, "subject_id", "left")


def cohort_measurement_range(
    spark: SparkSession,
    data_dir: str,
    patients: Patients = None,
    itemid: int = HEART_RATE_ITEM_ID,
) -> DataFrame:
    """Return one row with the min and max across all selected patients, or nulls if there are no readings."""
    return item_range(
        read_records(spark, data_dir, "chartevents", patients), [], itemid
    )


def item_range(
    readings: DataFrame, group_columns: Sequence[str], itemid: int = HEART_RATE_ITEM_ID
) -> DataFrame:
    """Return the min and max of an item's finite values per group, as ``min_hr`` and ``max_hr``."""
    valid = filter_equals(readings, itemid=itemid).where(is_finite("valuenum"))
    return valid.groupBy(*group_columns).agg(
        F.min("valuenum").alias("min_hr"), F.max("valuenum").alias("max_hr")
    )


def with_stay_length(stays: DataFrame) -> DataFrame:
    """Return each stay's ID columns and its length as ``icustay_seconds``."""
    stay_seconds = seconds_between("intime", "outtime")
    return stays.select(
        "icustay_id", "subject_id", "hadm_id", stay_seconds.alias("icustay_seconds")
    )


def pair_stays_with_summaries(stays: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join stays to discharge summaries with ``subject_id`` as the only join key."""
    summary_texts = summaries.select(
        "subject_id",
        F.col("row_id").alias("note_row_id"),
        F.col("text").alias("discharge_summary"),
    )
    pairs = fanout_join(
        with_stay_length(stays),
        summary_texts,
        "subject_id",
        ("icustay_id", "note_row_id"),
    )
    return pairs.select(
        "subject_id",
        "icustay_id",
        "note_row_id",
        "icustay_seconds",
        "discharge_summary",
    )
