"""Input table schemas, plus constants for codes and column lists."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Item IDs of the four vital signs: heart rate, respiratory rate, oxygen saturation, mean blood pressure.
VITALS = {220045: "heartrate", 220210: "rbpm", 220277: "spo2", 220181: "bpmm"}
HEART_RATE_ITEM_ID = 220045
STATISTICS = ("min", "max", "mean")

DISCHARGE_SUMMARY = "Discharge summary"

# The 57 features of a stay, in column order: age, 12 flags, 24 vital-sign summaries, 20 laboratory values.
ETHNICITY_FLAGS = ("eth_asian", "eth_black", "eth_hispanic", "eth_other", "eth_white")
ADMISSION_TYPE_FLAGS = (
    "admtype_elective",
    "admtype_emergency",
    "admtype_newborn",
    "admtype_urgent",
)
STAY_FLAGS = (
    "first_hosp_stay",
    "first_icu_stay",
    "adult_icu",
    *ETHNICITY_FLAGS,
    *ADMISSION_TYPE_FLAGS,
)
STAY_VITAL_SUMMARIES = tuple(
    f"{vital}_{statistic}"
    for vital in (
        "heartrate",
        "sysbp",
        "diasbp",
        "meanbp",
        "resprate",
        "tempc",
        "spo2",
        "glucose",
    )
    for statistic in STATISTICS
)
STAY_LAB_VALUES = (
    "aniongap",
    "albumin",
    "bicarbonate",
    "bilirubin",
    "creatinine",
    "chloride",
    "glucose",
    "hematocrit",
    "hemoglobin",
    "lactate",
    "magnesium",
    "phosphate",
    "platelet",
    "potassium",
    "ptt",
    "inr",
    "pt",
    "sodium",
    "bun",
    "wbc",
)
STAY_FEATURES = ("age", *STAY_FLAGS, *STAY_VITAL_SUMMARIES, *STAY_LAB_VALUES)
CONTINUOUS_STAY_FEATURES = tuple(
    name for name in STAY_FEATURES if name not in STAY_FLAGS
)

RECORD_TABLES = {
    "patients": "subject_id bigint, gender string, dob timestamp_ntz, dod timestamp_ntz",
    "admissions": (
        "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, "
        "admission_type string, ethnicity string, language string, insurance string, religion string, "
        "marital_status string"
    ),
    "icustays": (
        "icustay_id bigint, subject_id bigint, hadm_id bigint, careunit string, "
        "intime timestamp_ntz, outtime timestamp_ntz"
    ),
    "diagnoses_icd": "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string",
    "d_icd_diagnoses": "row_id bigint, icd9_code string, short_title string, long_title string",
    "noteevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, charttime timestamp_ntz, "
        "storetime timestamp_ntz, category string, text string"
    ),
    "chartevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid int, "
        "charttime timestamp_ntz, storetime timestamp_ntz, valuenum double, valueuom string"
    ),
}

TABLES = {
    **RECORD_TABLES,
    "adult_icu": "icustay_id bigint, train int, mort_icu int, "
    + ", ".join(
        f"{name} {'int' if name in STAY_FLAGS else 'double'}" for name in STAY_FEATURES
    ),
    "adult_notes": "note_id bigint, icustay_id bigint, train int, mort_icu int, chartext string",
    "hypertension_patients": "hadm_id bigint, train int, hypertension int",
    "hypertension_charts": "hadm_id bigint, itemid int, charttime timestamp_ntz, valuenum double",
    "stop_words": "word string",
}
EXTRACT_TABLES = (
    "adult_icu",
    "adult_notes",
    "hypertension_patients",
    "hypertension_charts",
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def get_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(TABLES[table])


def require_columns(columns: list[str], required: list[str], source: str) -> None:
    """Raise a ``SchemaError`` listing any missing required columns. Matching is case-insensitive."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise SchemaError(f"{source} lacks required column(s): {', '.join(missing)}")
