"""Run the record review end to end, from input tables to saved reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.plans.review import reports
from wardlens.sources.results import ResultStore
from wardlens.sources.schemas import HEART_RATE_ITEM_ID

# Maps each report to its row count column in the index table.
REPORT_COUNT_COLUMNS = {
    "demographics": "n_admissions",
    "primary_diagnoses": "n_primary_diagnoses",
    "stay_summaries": "n_stay_summaries",
}


def patient_review_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patients: reports.Patients = None,
    itemid: int = HEART_RATE_ITEM_ID,
) -> DataFrame:
    """Write the four patient reports and return an index of the output, with one row per patient.

    Rerunning with the same ``output_dir`` writes only the tables that are still missing.
    """
    patients = None if patients is None else sorted(set(patients))
    results = ResultStore.open(
        spark,
        output_dir,
        job="review",
        input=data_dir,
        patients=patients,
        itemid=itemid,
    )
    report_tables = results.tables(
        demographics=lambda: reports.subject_demographics(spark, data_dir, patients),
        primary_diagnoses=lambda: reports.primary_diagnosis(spark, data_dir, patients),
        stay_summaries=lambda: reports.stay_with_summary(spark, data_dir, patients),
        measurement_ranges=lambda: reports.measurement_range(
            spark, data_dir, patients, itemid
        ),
    )
    index = report_tables["measurement_ranges"]
    for report_name, count_column in REPORT_COUNT_COLUMNS.items():
        counts = (
            report_tables[report_name]
            .groupBy("subject_id")
            .agg(F.count("*").alias(count_column))
        )
        index = index.join(counts, "subject_id", "left").fillna(0, [count_column])
    return results.store(
        "index",
        index.select("subject_id", *REPORT_COUNT_COLUMNS.values(), "min_hr", "max_hr"),
    )
