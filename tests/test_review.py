"""Test reports for selected patients and resuming an interrupted review run."""

import pytest

from tests.odd_records import LARGE_ID
from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    sql_file,
    stopped_at,
    snapshot_data_files,
)
from wardlens.plans.review import reports
from wardlens.plans.review.run import patient_review_run

SELECTED_IDS = [LARGE_ID, LARGE_ID + 3, 404]


def test_measurement_range_with_custom_itemid(spark, odd_dir):
    statement = sql_file(reports.measurement_range).read_text().replace("220045", "7")
    assert_same_rows(
        reports.measurement_range(spark, odd_dir, itemid=7), run_sql(odd_dir, statement)
    )


def test_empty_cohort_range_returns_single_null_row(spark, odd_dir):
    assert rows(reports.cohort_measurement_range(spark, odd_dir, patients=[])) == [
        (None, None)
    ]


def test_resumed_review_writes_only_missing_outputs(spark, odd_dir, tmp_path):
    with stopped_at("stay_summaries"):
        patient_review_run(spark, odd_dir, tmp_path)
    assert (tmp_path / "demographics").exists() and not (
        tmp_path / "stay_summaries"
    ).exists()
    before = snapshot_data_files(tmp_path)
    assert_same_rows(
        patient_review_run(spark, odd_dir, tmp_path), patient_review_run(spark, odd_dir)
    )
    assert {path.parent.name for path, _ in snapshot_data_files(tmp_path) ^ before} == {
        "stay_summaries",
        "index",
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/stay_summaries"),
        reports.stay_with_summary(spark, odd_dir),
    )
