"""Tests that skewed join keys are split across tasks when neither side can be broadcast.

AQE applies its skew join optimisation only to certain plan shapes, so these tests inspect the executed plans.
"""

import pyarrow.parquet as pq
import pytest

from wardlens.operators import joins
from wardlens.plans.bedside import extracts
from wardlens.plans.hypertension import features
from wardlens.plans.mortality import cohort
from wardlens.plans.review import reports, summaries
from wardlens.sources.schemas import TABLES

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "4",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Yield the Spark session with broadcast joins disabled and skew thresholds lowered."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    original_conf = {name: spark.conf.get(name, None) for name in LARGE_INPUT_CONF}
    for setting in LARGE_INPUT_CONF.items():
        spark.conf.set(*setting)
    yield spark
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture(scope="module")
def in_four_files(odd_dir, tmp_path_factory):
    """Split each edge-case table into four files. One patient, admission and stay each have a third of the rows."""
    data_dir = tmp_path_factory.mktemp("split")
    for table_name in TABLES:
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        (data_dir / f"{table_name}.parquet").mkdir()
        for part in range(4):
            pq.write_table(
                table[part::4], data_dir / f"{table_name}.parquet/{part}.parquet"
            )
    return data_dir


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (reports.subject_demographics, "subject_id"),
        (reports.titled_diagnoses, "icd9_code"),
        (summaries.stay_case_sheet, "hadm_id"),
        (extracts.first_day_vital_features, "subject_id"),
        (extracts.mortality_cohort_extract, "hadm_id"),
        (cohort.stays_with_notes, "icustay_id"),
        (features.labelled_readings, "hadm_id"),
        (features.readings_of_full_series, "hadm_id"),
        (features.z_score_by_item, "hadm_id"),
    ],
)
def test_hot_key_triggers_skew_join(as_if_large, in_four_files, capsys, job, key):
    result_df = job(as_if_large, in_four_files)
    result_df.collect()
    result_df.explain()
    assert f"Join(skew=true) [{key}#" in capsys.readouterr().out
