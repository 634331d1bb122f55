"""End-to-end pipeline for the hypertension study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.plans.hypertension import regressions, sequences
from wardlens.plans.hypertension.features import (
    read_charts,
    read_labels,
    vital_feature_matrix,
)
from wardlens.session import run_concurrently
from wardlens.sources.results import ResultStore


def hypertension_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the five regressions and four networks, and return one row of test results per model.

    Rerunning with the same ``output_dir`` reuses every completed model, epoch and table.
    """
    charts = read_charts(spark, data_dir)
    labels = read_labels(spark, data_dir)
    results = ResultStore.open(spark, output_dir, job="hypertension", input=data_dir)
    regression_summary, lstm_summary = run_concurrently(
        spark,
        [
            lambda: regressions.report_regressions(
                vital_feature_matrix(spark, data_dir), results.folder("regression")
            ),
            sequences.SequenceStudy(charts, labels, results.folder("lstm")).report,
        ],
    )
    report = _select_summary_rows(
        regression_summary, "regression", "feature_set", regressions.CUTOFF
    ).union(_select_summary_rows(lstm_summary, "lstm", "vital", sequences.CUTOFF))
    return results.store("report", report)


def _select_summary_rows(
    summary: DataFrame, model_type: str, feature_set_col: str, cutoff: float
) -> DataFrame:
    return summary.select(
        F.lit(model_type).alias("model"),
        F.col(feature_set_col).alias("feature_set"),
        "n_train",
        "n_test",
        "n_positive",
        F.lit(cutoff).alias("cutoff"),
        "auc",
        "f1",
    )
