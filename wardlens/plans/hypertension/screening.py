"""Score admissions in the bedside records with the study's all-vitals regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import all_finite, count_present, threshold_label
from wardlens.functions.splits import is_binary, is_train
from wardlens.operators.series import item_features
from wardlens.plans.bedside.extracts import read_coded_labels, read_vital_series
from wardlens.plans.evaluation import store_evaluation
from wardlens.plans.hypertension.features import FEATURES, LABEL, vital_feature_matrix
from wardlens.plans.hypertension.regressions import CUTOFF, load_or_fit_regressions
from wardlens.sources.results import ResultStore
from wardlens.sources.schemas import VITALS
from wardlens.sources.tables import read_table


def hypertension_records_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every admission with the stored regression, and add its diagnosis-based label as ``coded``.

    The score is null if a vital sign is missing. Writes ``scores``, plus ``roc`` and ``metrics`` evaluated against
    ``coded`` on the admissions not used in training. If ``output_dir`` already holds the model from a
    hypertension study run, it is reused without refitting.
    """
    study_results = ResultStore.open(
        spark, output_dir, job="hypertension", input=data_dir
    )
    matrix, models = load_or_fit_regressions(
        vital_feature_matrix(spark, data_dir), study_results.folder("regression")
    )
    train_admissions = matrix.where(
        is_train() & is_binary(LABEL) & all_finite(FEATURES)
    )
    scored = item_features(
        read_vital_series(spark, data_dir), "hadm_id", VITALS
    ).select(
        "hadm_id",
        count_present([f"{vital}_mean" for vital in VITALS.values()]).alias("n_vitals"),
        models["all"].probability().alias("probability"),
    )
    screened = (
        read_table(spark, data_dir, "admissions")
        .select("hadm_id")
        .join(
            scored.withColumn(
                "predicted", threshold_label(F.col("probability"), CUTOFF)
            ),
            "hadm_id",
            "left",
        )
        .join(
            read_coded_labels(spark, data_dir).select(
                "hadm_id", F.col(LABEL).alias("coded")
            ),
            "hadm_id",
            "left",
        )
        .join(
            train_admissions.select("hadm_id", F.lit(True).alias("in_training")),
            "hadm_id",
            "left",
        )
        .fillna({"n_vitals": 0, "in_training": False})
    )
    results = study_results.folder("screen")
    scores = results.store("scores", screened)
    holdout_scores = scores.where(~F.col("in_training")).withColumn(
        "model", F.lit("all")
    )
    store_evaluation(results, holdout_scores, "model", ["all"], "coded", CUTOFF)
    return scores
