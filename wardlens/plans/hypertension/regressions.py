"""Five L2-regularised logistic regressions for hypertension: one per vital sign, and one on all four.

Each feature set has its own scaler and its own complete-case cohort (the admissions that have all its features).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import (
    all_finite,
    average_probabilities,
    sigmoid,
    threshold_label,
)
from wardlens.functions.splits import is_binary, is_test, is_train
from wardlens.models.logistic import (
    INTERCEPT,
    MODEL_SCHEMA,
    LinearModel,
    RegressionSpec,
    fit_logistic,
)
from wardlens.operators.metrics import CONFUSION_COUNTS, confusion_metrics
from wardlens.operators.ranking import rank_coefficients
from wardlens.plans.evaluation import store_evaluation
from wardlens.plans.hypertension.features import (
    FEATURE_SETS,
    LABEL,
    vital_feature_matrix,
)
from wardlens.session import checkpoint, create_local_dataframe
from wardlens.sources.results import ResultStore
from wardlens.sources.schemas import VITALS

STRENGTH = 3.0
CUTOFF = 0.4


def fit_regressions(matrix: DataFrame) -> dict[str, LinearModel]:
    """Fit all five regressions on the training rows of the feature matrix, sharing each pass over the data."""
    specs = {
        name: RegressionSpec(columns, columns, STRENGTH, is_train())
        for name, columns in FEATURE_SETS.items()
    }
    return fit_logistic(matrix, LABEL, specs)


def load_or_fit_regressions(
    matrix: DataFrame, results: ResultStore
) -> tuple[DataFrame, dict[str, LinearModel]]:
    """Return the stored ``features`` and ``models``, fitting the models only if they are not already saved."""
    matrix = results.store("features", matrix)
    rows = results.table(
        "models", lambda: _build_models_table(results.spark, fit_regressions(matrix))
    ).collect()
    return matrix, {
        name: LinearModel.from_rows([r for r in rows if r.feature_set == name])
        for name in FEATURE_SETS
    }


def report_regressions(matrix: DataFrame, results: ResultStore) -> DataFrame:
    """Write ``features``, ``models``, test ``predictions``, ``roc`` and ``metrics``; summarise each feature set."""
    spark = results.spark
    matrix, models = load_or_fit_regressions(matrix, results)
    predictions = results.store("predictions", _predict(matrix, models))
    fitted_names = [name for name, model in models.items() if model.is_fitted]
    metrics = store_evaluation(
        results, predictions, "feature_set", fitted_names, LABEL, CUTOFF
    )

    train_stats = [
        (name, model.n_train, model.iterations) for name, model in models.items()
    ]
    test_counts = predictions.groupBy("feature_set").agg(
        F.count("*").alias("n_test"), F.sum(LABEL).alias("n_positive")
    )
    return (
        create_local_dataframe(
            spark, train_stats, "feature_set string, n_train bigint, iterations int"
        )
        .join(test_counts, "feature_set", "left")
        .fillna(0, ["n_test", "n_positive"])
        .join(metrics.select("feature_set", "auc", "f1"), "feature_set", "left")
    )


def feature_set_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the five regressions by test AUC and by F1 at a cut-off of 0.4."""
    matrix = vital_feature_matrix(spark, data_dir)
    results = ResultStore.open(
        spark, output_dir, job="hypertension", input=data_dir
    ).folder("regression")
    return report_regressions(matrix, results).select(
        "feature_set", "n_train", "n_test", "auc", "f1", "iterations"
    )


def vital_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights and odds ratios of the five regressions on their scaled features."""
    weights = _fit_models_table(spark, data_dir).where(F.col("weight").isNotNull())
    return weights.select(
        "feature_set",
        "feature",
        "weight",
        F.exp("weight").alias("odds_ratio"),
        "n_train",
    )


def vital_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regression's training size, iterations, feature count, intercept and largest absolute weight."""
    is_intercept = F.col("feature") == INTERCEPT
    return (
        _fit_models_table(spark, data_dir)
        .groupBy("feature_set", "n_train", "iterations")
        .agg(
            F.count_if(~is_intercept).alias("n_features"),
            F.max(F.when(is_intercept, F.col("weight"))).alias("intercept"),
            F.max(F.when(~is_intercept, F.abs("weight"))).alias("max_abs_weight"),
        )
    )


def vital_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features with the most positive, most negative and nearest-zero weights in the all-vitals model."""
    weights = _fit_models_table(spark, data_dir).where(
        (F.col("feature_set") == "all") & (F.col("feature") != INTERCEPT)
    )
    return rank_coefficients(weights, "feature")


def regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regression's test-set probabilities and predicted labels at a cut-off of 0.4."""
    matrix = checkpoint(vital_feature_matrix(spark, data_dir))
    return _predict(matrix, fit_regressions(matrix)).dropna(subset="probability")


def regression_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regression's test F1 and confusion matrix counts."""
    counts = confusion_metrics(
        regression_predictions(spark, data_dir), ["feature_set"], LABEL
    )
    return counts.select("feature_set", *CONFUSION_COUNTS, "f1")


def regression_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the single-vital models' probabilities, so test admissions missing some vital signs are still scored."""
    matrix = checkpoint(vital_feature_matrix(spark, data_dir))
    models = fit_regressions(matrix)
    probability_cols = {
        f"p_{vital}": models[vital].probability() for vital in VITALS.values()
    }
    return (
        matrix.where(is_test() & is_binary(LABEL))
        .withColumns(probability_cols)
        .select(
            "hadm_id",
            LABEL,
            *probability_cols,
            average_probabilities(list(probability_cols)).alias("probability"),
        )
        .dropna(subset="probability")
    )


def _predict(matrix: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return one row per feature set and test admission in its cohort; scores are null for unfitted models."""

    def build_prediction(feature_set: str) -> Column:
        return F.struct(
            F.lit(feature_set).alias("feature_set"),
            all_finite(FEATURE_SETS[feature_set]).alias("complete"),
            sigmoid(models[feature_set].margin()).alias("probability"),
        )

    predicted = threshold_label(F.col("probability"), CUTOFF).alias("predicted")
    return (
        matrix.where(is_test() & is_binary(LABEL))
        .select("hadm_id", LABEL, F.inline(F.array(*map(build_prediction, models))))
        .where("complete")
        .select("feature_set", "hadm_id", LABEL, "probability", predicted)
    )


def _build_models_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    rows = [(name, *row) for name, model in models.items() for row in model.to_rows()]
    return create_local_dataframe(spark, rows, f"feature_set string, {MODEL_SCHEMA}")


def _fit_models_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_models_table(
        spark, fit_regressions(vital_feature_matrix(spark, data_dir))
    )
