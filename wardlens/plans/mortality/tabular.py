"""The stay model: L2-regularised logistic regression of mortality on 57 features, 45 of them min-max scaled."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import (
    all_finite,
    count_missing,
    log_loss,
    pushdown_barrier,
    sigmoid,
    threshold_label,
)
from wardlens.functions.splits import is_binary, is_test, is_train, split_name
from wardlens.models.logistic import (
    INTERCEPT,
    LinearModel,
    RegressionSpec,
    fit_logistic,
)
from wardlens.operators.metrics import (
    CONFUSION_COUNTS,
    calibration_curve,
    confusion_metrics,
    evaluate,
)
from wardlens.operators.ranking import select_best_by_score, rank_coefficients
from wardlens.operators.rows import drop_incomplete, fill_missing_groups
from wardlens.plans.evaluation import row_counts, store_evaluation
from wardlens.plans.mortality.cohort import LABEL
from wardlens.session import checkpoint
from wardlens.sources.results import ResultStore
from wardlens.sources.schemas import (
    ADMISSION_TYPE_FLAGS,
    CONTINUOUS_STAY_FEATURES,
    ETHNICITY_FLAGS,
    STAY_FEATURES,
)
from wardlens.sources.tables import read_table

STRENGTH = 1.0
CANDIDATE_STRENGTHS = (0.1, 1.0, 3.0, 10.0)
SUBGROUPS = (*ETHNICITY_FLAGS, *ADMISSION_TYPE_FLAGS)


def fit_stay_model(stays: DataFrame) -> LinearModel:
    """Fit the scaler and model weights on the usable training stays."""
    return fit_logistic(
        stays, LABEL, {"stay": _build_regression(STRENGTH, is_train())}
    )["stay"]


def load_or_fit_stay_model(stays: DataFrame, results: ResultStore) -> LinearModel:
    """Load the model from ``results``, fitting and saving it first if it is missing."""
    model_table = results.table(
        "model", lambda: fit_stay_model(stays).to_table(results.spark)
    )
    return LinearModel.from_table(model_table, stays.columns)


def score_stays(stays: DataFrame, weights: DataFrame) -> DataFrame:
    """Score every stay with a saved or supplied table of ``feature`` and ``weight``.

    ``n_missing`` counts a stay's missing features; ``probability`` and ``predicted`` are null if there are any.
    """
    model = LinearModel.from_table(weights, stays.columns)
    scored = stays.select(
        "icustay_id",
        pushdown_barrier(
            n_missing=count_missing(list(model.weights)), margin=model.margin()
        ),
    )
    margin = F.when(F.col("n_missing") == 0, F.col("margin"))
    return scored.withColumns(
        {"probability": sigmoid(margin), "predicted": threshold_label(margin, 0)}
    ).drop("margin")


def score_usable_stays(stays: DataFrame, model: LinearModel) -> DataFrame:
    """Return the usable stays with a ``probability`` column, or no rows if the model is not fitted."""
    valid_df = drop_incomplete(stays, STAY_FEATURES, LABEL).where(
        F.lit(model.is_fitted)
    )
    return valid_df.select("*", pushdown_barrier(probability=sigmoid(model.margin())))


def report_stay_model(
    stays: DataFrame, model: LinearModel, results: ResultStore
) -> DataFrame:
    """Save the test ``predictions``, ``roc``, ``metrics``, ``ranking`` and ``row_counts``; return the predictions."""
    predicted = threshold_label(F.col("probability")).alias("predicted")
    scored = score_usable_stays(stays.where(is_test()), model)
    predictions = results.store(
        "predictions", scored.select("icustay_id", LABEL, "probability", predicted)
    )
    store_evaluation(
        results,
        predictions.withColumn("model", F.lit("tabular")),
        "model",
        ["tabular"],
        LABEL,
        ranking=lambda: _rank_features(model.to_table(results.spark)),
        row_counts=lambda: row_counts(
            stays, is_binary(LABEL) & all_finite(STAY_FEATURES)
        ),
    )
    return predictions


def tabular_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the stay model, save it with its evaluation, and return each usable test stay's mortality risk."""
    stays = read_table(spark, data_dir, "adult_icu")
    results = ResultStore.open(
        spark, output_dir, job="mortality", input=data_dir
    ).folder("tabular")
    return report_stay_model(stays, load_or_fit_stay_model(stays, results), results)


def stay_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the stay model and return the table of weights and scaling ranges that ``score_stays`` expects."""
    return fit_stay_model(read_table(spark, data_dir, "adult_icu")).to_table(spark)


def tabular_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stay model's weights on the scaled features, their odds ratios, and the iteration count."""
    weights = stay_model_table(spark, data_dir).where(F.col("weight").isNotNull())
    return weights.select(
        "feature",
        "weight",
        F.exp("weight").alias("odds_ratio"),
        "n_train",
        "iterations",
    )


def risk_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features that most increase, most decrease and least affect predicted mortality risk."""
    return _rank_features(stay_model_table(spark, data_dir))


def stay_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stay model's probability and predicted class for every stay, including unlabelled ones."""
    stays = read_table(spark, data_dir, "adult_icu")
    return score_stays(stays, fit_stay_model(stays).to_table(spark))


def stay_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stay model's training and test accuracy. A gap between them indicates overfitting."""
    stays = read_table(spark, data_dir, "adult_icu")
    predictions = score_usable_stays(
        stays.where(is_binary("train")), fit_stay_model(stays)
    ).select(
        split_name().alias("split"),
        LABEL,
        threshold_label(F.col("probability")).alias("predicted"),
    )
    return confusion_metrics(predictions, ["split"], LABEL).select(
        "split", *CONFUSION_COUNTS, "accuracy"
    )


def subgroup_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stay count, deaths, mean risk and AUC per ethnic group and admission type, using a single stay model."""
    stays = read_table(spark, data_dir, "adult_icu")
    model = fit_stay_model(stays)
    subgroup_scores = (
        score_usable_stays(stays.where(is_test()), model)
        .unpivot([LABEL, "probability"], list(SUBGROUPS), "subgroup", "flag")
        .where(F.col("flag") == 1)
    )
    report = evaluate(subgroup_scores, ["subgroup"], LABEL).select(
        "subgroup",
        (F.col("n_positive") + F.col("n_negative")).alias("n_stays"),
        F.col("n_positive").alias("n_deaths"),
        F.col("mean_score").alias("mean_probability"),
        "auc",
    )
    return fill_missing_groups(
        report, ["n_stays", "n_deaths"], subgroup=SUBGROUPS if model.is_fitted else ()
    )


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed mortality of the test stays by ascending decile of predicted risk."""
    stays = read_table(spark, data_dir, "adult_icu")
    scored = score_usable_stays(stays.where(is_test()), fit_stay_model(stays))
    return calibration_curve(scored, "icustay_id", LABEL).toDF(
        "decile", "n_stays", "mean_probability", "n_deaths"
    )


def regularisation_cross_validation(
    spark: SparkSession,
    data_dir: str,
    strengths: Sequence[float] = CANDIDATE_STRENGTHS,
    n_folds: int = 3,
) -> DataFrame:
    """Cross-validate the stay model on the training stays and return held-out log-loss per ``c`` and fold.

    Each fit learns its own scaler, and all fits share their passes over the data. ``is_best`` marks the
    regularisation parameter ``c`` with the lowest mean loss; ties go to the smallest ``c``.
    """
    strengths, folds = [float(c) for c in strengths], range(n_folds)
    fold = F.pmod("icustay_id", n_folds).cast("int")
    stays = read_table(spark, data_dir, "adult_icu").where(is_train())
    models = fit_logistic(
        stays,
        LABEL,
        {(c, k): _build_regression(c, fold != k) for c, k in product(strengths, folds)},
    )

    def build_out_of_fold_margin(c: float) -> Column:
        margins = F.coalesce(*(F.when(fold == k, models[c, k].margin()) for k in folds))
        return F.struct(F.lit(c).alias("c"), margins.alias("margin"))

    losses = (
        drop_incomplete(stays, STAY_FEATURES, LABEL)
        .select(
            fold.alias("fold"),
            LABEL,
            F.inline(F.array(*map(build_out_of_fold_margin, strengths))),
        )
        .groupBy("c", "fold")
        .agg(
            F.count("*").alias("n_stays"),
            F.avg(log_loss(F.col("margin"), F.col(LABEL))).alias("log_loss"),
        )
    )
    losses = checkpoint(
        fill_missing_groups(losses, ["n_stays"], c=strengths, fold=folds)
    )
    cv_scores = losses.groupBy("c").agg((-F.avg("log_loss")).alias("merit")).dropna()
    best_c = select_best_by_score(cv_scores, "merit", "c").select(
        "c", F.lit(True).alias("is_best")
    )
    return losses.join(best_c, "c", "left").fillna(False, ["is_best"])


def _build_regression(strength: float, row_filter: Column) -> RegressionSpec:
    return RegressionSpec(STAY_FEATURES, CONTINUOUS_STAY_FEATURES, strength, row_filter)


def _rank_features(weights: DataFrame) -> DataFrame:
    return rank_coefficients(weights.where(F.col("feature") != INTERCEPT), "feature")
