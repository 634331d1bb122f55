"""Scaling of stay features and univariate screening against mortality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import finite, is_finite
from wardlens.functions.splits import is_binary, is_test, is_train, split_name
from wardlens.operators.correlation import pairwise_correlations
from wardlens.operators.estimates import bootstrap_auc
from wardlens.operators.metrics import evaluate, roc_points
from wardlens.operators.rows import split_by_flag, fill_missing_groups
from wardlens.operators.scaling import column_stats, scale_columns
from wardlens.plans.mortality.cohort import LABEL
from wardlens.session import checkpoint
from wardlens.sources.results import ResultStore
from wardlens.sources.schemas import CONTINUOUS_STAY_FEATURES, STAY_FEATURES
from wardlens.sources.tables import read_table

BEDSIDE_SCORES = ("shock_index", "lactate")
_CLASS_SIZES = ("n_positive", "n_negative")


def training_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training set min, max, mean and sample standard deviation of the 45 continuous features."""
    return column_stats(
        read_table(spark, data_dir, "adult_icu").where(is_train()),
        CONTINUOUS_STAY_FEATURES,
    )


def feature_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous feature's training statistics and its count of test values outside the training range."""
    train_df, test_df = split_by_flag(read_table(spark, data_dir, "adult_icu"))
    stats = checkpoint(column_stats(train_df, CONTINUOUS_STAY_FEATURES))
    out_of_range_counts = (
        test_df.unpivot([], list(CONTINUOUS_STAY_FEATURES), "feature", "value")
        .join(F.broadcast(stats), "feature")
        .where(
            is_finite("value")
            & ~F.col("value").between(F.col("min_value"), F.col("max_value"))
        )
        .groupBy("feature")
        .agg(F.count("*").alias("n_test_outside"))
    )
    return (
        stats.join(out_of_range_counts, "feature", "left")
        .fillna(0, ["n_test_outside"])
        .select(
            "feature",
            "n_values",
            "n_missing",
            "min_value",
            "max_value",
            "mean_value",
            "std_value",
            "n_test_outside",
        )
    )


def min_max_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale the continuous features of training and test stays using the training range, without clipping."""
    return _scale_stays(spark, data_dir, output_dir, "min_max")


def z_score_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the continuous features of training and test stays by the training mean and standard deviation."""
    return _scale_stays(spark, data_dir, output_dir, "z_score")


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw feature's exact AUC per split. Below 0.5, lower values are associated with mortality."""
    feature_values = (
        read_table(spark, data_dir, "adult_icu")
        .where(is_binary("train"))
        .select(
            "train",
            LABEL,
            F.posexplode(F.array(*STAY_FEATURES)).alias("place", "value"),
        )
    )
    aucs = evaluate(feature_values, ["place", "train"], LABEL, "value").select(
        F.lit(list(STAY_FEATURES))[F.col("place")].alias("feature"),
        split_name().alias("split"),
        *_CLASS_SIZES,
        "auc",
    )
    return fill_missing_groups(
        aucs, _CLASS_SIZES, feature=STAY_FEATURES, split=("train", "test")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations over the training stays where both features are present.

    Correlated features share their effect, so their weights and risk ranks cannot be interpreted independently.
    """
    train_df = read_table(spark, data_dir, "adult_icu").where(is_train())
    return pairwise_correlations(train_df, STAY_FEATURES).withColumnRenamed(
        "n_rows", "n_stays"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test ROC curves for the two baseline bedside scores: shock index and lactate."""
    return roc_points(
        _bedside_scores(spark, data_dir), "score", BEDSIDE_SCORES, LABEL, "value"
    )


def bedside_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of both curves returned by ``roc_curve``."""
    metrics = evaluate(_bedside_scores(spark, data_dir), ["score"], LABEL, "value")
    return fill_missing_groups(
        metrics.select("score", *_CLASS_SIZES, "auc"),
        _CLASS_SIZES,
        score=BEDSIDE_SCORES,
    )


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shock index's test AUC with a 95% confidence interval from 200 bootstrap resamples."""
    stays = _score_test_stays(spark, data_dir).where(F.col("sysbp_mean") > 0)
    return bootstrap_auc(stays, LABEL, "shock_index")


def _scale_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None, method: str
) -> DataFrame:
    """Scale the stays and save the training ``statistics`` so that ``scale_columns`` can apply them to new stays."""
    stays = read_table(spark, data_dir, "adult_icu")
    results = ResultStore.open(spark, output_dir, job="stay scaling", input=data_dir)
    stats = results.store(
        "statistics", column_stats(stays.where(is_train()), CONTINUOUS_STAY_FEATURES)
    )
    return scale_columns(stays.where(is_binary("train")), stats, method)


def _score_test_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    shock_index = F.try_divide(finite("heartrate_mean"), finite("sysbp_mean"))
    return (
        read_table(spark, data_dir, "adult_icu")
        .where(is_test())
        .withColumn("shock_index", shock_index)
    )


def _bedside_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_test_stays(spark, data_dir).unpivot(
        LABEL, list(BEDSIDE_SCORES), "score", "value"
    )
