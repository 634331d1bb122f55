"""Exact binary classification metrics. Rows without a score or a 0/1 label are skipped.

Rows are first counted per distinct score, which keeps ties together. The counts are then processed in
range-partitioned blocks, so no curve or group has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.numeric import is_finite
from wardlens.functions.splits import is_binary
from wardlens.operators.ordering import (
    BLOCK_COLUMN,
    OrderedGroups,
    group_total,
    assign_range_blocks,
    next_value,
    position,
    running_sum,
)
from wardlens.session import create_local_dataframe

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")


def class_counts(
    scored_df: DataFrame, by: Sequence[str], label: str, score: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score, returning the score as ``threshold``."""
    return (
        scored_df.where(is_binary(label) & is_finite(score))
        .groupBy(*by, F.col(score).cast("double").alias("threshold"))
        .agg(
            F.sum(label).alias("positives"), F.sum(1 - F.col(label)).alias("negatives")
        )
    )


def confusion_metrics(
    predictions: DataFrame, by: Sequence[str], label: str, predicted: str = "predicted"
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``accuracy`` and positive-class ``f1`` from predicted labels."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts = [
        F.count_if((F.col(label) == y_true) & (F.col(predicted) == y_pred)).alias(name)
        for name, (y_true, y_pred) in outcomes.items()
    ]
    return (
        predictions.groupBy(*by)
        .agg(*counts)
        .withColumns({"accuracy": _accuracy(), "f1": _f1()})
    )


def evaluate(
    scored_df: DataFrame,
    by: Sequence[str],
    label: str,
    score: str = "probability",
    cutoff: float = 0.5,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, ``mean_score``, ``auc`` and confusion metrics at ``cutoff`` per group.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting
    as half. It is null if either class is missing. If ``by`` is empty, the result always has exactly one row.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    threshold = F.col("threshold")
    window = Window.partitionBy(BLOCK_COLUMN, *by).orderBy(threshold)
    negatives_below = (
        F.sum(negatives).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - negatives / 2
    )
    block_stats = (
        assign_range_blocks(class_counts(scored_df, by, label, score), by, [threshold])
        .withColumn("beaten", negatives_below)
        .groupBy(BLOCK_COLUMN, *by)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.sum(positives * F.col("beaten")).alias("wins"),
            F.sum((positives + negatives) * threshold).alias("score_sum"),
            F.sum(F.when(threshold > cutoff, positives)).alias("tp"),
            F.sum(F.when(threshold > cutoff, negatives)).alias("fp"),
        )
    )
    n_positive, n_negative, tp, fp = (
        F.coalesce(F.sum(name), F.lit(0))
        for name in ("positives", "negatives", "tp", "fp")
    )
    concordant_pairs = F.sum("wins") + _cross_block_concordant_pairs()
    group_metrics = block_stats.groupBy(*by).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        F.try_divide(F.sum("score_sum"), n_positive + n_negative).alias("mean_score"),
        F.try_divide(concordant_pairs, n_positive.cast("double") * n_negative).alias(
            "auc"
        ),
        tp.alias("tp"),
        fp.alias("fp"),
        (n_positive - tp).alias("fn"),
        (n_negative - fp).alias("tn"),
    )
    return group_metrics.withColumns({"accuracy": _accuracy(), "f1": _f1()})


def roc_points(
    scored_df: DataFrame,
    curve_col: str,
    names: Sequence[str],
    label: str,
    score: str = "probability",
    drop_intermediate: bool = True,
) -> DataFrame:
    """Compute the ROC curve for each of ``names`` in ``curve_col``, with ``point`` 0 at the origin.

    ``tp`` and ``fp`` count the rows at or above ``threshold``. ``drop_intermediate`` drops interior
    points whose step equals the next one, since they are collinear with the adjacent points.
    """
    counts = class_counts(scored_df, [curve_col], label, score)
    origins = create_local_dataframe(
        scored_df.sparkSession,
        [(name, None, 0, 0) for name in names],
        counts.schema.toNullable(),
    )
    negated_threshold = -F.col("threshold")
    points = OrderedGroups.of(
        counts.union(origins), [curve_col], [negated_threshold]
    ).add(
        tp=running_sum("positives"),
        fp=running_sum("negatives"),
        n_positive=group_total("positives"),
        n_negative=group_total("negatives"),
        next_positives=next_value("positives", negated_threshold),
        next_negatives=next_value("negatives", negated_threshold),
    )
    if drop_intermediate:
        is_start = F.expr("tp + fp = positives + negatives")
        is_same_step = F.expr(
            "positives <=> next_positives AND negatives <=> next_negatives"
        )
        points = points.where(is_start | ~is_same_step)
    return (
        points.add(place=position())
        .rows()
        .select(
            curve_col,
            (F.col("place") - 1).alias("point"),
            "threshold",
            "tp",
            "fp",
            F.try_divide("tp", "n_positive").alias("tpr"),
            F.try_divide("fp", "n_negative").alias("fpr"),
        )
    )


def cutoff_sweep(
    scored_df: DataFrame, group_col: str, label: str, score: str
) -> DataFrame:
    """Compute F1 with each distinct score as the cutoff, predicting 1 strictly above it.

    ``is_best`` marks the cutoff with the highest F1 in each group, choosing the lowest cutoff on ties.
    """
    cutoffs = (
        OrderedGroups.of(
            class_counts(scored_df, [group_col], label, score),
            [group_col],
            [F.desc("threshold")],
        )
        .add(
            tp=running_sum("positives"),
            fp=running_sum("negatives"),
            total=group_total("positives"),
        )
        .rows()
        .withColumns({"tp": F.expr("tp - positives"), "fp": F.expr("fp - negatives")})
        .select(
            group_col,
            F.col("threshold").alias("cutoff"),
            "tp",
            "fp",
            F.expr("total - tp").alias("fn"),
        )
        .withColumn("f1", _f1())
    )
    best_cutoffs = cutoffs.groupBy(group_col).agg(
        F.min(F.struct(-F.col("f1"), "cutoff"))["cutoff"].alias("best")
    )
    return (
        cutoffs.join(best_cutoffs, group_col)
        .withColumn("is_best", F.expr("cutoff = best"))
        .drop("best")
    )


def calibration_curve(
    scored_df: DataFrame, key: str, label: str, n_bins: int = 10
) -> DataFrame:
    """Return the row count, mean ``probability`` and positive count of each equal-frequency bin.

    Rows are binned by ascending probability, with ties broken by ``key``.
    """
    ordered = OrderedGroups.of(
        scored_df.select(key, label, "probability"), [], ["probability", key]
    )
    return (
        ordered.add(place=position(), n=group_total(F.lit(1)))
        .rows()
        .groupBy(F.expr(f"int(1 + {n_bins} * (place - 1) div n)").alias("bin"))
        .agg(
            F.count("*").alias("n_rows"),
            # Clamp the mean so that rounding error on equal probabilities cannot push it above the next bin's.
            F.least(
                F.greatest(F.avg("probability"), F.min("probability")),
                F.max("probability"),
            ).alias("mean_probability"),
            F.sum(label).alias("n_positive"),
        )
    )


def _cross_block_concordant_pairs() -> Column:
    """Count pairs of a positive and a negative from a lower block. Collects only one entry per partition."""
    blocks = F.sort_array(
        F.collect_list(F.struct(BLOCK_COLUMN, "positives", "negatives"))
    )

    def make_accumulator(concordant_pairs: Column, negatives_below: Column) -> Column:
        return F.struct(concordant_pairs.alias("wins"), negatives_below.alias("below"))

    def merge_block(acc: Column, block: Column) -> Column:
        return make_accumulator(
            acc.wins + block.positives * acc.below, acc.below + block.negatives
        )

    return F.aggregate(
        blocks, make_accumulator(F.lit(0.0), F.lit(0.0)), merge_block
    ).wins


def _accuracy() -> Column:
    return F.expr("try_divide(tp + tn, tp + fp + fn + tn)")


def _f1() -> Column:
    return F.expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)")
