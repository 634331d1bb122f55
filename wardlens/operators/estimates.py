"""AUC estimation: bootstrap confidence interval, paired DeLong test, and single-pass bounded-error approximation."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numeric import all_finite, is_finite
from wardlens.functions.splits import is_binary
from wardlens.operators.metrics import class_counts, evaluate
from wardlens.operators.ordering import (
    OrderedGroups,
    group_total,
    position,
    running_sum,
)
from wardlens.operators.partitioning import get_parallelism, sketch_salt
from wardlens.session import checkpoint, create_local_dataframe
from wardlens.sources.results import work_table

SCORES_PER_STRETCH = 4096
QUANTILES_PER_CLASS = 400
# A KLL sketch of this size has a rank error of at most about 0.07% (99% confidence).
QUANTILE_SKETCH_SIZE = 4096
# A smaller standard error is floating-point noise: both scores rank the rows alike, so the test is skipped.
MIN_STD_ERROR = 1e-9

_COMPARISON_SCHEMA = (
    "model_a string, model_b string, n_positive bigint, n_negative bigint, "
    "auc_a double, auc_b double, std_error double, p_value double"
)


def bootstrap_auc(
    scored_df: DataFrame,
    label: str,
    score: str,
    n_resamples: int = 200,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return one row with class counts, the exact ``auc`` and its percentile interval (``auc_low``, ``auc_high``).

    Uses the Poisson bootstrap, which gives each row a Poisson(1) weight, so no task needs the whole
    sample. Scores are sorted once and split into chunks by rank. Each chunk draws all resamples from
    its own seed, so the interval does not depend on partitioning.
    """

    def resample_chunk(key: tuple, chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("threshold")
        rng = np.random.default_rng([seed, key[0].as_py()])
        # Resample 0 is the original sample.
        positives, negatives = (
            np.vstack([counts, rng.poisson(counts, (n_resamples, len(counts)))])
            for counts in (chunk["positives"].to_numpy(), chunk["negatives"].to_numpy())
        )
        return pa.table(
            {
                "resample": np.arange(n_resamples + 1),
                "stretch": np.full(n_resamples + 1, key[0].as_py()),
                "positives": positives.sum(axis=1),
                "negatives": negatives.sum(axis=1),
                "wins": (positives * (negatives.cumsum(axis=1) - negatives / 2)).sum(
                    axis=1
                ),
            }
        )

    chunk_stats = (
        OrderedGroups.of(class_counts(scored_df, [], label, score), [], ["threshold"])
        .add(place=position())
        .rows()
        .withColumn("stretch", F.floor(F.col("place") / SCORES_PER_STRETCH))
        .repartition(get_parallelism(scored_df), "stretch")
        .groupBy("stretch")
        .applyInArrow(
            resample_chunk,
            "resample long, stretch long, positives long, negatives long, wins double",
        )
    )
    resample_aucs = (
        OrderedGroups.of(checkpoint(chunk_stats), ["resample"], ["stretch"])
        .add(negatives_so_far=running_sum("negatives"))
        .rows()
        .groupBy("resample")
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.expr(
                "sum(wins + double(positives) * (negatives_so_far - negatives))"
            ).alias("wins"),
        )
        .withColumn("auc", F.expr("try_divide(wins, double(n_positive) * n_negative)"))
    )
    is_original = F.col("resample") == 0
    tail_prob = (1 - level) / 2
    return resample_aucs.agg(
        *(
            F.coalesce(F.max(F.when(is_original, F.col(n))), F.lit(0)).alias(n)
            for n in ("n_positive", "n_negative")
        ),
        F.max(F.when(is_original, F.col("auc"))).alias("auc"),
        F.percentile(F.when(~is_original, F.col("auc")), tail_prob).alias("auc_low"),
        F.percentile(F.when(~is_original, F.col("auc")), 1 - tail_prob).alias(
            "auc_high"
        ),
    )


def compare_aucs(
    scored_df: DataFrame, key: str, label: str, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compare the AUCs of each pair of score columns on the same rows, using a two-sided DeLong test.

    A row's placement value is the fraction of the opposite class it is correctly ranked against, with ties
    counting as half. The AUC is the mean placement in either class, and the variance of an AUC difference is
    derived from the variances of the placement differences (DeLong, DeLong and Clarke-Pearson, 1988). AUCs are
    null if either class is missing, and ``std_error`` is null if either class has fewer than two rows.
    """
    models = sorted({model for pair in pairs for model in pair})
    valid_df = scored_df.where(is_binary(label) & all_finite(models))
    long_df = work_table(valid_df.unpivot([key, label], models, "model", "threshold"))
    counts = OrderedGroups.of(
        class_counts(long_df, ["model"], label, "threshold"), ["model"], ["threshold"]
    ).add(
        positives_up_to=running_sum("positives"),
        negatives_up_to=running_sum("negatives"),
        n_positive=group_total("positives"),
        n_negative=group_total("negatives"),
    )
    positive_placement = F.expr(
        "try_divide(negatives_up_to - negatives / 2, n_negative)"
    )
    negative_placement = F.expr(
        "1 - try_divide(positives_up_to - positives / 2, n_positive)"
    )
    variance_exprs = [
        (F.var_samp(F.col(a) - F.col(b)) / F.count("*")).alias(f"{a} - {b}")
        for a, b in pairs
    ]
    class_stats = (
        long_df.join(work_table(counts.rows()), ["model", "threshold"])
        .groupBy(key, label)
        .pivot("model", models)
        .agg(
            F.first(
                F.when(F.col(label) == 1, positive_placement).otherwise(
                    negative_placement
                )
            )
        )
        .groupBy(label)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.avg(model).alias(model) for model in models),
            *variance_exprs,
        )
    )
    stats_by_label = {row[label]: row.asDict() for row in class_stats.collect()}
    positives = stats_by_label.get(1, {"n_rows": 0})
    negatives = stats_by_label.get(0, {"n_rows": 0})

    def compare_pair(a: str, b: str) -> tuple:
        variances = [stats.get(f"{a} - {b}") for stats in (positives, negatives)]
        aucs = [*map(positives.get, (a, b))]
        std_error = None if None in variances else math.sqrt(sum(variances))
        is_testable = std_error is not None and std_error >= MIN_STD_ERROR
        p_value = (
            math.erfc(abs(aucs[0] - aucs[1]) / std_error / math.sqrt(2))
            if is_testable
            else None
        )
        return a, b, positives["n_rows"], negatives["n_rows"], *aucs, std_error, p_value

    return create_local_dataframe(
        scored_df.sparkSession,
        [compare_pair(*pair) for pair in pairs],
        _COMPARISON_SCHEMA,
    )


def approx_auc(
    scored_df: DataFrame, group_col: str, label: str, score: str
) -> DataFrame:
    """Return exact class counts and an ``auc`` accurate to 0.004 per group, shuffling only quantile sketches.

    Each class is approximated by evenly spaced quantiles. Regardless of values and ties, its CDF error is
    at most half the quantile spacing plus the sketch's rank error, and the AUC error is at most the sum of
    the two classes' errors. The sketches are randomised, so the last digits vary between runs.
    """
    ranks = ", ".join(
        f"{(i + 0.5) / QUANTILES_PER_CLASS}D" for i in range(QUANTILES_PER_CLASS)
    )
    class_quantiles = checkpoint(
        scored_df.where(is_binary(label) & is_finite(score))
        .select(group_col, label, F.col(score).cast("double"), sketch_salt())
        .groupBy(group_col, label, "lane")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double(score, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(group_col, label)
        .agg(
            F.sum("n").alias("n"),
            F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            group_col,
            label,
            "n",
            F.expr(
                f"kll_sketch_get_quantile_double(sketch, array({ranks})) AS quantiles"
            ),
        )
    )
    class_sizes = class_quantiles.groupBy(group_col).agg(
        F.sum(F.col("n") * F.col(label)).alias("n_positive"),
        F.sum(F.col("n") * (1 - F.col(label))).alias("n_negative"),
    )
    quantile_scores = class_quantiles.select(
        group_col, label, F.explode("quantiles").alias(score)
    )
    return class_sizes.join(
        evaluate(quantile_scores, [group_col], label, score).select(group_col, "auc"),
        group_col,
    )
