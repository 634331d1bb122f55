"""Test-set evaluation tables written by every risk model job."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.splits import is_binary, is_test, is_train
from wardlens.operators.metrics import CONFUSION_COUNTS, evaluate, roc_points
from wardlens.operators.rows import fill_missing_groups
from wardlens.sources.results import ResultStore


def store_evaluation(
    results: ResultStore,
    predictions: DataFrame,
    model_col: str,
    model_names: Sequence[str],
    label_col: str,
    cutoff: float = 0.5,
    **extra_tables: Callable[[], DataFrame],
) -> DataFrame:
    """Write ``roc``, ``metrics`` and any ``extra_tables`` concurrently, and return the stored metrics.

    ``model_col`` identifies the model in ``predictions``; each of ``model_names`` gets a ROC curve and a metrics row.
    """

    def build_metrics() -> DataFrame:
        metrics = evaluate(predictions, [model_col], label_col, cutoff=cutoff)
        zero_cols = ["n_positive", "n_negative", *CONFUSION_COUNTS, "f1"]
        return fill_missing_groups(
            metrics, zero_cols, **{model_col: model_names}
        ).withColumn("cutoff", F.lit(cutoff))

    tables = results.tables(
        roc=lambda: roc_points(predictions, model_col, model_names, label_col),
        metrics=build_metrics,
        **extra_tables,
    )
    return tables["metrics"]


def row_counts(df: DataFrame, is_usable: Column) -> DataFrame:
    """Count training rows, test rows and dropped rows (unusable or in neither split)."""
    return df.select("train", is_usable.alias("usable")).agg(
        F.count_if(F.col("usable") & is_train()).alias("n_train"),
        F.count_if(F.col("usable") & is_test()).alias("n_test"),
        F.count_if(~(F.col("usable") & is_binary("train"))).alias("n_dropped"),
    )
