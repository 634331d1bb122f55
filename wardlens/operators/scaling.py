"""Feature scaling using statistics fitted on the training set and stored as a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.numeric import finite, quoted
from wardlens.operators.rows import fill_missing_groups
from wardlens.operators.series import value_summary
from wardlens.sources.schemas import require_columns

# Each method maps x to (x - origin) / unit. Values are (origin, unit) SQL expressions over a statistics table.
METHODS = {
    "min_max": ("min_value", "max_value - min_value"),
    "z_score": ("mean_value", "std_value"),
}


def value_stats(readings: DataFrame, key: str) -> DataFrame:
    """Compute counts, min, max, mean and sample standard deviation of ``valuenum`` per key."""
    stats = readings.groupBy(key).agg(
        *value_summary(),
        F.stddev_samp(finite("valuenum")).alias("std_value"),
        F.count_if(finite("valuenum").isNull()).alias("n_missing"),
    )
    return stats.withColumn("std_value", _zero_if_constant(F.col("std_value")))


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``value_stats`` for the given columns in a single pass, returning one row per ``feature``."""
    stats = value_stats(df.unpivot([], list(columns), "feature", "valuenum"), "feature")
    return fill_missing_groups(stats, ["n_values", "n_missing"], feature=columns)


def pool_stats(parts: DataFrame, key: str) -> DataFrame:
    """Merge a small number of partial ``value_stats`` rows per key into overall statistics."""
    n, mean = F.col("n_values"), F.col("mean_value")
    key_window = Window.partitionBy(key)
    pooled_mean = F.try_divide(
        F.sum(n * mean).over(key_window), F.sum(n).over(key_window)
    )
    ss_within = F.coalesce((n - 1) * F.col("std_value") ** 2, F.lit(0.0))
    ss_between = n * (mean - F.col("pooled_mean")) ** 2
    pooled_stats = (
        parts.withColumn("pooled_mean", pooled_mean)
        .groupBy(key)
        .agg(
            F.sum(n).alias("n_values"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.first("pooled_mean").alias("mean_value"),
            F.sqrt(F.try_divide(F.sum(ss_within + ss_between), F.sum(n) - 1)).alias(
                "std_value"
            ),
        )
    )
    return pooled_stats.withColumn("std_value", _zero_if_constant(F.col("std_value")))


def scale_columns(
    df: DataFrame, stats: DataFrame, method: str = "min_max"
) -> DataFrame:
    """Scale the columns listed in a ``column_stats`` table without clipping, leaving other columns unchanged.

    Missing values become null, as do all values of a column that was constant in the training set.
    """
    scaling_params = _select_scaling_params(stats, "feature", method).take(
        len(df.columns) + 1
    )
    require_columns(
        df.columns, [params.feature for params in scaling_params], "The table to scale"
    )

    def scale_feature(
        feature: str, offset: float | None, scale: float | None
    ) -> Column:
        if not scale:
            return F.lit(None).cast("double")
        x = quoted(feature)
        return F.expr(
            f"if(abs({x}) < double('inf'), ({x} - double('{offset}')) / double('{scale}'), null)"
        )

    return df.withColumns(
        {params.feature: scale_feature(*params) for params in scaling_params}
    )


def scale_by_key(
    readings: DataFrame, stats: DataFrame, key: str, method: str = "z_score"
) -> DataFrame:
    """Add a ``scaled`` column with ``valuenum`` scaled by its key's ``value_stats``, or null where undefined."""
    scaled = F.try_divide(finite("valuenum") - F.col("origin"), "unit")
    joined_df = readings.join(_select_scaling_params(stats, key, method), key, "left")
    return joined_df.select(*readings.columns, scaled.alias("scaled"))


def _select_scaling_params(stats: DataFrame, key: str, method: str) -> DataFrame:
    if method not in METHODS:
        raise ValueError(
            f"Unknown scaling method {method!r}; choose from {', '.join(METHODS)}"
        )
    offset, scale = METHODS[method]
    return stats.select(
        key, F.expr(offset).alias("origin"), F.expr(scale).alias("unit")
    )


def _zero_if_constant(stddev: Column) -> Column:
    """Set the standard deviation to 0 when all values are equal.

    Merging partial means can leave a rounding error of around 1e-17, which would inflate z-scores.
    """
    is_constant = (F.col("n_values") > 1) & (F.col("min_value") == F.col("max_value"))
    return F.when(is_constant, 0.0).otherwise(stddev)
