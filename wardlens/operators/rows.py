"""Helpers for filtering cohort rows and filling in missing report groups."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numeric import all_finite
from wardlens.functions.splits import is_binary, is_test, is_train
from wardlens.session import create_local_dataframe


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Keep rows where each named column equals the given value. The predicates are pushed down to the scan."""
    for name, value in values.items():
        df = df.where(F.col(name) == value)
    return df


def split_by_flag(
    df: DataFrame, flag_col: str = "train"
) -> tuple[DataFrame, DataFrame]:
    """Split into training (flag 1) and test (flag 0) sets. Rows with any other flag value are dropped."""
    return df.where(is_train(flag_col)), df.where(is_test(flag_col))


def drop_incomplete(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Keep rows with a finite value for every feature and a label of 0 or 1."""
    return df.where(is_binary(label) & all_finite(features))


def fill_missing_groups(
    report: DataFrame, zero_cols: Sequence[str], **groups: Sequence
) -> DataFrame:
    """Ensure an aggregated report has one row for each combination of the given key values.

    Added rows have 0 in ``zero_cols`` and null in the other non-key columns.
    """
    keys = list(groups)
    all_groups = create_local_dataframe(
        report.sparkSession, product(*groups.values()), report.select(keys).schema
    )
    aggs = [F.max(name).alias(name) for name in report.columns if name not in keys]
    return (
        report.unionByName(all_groups, allowMissingColumns=True)
        .groupBy(keys)
        .agg(*aggs)
        .fillna(0, list(zero_cols))
    )
