"""Column expressions for the predefined train/test split and binary labels. No random sampling is involved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLITS = ("train", "test", "neither")


def is_train(flag_col: str = "train") -> Column:
    """Return true for rows in the training split."""
    return F.col(flag_col) == 1


def is_test(flag_col: str = "train") -> Column:
    """Return true for rows in the test split."""
    return F.col(flag_col) == 0


def is_binary(column_name: str) -> Column:
    """Return true where a flag or label is 0 or 1, and false otherwise, including for nulls."""
    return F.col(column_name).isNotNull() & F.col(column_name).isin(0, 1)


def split_name(flag_col: str = "train") -> Column:
    """Map the split flag to 'train' for 1, 'test' for 0 and 'neither' for null or any other value."""
    return (
        F.when(is_train(flag_col), "train")
        .when(is_test(flag_col), "test")
        .otherwise("neither")
    )
