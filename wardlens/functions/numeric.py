"""Column expressions for missing values and probabilities. Null, NaN and infinity all count as missing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_SCALE = float(2**30)


def quoted(name: str) -> str:
    """Quote a column name for SQL. Expressions over dozens of columns are much faster to build as SQL strings."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column | str) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def all_finite(column_names: Sequence[str]) -> Column:
    """Return whether all given columns are finite; never null. ``0 * x`` equals 0 only for finite ``x``."""
    return F.expr(" AND ".join(f"0D * {quoted(name)} <=> 0D" for name in column_names))


def pushdown_barrier(**columns: Column) -> Column:
    """Project the given expressions while blocking predicate pushdown through them.

    Spark infers a variant of a pushed-down filter for every subset of the cast or aliased columns.
    With dozens of model features, this exhausts memory before the job starts.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def count_missing(column_names: Sequence[str]) -> Column:
    """Count the missing values per row across the given columns."""
    return F.expr(
        " + ".join(
            f"if(abs({quoted(name)}) < double('inf'), 0, 1)" for name in column_names
        )
    )


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability. Extreme values saturate at 0 or 1."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute cross-entropy in nats. Using log-odds keeps the loss finite for confident misclassifications."""
    return (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )


def threshold_label(score: Column, threshold: Column | float = 0.5) -> Column:
    """Return 1 for scores strictly above the threshold, 0 for scores at or below it, and null for null scores."""
    return (score > threshold).cast("int")


def count_present(column_names: Sequence[str]) -> Column:
    """Count the non-null values per row across the given columns."""
    return sum(F.col(name).isNotNull().cast("int") for name in column_names)


def average_probabilities(column_names: Sequence[str]) -> Column:
    """Return the unweighted mean of each row's non-null probabilities, or null if all are null."""
    return F.try_divide(
        sum(F.coalesce(name, F.lit(0.0)) for name in column_names),
        count_present(column_names),
    )


def deterministic_sum(value: Column) -> Column:
    """Compute a sum that is independent of row order, so equal inputs give identical results.

    Values are rounded to multiples of 2**-30, which double-precision arithmetic sums exactly up to 2**23.
    """
    return F.sum(F.rint(value * _SUM_SCALE)) / _SUM_SCALE
