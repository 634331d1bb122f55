"""Interpolated modified Kneser-Ney estimation (Chen and Goodman, 1998), implemented as joins of count tables.

With counts c, discounts D, context h and its lower-order context h', the model is::

    p(w | h) = (c(hw) - D(c(hw))) / c(h) + backoff(h) * p(w | h')

where ``backoff(h)`` is the probability mass discounted from h, and the lowest order backs off to a uniform
distribution. So ``log p(w | h) = log p(w | h') + log backoff(h) + lift(hw)``, where an unseen h or hw contributes
zero. Every n-gram of a text is also the context of the next token, so it gets a single *weight*: its lift plus its
log backoff. A text's log-likelihood is then the sum of the weights of its n-grams of all orders.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.ngrams import SHARED, NgramSpec, seen
from wardlens.llm.storage import Store, store

# Weights are quantised to integer multiples of this many nats, so sums do not depend on summation order.
WEIGHT_RESOLUTION = 2.0**-20
# Discounts for counts of 1, 2, and 3 or more, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModels:
    """Models over the same n-grams. ``weights`` has ``key``, its occurrence count ``seen``, and a column per model.

    Key 0, the empty n-gram, holds the base weight applied to every token.
    """

    ngrams: NgramSpec
    weights: DataFrame

    @property
    def names(self) -> list[str]:
        """The names of the per-model weight columns."""
        return [name for name in self.weights.columns if name not in ("key", "seen")]


def fit_kneser_ney(
    counts: Sequence[DataFrame],
    spec: NgramSpec,
    names: Sequence[str],
    materialise: Store,
    path: str | None = None,
) -> NgramModels:
    """Fit a model per count column in ``names`` and store them at ``path``. All use discounts from ``SHARED``."""
    spark = counts[0].sparkSession
    uniform_prob = 1 / (spec.n_ids + 1)
    base_weights = [F.lit(math.log(uniform_prob)).alias(name) for name in names]
    terms = [
        spark.range(1).select(
            F.col("id").alias("key"), F.lit(0).alias("seen"), *base_weights
        )
    ]
    lower_order = F.broadcast(
        spark.range(1).select("id", *(F.lit(uniform_prob) for _ in names))
    )

    # Each context and each suffix has at most one row per token id, which bounds the skew of both joins.
    for order, (table, discounts) in enumerate(
        zip(counts, _estimate_discounts(counts)), 1
    ):
        context, discount_cols = F.shiftright("key", spec.bits), {
            name: _discount(F.col(name), discounts) for name in names
        }
        sums = [
            F.sum(value).alias(f"{n}_{stat}")
            for n in names
            for stat, value in (("total", n), ("freed", discount_cols[n]))
        ]
        context_totals = materialise(table.groupBy(context.alias("context")).agg(*sums))
        lower_order = lower_order.toDF("suffix", *(f"{name}_shorter" for name in names))
        estimates = (
            table.join(context_totals, context == F.col("context"))
            .join(lower_order, spec.suffix(order - 1) == F.col("suffix"))
            .select(
                "key",
                F.col(seen(SHARED)).alias("seen"),
                *map(_probability_and_lift, names, discount_cols.values()),
            )
        )
        if order < spec.order:
            estimates = materialise(estimates)
            lower_order = estimates.select(
                "key", *(F.col(name)["probability"] for name in names)
            )
        terms += [
            context_totals.select(
                "context", F.lit(0), *(F.log(_backoff(name)) for name in names)
            )
        ]
        terms += [
            estimates.select("key", "seen", *(F.col(name)["lift"] for name in names))
        ]

    # Highest-order n-grams, by far the most numerous, are never contexts, so they have no backoff and skip the shuffle.
    sums = (
        reduce(DataFrame.union, terms[:-1])
        .groupBy("key")
        .agg(*(F.sum(c).alias(c) for c in ["seen", *names]))
    )
    quantised_weights = [
        F.rint(F.col(name) / WEIGHT_RESOLUTION).cast("int").alias(name)
        for name in names
    ]
    return NgramModels(
        spec,
        store(sums.union(terms[-1]).select("key", "seen", *quantised_weights), path),
    )


def compute_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Compute the three discounts from the number of n-grams with each count from 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        c - (c + 1) * base * counts_of_counts[c] / counts_of_counts[c - 1]
        for c in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _estimate_discounts(counts: Sequence[DataFrame]) -> list[tuple[float, ...]]:
    tagged = (
        table.select(F.lit(i).alias("table"), SHARED) for i, table in enumerate(counts)
    )
    histogram_df = (
        reduce(DataFrame.union, tagged)
        .where(F.col(SHARED) <= 4)
        .groupBy("table", SHARED)
        .count()
    )
    histogram = {(table, count): n for table, count, n in histogram_df.collect()}
    return [
        compute_discounts([histogram.get((i, count), 0) for count in (1, 2, 3, 4)])
        for i in range(len(counts))
    ]


def _discount(count: Column, discounts: Sequence[float]) -> Column:
    """Return the discount for ``count``, interpolating linearly for fractional counts."""
    discount = F.lit(discounts[2])
    for threshold, lower, upper in zip(
        (3, 2, 1), (discounts[1], discounts[0], 0.0), reversed(discounts)
    ):
        discount = F.when(
            count <= threshold, upper - (upper - lower) * (threshold - count)
        ).otherwise(discount)
    return discount


def _backoff(name: str) -> Column:
    """Return the backoff weight, which is 1 for a context that only other models have seen."""
    return F.coalesce(F.try_divide(f"{name}_freed", f"{name}_total"), F.lit(1.0))


def _probability_and_lift(name: str, cut: Column) -> Column:
    lower_order_prob = F.col(f"{name}_shorter")
    mass_ratio = F.coalesce(
        F.try_divide(F.col(name) - cut, F.col(f"{name}_freed") * lower_order_prob),
        F.lit(0.0),
    )
    probability = _backoff(name) * lower_order_prob * (1 + mass_ratio)
    return F.struct(
        probability.alias("probability"), F.log1p(mass_ratio).alias("lift")
    ).alias(name)
