"""L1 logistic regression on unit-length document vectors, for any number of documents and terms.

The objective is ``strength * summed log-loss + summed absolute weights``, with an unpenalised intercept. Documents are
partitioned into *tiles* and terms into *groups*, both of bounded size, and the weights are kept in a DataFrame. In each
pass, every *bundle* of a few tiles is joined with the weights of its terms and computes partial sums of their
derivatives, which are then aggregated per group. Even a term that occurs in every document therefore costs only three
numbers per bundle, and the driver collects just one row of metrics per pass, which it uses to choose the next step.

Most weights are 0: at the optimum, this holds for every term whose gradient of ``strength * summed log-loss`` is
below 1 in magnitude. Each pass therefore screens all terms by gradient. While there is a single group and the active
set fits in one *block*, the solver takes Newton steps, which need the fewest passes. Otherwise it takes quasi-Newton
steps, which need no Hessian: a pass then costs a few operations per entry, however many weights are non-zero.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.models import sparse_blocks, sparse_newton, sparse_quasi_newton
from wardlens.models.sparse_blocks import (
    POSITION_BITS,
    PARTIAL_SUMS_SCHEMA,
    TILE_SCHEMA,
    WEIGHTS_SCHEMA,
    Derivatives,
)
from wardlens.models.sparse_quasi_newton import OptimizerState
from wardlens.operators.partitioning import get_parallelism, repartition_by_group
from wardlens.operators.terms import Vocabulary
from wardlens.session import create_local_dataframe
from wardlens.sources.results import ResultStore

MAX_ITERATIONS = 5000
# The fit has converged once every gradient component is within this tolerance of its optimality condition.
SLOPE_TOLERANCE = 0.01

# These limits bound per-task memory. None of them affects the optimum.
PARCELLED_ENTRIES = 250_000
ENTRIES_PER_TILE = 2_000_000
TILE_DOCUMENTS = 20_000
TILES_PER_BUNDLE = 8
GROUP_TERMS = 12_288
BLOCK_TERMS = 512
FIRST_ACTIVE_TERMS = 256
REPORTS_PER_TASK = 32
_MIN_ENTRIES_PER_TASK = 50_000
_BACKTRACK_FACTOR = 0.3
# Relative change in the objective that may be due to rounding error.
_ROUNDOFF_TOLERANCE = 1e-13


class ConvergenceError(RuntimeError):
    """Raised when a fit fails to converge and therefore produces no model."""


@dataclass(frozen=True)
class SparseFit:
    """A fitted model with the non-zero ``weight`` per ``term``. The intercept is None if training lacked a class."""

    weights: DataFrame
    intercept: float | None
    iterations: int = 0


@dataclass(frozen=True)
class SparseRegression:
    """L1 logistic regression on TF-IDF document vectors.

    ``counts`` is a stored ``term_counts`` table with key and label columns. ``terms`` is a stored table with each
    ``term``'s ``idf``, ``doc_freq`` and per-class document counts (``n_positive`` and ``n_negative``).
    """

    counts: DataFrame
    terms: DataFrame
    key: str
    label: str
    n_positive: int
    n_negative: int
    strength: float = 1.0

    def fit(self, progress: ResultStore) -> SparseFit:
        """Fit the model, checkpointing each pass in ``progress``. An interrupted fit resumes from the last checkpoint.

        Raises ``ConvergenceError`` if the solver runs out of iterations or stops making progress.
        """
        if not (self.n_positive and self.n_negative):
            return SparseFit(
                create_local_dataframe(
                    progress.spark, [], "term string, weight double"
                ),
                None,
            )
        # No entry exceeds 1, so a term's gradient is bounded by its larger per-class document count: rare terms stay 0.
        is_candidate = self.strength * F.greatest("n_positive", "n_negative") > 1
        n_candidates, n_entries = self.terms.agg(
            F.count_if(is_candidate), F.sum("doc_freq")
        ).first()
        n_groups = max(1, math.ceil(n_candidates / GROUP_TERMS))
        indexed_terms = progress.store(
            "ids", _assign_grouped_term_ids(self.terms.where(is_candidate), n_groups)
        )
        n_tiles = self._tile_count(n_entries or 0)
        vocabulary = Vocabulary(
            indexed_terms.unionByName(
                self.terms.where(~is_candidate), allowMissingColumns=True
            )
        )
        tiles = progress.table(
            "packed_tiles", partial(self._tiles, vocabulary, n_tiles)
        )
        passes = _PassRunner(
            _TileBundles.of(tiles, n_tiles), n_groups, self.strength, progress
        )
        initial_weights = create_local_dataframe(
            progress.spark,
            [(0, 0, math.log(self.n_positive / self.n_negative))],
            WEIGHTS_SCHEMA,
        )
        try:
            weights = (
                _solve_newton(passes, initial_weights)
                if n_groups == 1
                else _solve_quasi_newton(passes, initial_weights)
            )
        finally:
            passes.bundles.unpersist()
        nonzero_weights = indexed_terms.join(
            weights.where(F.col("weight") != 0), "id"
        ).select("term", "weight")
        return SparseFit(
            nonzero_weights,
            weights.where("id = 0").select("weight").first()[0],
            passes.count,
        )

    def _tile_count(self, n_entries: int) -> int:
        lower_bounds = [
            n_entries / ENTRIES_PER_TILE,
            (self.n_positive + self.n_negative) / TILE_DOCUMENTS,
        ]
        return max(
            min(get_parallelism(self.terms), n_entries // _MIN_ENTRIES_PER_TASK),
            *map(math.ceil, lower_bounds),
        )

    def _tiles(self, vocabulary: Vocabulary, n_tiles: int) -> DataFrame:
        counts = self.counts.select(self.key, self.label, "term", "term_count").toDF(
            "key", "label", "term", "count"
        )
        tile_id = F.pmod(F.xxhash64("key"), n_tiles).cast("int")
        tfidf = F.col("count") * F.col("idf")
        entries = vocabulary.attach(counts, ["idf", "id"], how="left", stored=True)
        entries = entries.select(
            tile_id.alias("tile"), "key", "label", "id", tfidf.alias("value")
        )
        build_fragments = partial(
            sparse_blocks.parcel_entries, n_entries=PARCELLED_ENTRIES
        )
        fragments = entries.mapInArrow(
            build_fragments, sparse_blocks.TILE_FRAGMENT_SCHEMA
        )
        # Use one partition per tile, since a task sorts all the fragments it receives.
        by_tile = fragments.repartitionById(n_tiles, "tile").groupBy("tile")
        return by_tile.applyInArrow(sparse_blocks.pack_tile, TILE_SCHEMA)


def _assign_grouped_term_ids(terms: DataFrame, n_groups: int) -> DataFrame:
    """Assign an ``id`` to each ``term``, range-partitioning the terms into groups by document frequency."""
    sort_cols = [F.desc("doc_freq"), "term"]
    partitioned_terms = terms.repartitionByRange(
        n_groups, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return partitioned_terms.select(
        "term", "doc_freq", "idf", (F.monotonically_increasing_id() + 1).alias("id")
    )


@dataclass(frozen=True)
class _TileBundles:
    """Cached ``tiles`` with their ``bundle`` assignment. ``held`` lists the term ``ids`` that occur in each bundle."""

    tiles: DataFrame
    held: DataFrame
    count: int

    @classmethod
    def of(cls, tiles: DataFrame, n_tiles: int) -> _TileBundles:
        """Build the fewest bundles that load all cores evenly, since each costs a lookup and partial sums per pass."""
        n_bundles = min(
            n_tiles,
            get_parallelism(tiles)
            * math.ceil(n_tiles / (TILES_PER_BUNDLE * get_parallelism(tiles))),
        )
        bundled_tiles = repartition_by_group(
            tiles.withColumn("bundle", F.col("tile") % n_bundles), "bundle", n_bundles
        )
        terms = tiles.selectExpr(f"tile % {n_bundles} AS to", "explode(ids) AS id")
        bundle_terms = (
            repartition_by_group(terms, "to", min(n_bundles, get_parallelism(tiles)))
            .groupBy("to")
            .agg(F.collect_set("id").alias("ids"))
        )
        return cls(
            bundled_tiles.sortWithinPartitions("bundle").persist(),
            bundle_terms.persist(),
            n_bundles,
        )

    def unpersist(self) -> None:
        """Unpersist both cached DataFrames."""
        self.tiles.unpersist()
        self.held.unpersist()


@dataclass
class _PassRunner:
    """Runs the passes of one fit, checkpointing each in ``progress`` under its pass number."""

    bundles: _TileBundles
    n_groups: int
    strength: float
    progress: ResultStore
    count: int = 0

    def run(
        self,
        weights: DataFrame,
        step: Callable[[Derivatives, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run one pass, calling ``step`` with each group's derivatives at ``weights`` and its rows of ``weights``."""
        if self.count >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"The solver did not converge in {MAX_ITERATIONS} iterations"
            )
        self.count += 1

        def update_group(rows: pa.Table) -> pa.Table:
            return step(
                Derivatives.of(rows.filter(rows["id"].is_null())),
                rows.filter(rows["id"].is_valid()),
            )

        group_weights = weights.selectExpr(
            "*", f"int(shiftright(id, {POSITION_BITS})) AS group"
        )
        inputs = repartition_by_group(
            self._reports(weights).unionByName(group_weights, allowMissingColumns=True),
            "group",
            self.n_groups,
        )
        return self.progress.store(
            f"pass_{self.count}",
            inputs.groupBy("group").applyInArrow(update_group, schema),
        )

    def _reports(self, weights: DataFrame) -> DataFrame:
        """Compute the partial sums for each group, using tree aggregation when there are many bundles.

        Only weights and sums are shuffled; the tiles stay in their partitions.
        """
        strength = self.strength
        n_senders = self.bundles.count
        bundle_terms = self.bundles.held.selectExpr("to", "explode(ids) AS id")
        bundle_weights = bundle_terms.join(weights.select("id", "slot", "weight"), "id")
        cogrouped = self.bundles.tiles.groupBy("bundle").cogroup(
            repartition_by_group(bundle_weights, "to", n_senders).groupBy("to")
        )
        partial_sums = cogrouped.applyInArrow(
            lambda tiles, weight_rows: sparse_blocks.compute_bundle_sums(
                tiles, weight_rows, strength
            ),
            PARTIAL_SUMS_SCHEMA,
        )
        while n_senders > REPORTS_PER_TASK:
            n_senders = math.ceil(n_senders / REPORTS_PER_TASK)
            grouped = partial_sums.withColumn(
                "sender", F.col("sender") % n_senders
            ).groupBy("group", "sender")
            partial_sums = grouped.applyInArrow(
                sparse_blocks.merge_reports, PARTIAL_SUMS_SCHEMA
            )
        return partial_sums


def _solve_newton(passes: _PassRunner, weights: DataFrame) -> DataFrame:
    """Solve with Newton steps, switching to quasi-Newton steps if the active set exceeds the block size.

    Each pass evaluates the previous step. If the curvature was higher than expected and the objective increased, that
    step is retried with more damping.
    """
    prev_weights = weights
    prev_metrics = None
    damping = 1.0
    while True:
        step = partial(
            sparse_newton.step, damping=damping, first_active_terms=FIRST_ACTIVE_TERMS
        )
        state = passes.run(weights, step, sparse_newton.STATE_SCHEMA)
        metrics = (
            state.where("id IS NULL").select(*sparse_newton.METRIC_COLUMNS).first()
        )
        new_weights = state.where("id IS NOT NULL").select(weights.columns)
        if metrics.violation <= SLOPE_TOLERANCE:
            return new_weights
        if prev_metrics:
            _check_improvement(
                max(prev_metrics.quadratic, metrics.quadratic), metrics.objective
            )
        if (
            prev_metrics
            and prev_metrics.quadratic > _ROUNDOFF_TOLERANCE * metrics.objective
        ):
            curvature = (
                metrics.loss - prev_metrics.loss - prev_metrics.linear
            ) / prev_metrics.quadratic
            if curvature > damping and metrics.objective > prev_metrics.objective:
                weights = prev_weights
                prev_metrics = None
                damping = max(curvature, 1.5 * damping)
                continue
            damping = max(1.0, damping / 2)
        if metrics.n_active > BLOCK_TERMS:
            return _solve_quasi_newton(passes, weights)
        prev_weights = weights
        weights = new_weights
        prev_metrics = metrics


def _solve_quasi_newton(passes: _PassRunner, weights: DataFrame) -> DataFrame:
    """Solve with quasi-Newton steps, backtracking whenever a step increases the objective."""

    def evaluate(trial_weights: DataFrame) -> OptimizerState:
        return OptimizerState.of(
            passes.run(
                trial_weights,
                sparse_quasi_newton.next_state,
                sparse_quasi_newton.STATE_SCHEMA,
            )
        )

    best = evaluate(sparse_quasi_newton.initialize_state(weights))
    step_size = 1.0
    while best.violation > SLOPE_TOLERANCE:
        _check_improvement(step_size * best.gain, best.objective)
        candidate = evaluate(best.moved(step_size))
        if candidate.objective <= (1 + _ROUNDOFF_TOLERANCE) * best.objective:
            best, step_size = candidate, 1.0
        else:
            step_size *= _BACKTRACK_FACTOR
    return best.state.where("id IS NOT NULL").select("id", "weight")


def _check_improvement(expected_decrease: float, objective: float) -> None:
    if expected_decrease < _ROUNDOFF_TOLERANCE**2 * objective:
        raise ConvergenceError(
            "Some slopes are still off, but moving along them gains nothing"
        )
