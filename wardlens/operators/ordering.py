"""Row numbers, running totals and top-N selection for groups of any size.

A plain window sends a whole group to one task. This module range-partitions rows by (group, order) into
*blocks*, so a large group spans many tasks. Window functions run within each block, and the contribution
of the rest of the group is derived from one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlens.operators.joins import find_hot_keys
from wardlens.session import checkpoint

BLOCK_COLUMN = "_block"
MAX_UNCUT_ROWS = 10_000

# Sentinel block ID for groups that are known to be small and need no carry-over between blocks.
_UNSPLIT_BLOCK = -1
_GLOBAL_GROUP_COLUMN = "_whole_table"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class BlockWindowFunction:
    """A three-phase window function: aggregate each block, propagate across blocks, compute each row's result."""

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative sum of a non-null value within the group, including the current row."""
    return _running_aggregate(
        F.sum, lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)), value
    )


def running_min(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative minimum within the group, including the current row."""
    return _running_aggregate(F.min, F.least, value)


def running_max(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative maximum within the group, including the current row."""
    return _running_aggregate(F.max, F.greatest, value)


def position() -> BlockWindowFunction:
    """Return the consecutive, 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_total(value: Column | str) -> BlockWindowFunction:
    """Return the sum of a non-null value over the whole group."""
    return BlockWindowFunction(
        F.sum(value),
        lambda summary, block_window: F.sum(summary).over(
            block_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda carry, row_window: F.coalesce(
            carry, F.sum(value).over(row_window.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )


def next_value(value: Column | str, sort_key: Column) -> BlockWindowFunction:
    """Return the next row's ``value``, or null for the last row of the group.

    ``value`` must be non-null, and the group must be ordered by ``sort_key`` ascending.
    """
    return BlockWindowFunction(
        F.min_by(value, sort_key),
        lambda summary, block_window: F.lead(summary).over(block_window),
        lambda carry, row_window: F.coalesce(F.lead(value).over(row_window), carry),
    )


def assign_range_blocks(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by (``by``, ``order``) and add ``BLOCK_COLUMN``, which is non-decreasing in that order.

    Range boundaries are resampled on each evaluation, so use the result only once or checkpoint it.
    """
    return df.repartitionByRange(*by, *order).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows in a fixed order, to which ``BlockWindowFunction`` columns can be added."""

    blocks: DataFrame
    by: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Order the rows of each group, or the whole table if ``by`` is empty. ``order`` must have no ties."""
        blocks = assign_range_blocks(df, by, order)
        if not by:
            blocks = blocks.withColumn(_GLOBAL_GROUP_COLUMN, F.lit(True))
            by = [_GLOBAL_GROUP_COLUMN]
        blocks = checkpoint(blocks)
        if blocks.rdd.getNumPartitions() <= 1:
            blocks = blocks.withColumn(BLOCK_COLUMN, F.lit(_UNSPLIT_BLOCK))
        return cls(blocks, by, order)

    @classmethod
    def of_mostly_small(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Like ``of``, but split and checkpoint only the large groups. Expects a scan with non-null keys."""
        hot_keys = find_hot_keys(df, by, MAX_UNCUT_ROWS)
        blocks = df.join(hot_keys, list(by), "left_anti").withColumn(
            BLOCK_COLUMN, F.lit(_UNSPLIT_BLOCK)
        )
        if not hot_keys.isEmpty():
            blocks = blocks.union(
                checkpoint(
                    assign_range_blocks(
                        df.join(hot_keys, list(by), "left_semi"), by, order
                    )
                )
            )
        return cls(blocks.select(*df.columns, BLOCK_COLUMN), by, order)

    def add(self, **columns: BlockWindowFunction) -> OrderedGroups:
        """Add window function columns, evaluated over each group."""
        block_window = Window.partitionBy(*self.by).orderBy(BLOCK_COLUMN)
        row_window = Window.partitionBy(BLOCK_COLUMN, *self.by).orderBy(*self.order)
        keys = [BLOCK_COLUMN, *self.by]
        carry_exprs = [
            func.carry(F.col(name), block_window).alias(name)
            for name, func in columns.items()
        ]
        n_blocks = F.count("*").over(block_window.rowsBetween(*_UNBOUNDED_FRAME))
        carry_df = (
            self.blocks.where(F.col(BLOCK_COLUMN) != _UNSPLIT_BLOCK)
            .groupBy(keys)
            .agg(*(func.summary.alias(name) for name, func in columns.items()))
            .select(
                F.when(n_blocks > 1, F.struct(*keys, *carry_exprs)).alias("_carried")
            )
            .dropna()
        )
        # Only a block's first and last groups can span blocks, so at most two rows per partition are broadcast.
        join_condition = [F.col(key).eqNullSafe(F.col("_carried")[key]) for key in keys]
        joined_df = self.blocks.join(F.broadcast(carry_df), join_condition, "left")
        new_columns = {
            name: func.finish(F.col("_carried")[name], row_window)
            for name, func in columns.items()
        }
        return replace(self, blocks=joined_df.withColumns(new_columns).drop("_carried"))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``, preserving their order."""
        return replace(self, blocks=self.blocks.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal ones."""
        return self.blocks.drop(BLOCK_COLUMN, _GLOBAL_GROUP_COLUMN)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    For ``n`` up to 1,000, Spark limits each group to ``n`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def _running_aggregate(
    aggregate: Callable, combine: Callable, value: Column | str
) -> BlockWindowFunction:
    return BlockWindowFunction(
        aggregate(value),
        lambda summary, block_window: aggregate(summary).over(
            block_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry, row_window: combine(
            aggregate(value).over(row_window.rowsBetween(*_CUMULATIVE_FRAME)), carry
        ),
    )
