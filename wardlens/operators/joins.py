"""Skew-tolerant equi-joins. Null keys never match.

A plain join is enough for many-to-one joins: Spark broadcasts a side that it measures as small and
otherwise splits skewed partitions. It cannot split them if the other side has just been grouped by the
join key, so that side is materialized first. These helpers cover that and other cases Spark does not handle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.times import one_day_after
from wardlens.operators.partitioning import get_shuffle_partitions
from wardlens.sources.results import work_table

MAX_BROADCAST_ROWS = 100_000
BLOOM_FILTER_WORDS = 2**18
TILE_ROWS = 256


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of fixed-width columns, adding a broadcast hint only if its row count is small."""
    broadcast_df = _try_broadcast(df)
    return work_table(df) if broadcast_df is None else broadcast_df


def find_hot_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys with more than ``max_rows`` rows, materialized for use in a join."""
    return broadcast_if_small(
        df.groupBy(*keys).count().where(F.col("count") > max_rows).select(*keys)
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``other_df``."""
    return df.join(
        broadcast_if_small(other_df.select(*keys).distinct()), list(keys), "left_semi"
    ).select(df.columns)


def prefilter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Approximate ``semi_join`` without shuffling ``df``. The result may include unmatched rows.

    False positives occur only if there are too many keys to broadcast. A Bloom filter of ``BLOOM_FILTER_WORDS``
    words is then used instead, with a false positive rate of about 1% for a million keys.
    """
    broadcast_keys = _try_broadcast(other_df.select(*keys).distinct())
    if broadcast_keys is not None:
        return df.join(broadcast_keys, list(keys), "left_semi").select(df.columns)
    # Cast both sides to a common type so that equal keys have equal hashes.
    common_schema = df.select(*keys).union(other_df.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(key).cast(field.dataType) for key, field in zip(keys, common_schema))
    )
    # Each key sets three bits of one word.
    bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(3)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), BLOOM_FILTER_WORDS)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def lookup_join(fact_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join a lookup table, dropping unmatched rows. Conflicting lookup columns get the prefix ``dictionary_``."""
    renames = {
        name: f"dictionary_{name}"
        for name in _find_conflicting_columns(fact_df, lookup_df, key)
    }
    return fact_df.join(lookup_df.withColumnsRenamed(renames), key)


def attach_labels(df: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Left join the label and split from a table with one row per key. Unmatched rows get nulls."""
    return df.join(labels, key, "left")


def outer_join_on_key(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join DataFrames that each have one row per key."""
    return reduce(lambda left, right: left.join(right, key, "full"), dfs)


def left_join_suffixed(one: DataFrame, many: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join, suffixing conflicting columns with ``_x`` (left) and ``_y`` (right).

    Spark cannot split a hot key on the right side of a left join, but can in an inner join. The result is
    therefore built as the union of an inner join and the unmatched left rows.
    """
    conflicting_cols = _find_conflicting_columns(one, many, key)
    one = one.withColumnsRenamed({name: f"{name}_x" for name in conflicting_cols})
    many = many.withColumnsRenamed({name: f"{name}_y" for name in conflicting_cols})
    unmatched_df = one.join(many.select(key).distinct(), key, "left_anti")
    return one.join(many, key).unionByName(unmatched_df, allowMissingColumns=True)


def fanout_join(
    left: DataFrame, right: DataFrame, key: str, ids: tuple[Column | str, Column | str]
) -> DataFrame:
    """Perform a salted many-to-many inner join. ``ids`` holds the row identifier of each side.

    A key's output size is the product of its row counts on both sides, which Spark cannot infer from input
    sizes. Hot keys are therefore salted into buckets of about ``TILE_ROWS`` rows on both sides, and each
    pair of buckets gets its own join key.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    salt_counts = broadcast_if_small(
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / TILE_ROWS).alias("_left"),
            F.ceil(F.count_if(~F.col("is_left")) / TILE_ROWS).alias("_right"),
        )
        .where(F.col("_left") * F.col("_right") > 1)
    )
    if salt_counts.isEmpty():
        return left.join(right, key)
    # Set the partition count explicitly, or AQE would coalesce the salted partitions because their inputs are small.
    salted_keys = [key, "_left", "_right"]
    n_partitions = get_shuffle_partitions(left)

    def add_salt(
        df: DataFrame, row_id: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            df.join(salt_counts, key, "left")
            .fillna(1, [salt_col, other_salt_col])
            .withColumn(salt_col, F.pmod(F.xxhash64(row_id), salt_col))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
            .repartition(n_partitions, *salted_keys)
        )

    left = add_salt(left, ids[0], "_left", "_right")
    right = add_salt(right, ids[1], "_right", "_left")
    return left.join(right, salted_keys).drop("_left", "_right")


def first_day_join(
    periods: DataFrame, events: DataFrame, key: str, start: str, time: str
) -> DataFrame:
    """Join each period to the events with the same key in the interval [``start``, ``start`` + 24 hours).

    The interval spans two dates. Adding the date to the join key spreads a long history over many tasks and
    avoids comparing its events with all of its periods. Spark handles event skew within a date on its own;
    if a date also has many periods, the join is salted.
    """
    start_date = F.col(start).cast("date")
    day_keys = [
        F.struct(key, date.alias("date"))
        for date in (start_date, F.date_add(start_date, 1))
    ]
    periods = periods.dropna(subset=[key, start]).withColumn(
        "_day", F.explode(F.array(*day_keys))
    )
    events = events.withColumn(
        "_day", F.struct(key, F.col(time).cast("date").alias("date"))
    ).dropna(subset=[key, time])
    if find_hot_keys(periods, ["_day"], TILE_ROWS).isEmpty():
        periods, events = (
            df.withColumn("_day", F.col("_day.date")) for df in (periods, events)
        )
        joined_df = periods.join(events, [key, "_day"])
    else:
        joined_df = fanout_join(
            periods, events.drop(key), "_day", (F.struct("*"), F.struct("*"))
        )
    return joined_df.where(
        (F.col(time) >= F.col(start)) & (F.col(time) < one_day_after(start))
    ).drop("_day")


def _try_broadcast(df: DataFrame) -> DataFrame | None:
    arrow_table = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_BROADCAST_ROWS:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def _find_conflicting_columns(left: DataFrame, right: DataFrame, key: str) -> list[str]:
    return [name for name in left.columns if name != key and name in right.columns]
