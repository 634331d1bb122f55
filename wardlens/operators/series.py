"""Operators for irregular time series in long format (``itemid``, ``charttime``, ``valuenum``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numeric import finite, is_finite, quoted
from wardlens.operators.joins import broadcast_if_small, semi_join
from wardlens.operators.ordering import OrderedGroups, group_total, running_sum
from wardlens.session import checkpoint
from wardlens.sources.schemas import STATISTICS

MIN_SERIES_ROWS = 2
SEGMENT_READINGS = 4096


def filter_min_group_size(
    df: DataFrame, keys: Sequence[str], size: int = MIN_SERIES_ROWS
) -> DataFrame:
    """Keep the rows of groups with at least ``size`` rows. Rows with a null key are dropped."""
    eligible_groups = df.groupBy(*keys).count().where(F.col("count") >= size)
    return semi_join(df, eligible_groups, keys)


def value_summary() -> list[Column]:
    """Return the ``n_values``, ``min_value``, ``max_value`` and ``mean_value`` aggregates of non-missing values."""
    value = finite("valuenum")
    return [
        F.count(value).alias("n_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
    ]


def series_stats(
    readings: DataFrame, key: str, min_rows: int = MIN_SERIES_ROWS
) -> DataFrame:
    """Compute ``n_rows`` and ``value_summary`` per key and item. Missing values count toward ``min_rows``."""
    return (
        readings.where(F.col(key).isNotNull() & F.col("itemid").isNotNull())
        .groupBy(key, "itemid")
        .agg(F.count("*").alias("n_rows"), *value_summary())
        .where(F.col("n_rows") >= min_rows)
    )


def pivot_items(
    stats: DataFrame,
    key: str,
    values: Mapping[str, str],
    items: Sequence[int] | None = None,
) -> DataFrame:
    """Pivot to one row per key, with an ``ITEM_NAME`` column per entry of ``values`` (``ITEM`` if there is only one).

    If ``items`` is omitted, all distinct items are collected with no limit, since they become the schema, which
    the session holds anyway. Each key's values are collected into a map and then looked up, so the shuffle stays
    as sparse as the data.
    """
    if items is not None:
        pivoted = stats.groupBy(key).pivot("itemid", list(items))
        return pivoted.agg(
            *(F.first(column).alias(name) for name, column in values.items())
        )
    items = sorted(item for item, in stats.select("itemid").distinct().collect())
    item_map = F.map_from_entries(
        F.collect_list(F.struct("itemid", F.struct(*values.values())))
    )
    suffixes = {
        column: f"_{name}" if len(values) > 1 else "" for name, column in values.items()
    }
    exprs = [
        f"cells[{item}].{quoted(col)} AS `{item}{suffix}`"
        for item in items
        for col, suffix in suffixes.items()
    ]
    return (
        stats.groupBy(key).agg(item_map.alias("cells")).selectExpr(quoted(key), *exprs)
    )


def rename_with_suffix(
    wide_df: DataFrame, key: str, names: Mapping[int, str], suffix: str = ""
) -> DataFrame:
    """Replace each column's item ID prefix with the item name, if there is one, and append ``suffix``."""

    def rename_column(column: str) -> str:
        item_id, separator, rest = column.partition("_")
        return f"{names.get(int(item_id), item_id)}{separator}{rest}{suffix}"

    return wide_df.toDF(
        *(
            column if column == key else rename_column(column)
            for column in wide_df.columns
        )
    )


def item_features(
    stats: DataFrame, key: str, names: Mapping[int, str], all_items: bool = False
) -> DataFrame:
    """Pivot ``series_stats`` to ``NAME_min``, ``NAME_max`` and ``NAME_mean`` for the named items or all items."""
    values = {statistic: f"{statistic}_value" for statistic in STATISTICS}
    return rename_with_suffix(
        pivot_items(stats, key, values, None if all_items else names), key, names
    )


def series_segments(
    readings: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
) -> DataFrame:
    """Collect each series' non-missing values in time order into arrays of at most ``SEGMENT_READINGS``.

    Null timestamps sort last and ties are broken by value. The output has the keys, ``segment`` (the number
    of segments that follow, so 0 is the last), ``n_readings`` (for the whole series) and ``readings``. Nearly
    every series fits in one array; longer ones are detected first and are never collected in a single task.
    Pass each series' precomputed ``n_readings`` as ``sizes`` to avoid an extra scan.
    """
    keys = list(keys)
    valid_df = (
        readings.where(is_finite("valuenum"))
        .dropna(subset=keys)
        .select(*keys, "charttime", "valuenum")
    )
    sizes = (
        valid_df.groupBy(keys).agg(F.count("*").alias("n_readings"))
        if sizes is None
        else sizes
    )
    long_series_keys = broadcast_if_small(
        sizes.where(F.col("n_readings") > SEGMENT_READINGS).select(keys)
    )
    short_series = (
        valid_df.join(long_series_keys, keys, "left_anti")
        .repartition(*keys)
        .groupBy(keys)
        .agg(
            F.lit(0).cast("long").alias("segment"),
            F.count("*").alias("n_readings"),
            F.sort_array(F.collect_list(F.struct(*time_order())))["valuenum"].alias(
                "readings"
            ),
        )
    )
    if long_series_keys.isEmpty():
        return short_series
    return short_series.unionByName(
        _split_into_segments(valid_df.join(long_series_keys, keys, "left_semi"), keys)
    )


def join_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segments into one row and array per series, for consumers that need the whole series."""
    group_cols = [
        name for name in segments.columns if name not in ("segment", "readings")
    ]
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "readings")), asc=False
    )
    return segments.groupBy(group_cols).agg(
        F.flatten(sorted_segments["readings"]).alias("readings")
    )


def is_first_segment() -> Column:
    """Return a predicate that matches the first segment of a series."""
    return (F.col("segment") + 1) * SEGMENT_READINGS >= F.col("n_readings")


def time_order() -> list[Column]:
    """Return the sort keys for readings within a series: time (nulls last), then value."""
    return [
        F.col("charttime").isNull().alias("untimed"),
        F.col("charttime"),
        F.col("valuenum"),
    ]


def _split_into_segments(df: DataFrame, keys: list[str]) -> DataFrame:
    """Split long series into segments. Duplicate readings are first collapsed to one counted row to avoid skew."""
    cumulative_counts = (
        OrderedGroups.of(
            df.groupBy(df.columns).count(), keys, [F.struct(*time_order())]
        )
        .add(so_far=running_sum("count"), n_readings=group_total("count"))
        .rows()
    )
    # A row's duplicates occupy [start_offset, end_offset), counted back from the end of the series.
    start_offset = F.col("n_readings") - F.col("so_far")
    end_offset = start_offset + F.col("count")
    segment_ids = F.sequence(
        F.floor(start_offset / SEGMENT_READINGS),
        F.floor((end_offset - 1) / SEGMENT_READINGS),
    )
    segment_start = F.col("segment") * SEGMENT_READINGS
    run_length = F.least(end_offset, segment_start + SEGMENT_READINGS) - F.greatest(
        start_offset, segment_start
    )
    run = F.struct(
        *time_order(),
        F.array_repeat("valuenum", run_length.cast("int")).alias("copies"),
    )
    return checkpoint(
        cumulative_counts.withColumn("segment", F.explode(segment_ids))
        .groupBy(*keys, "segment", "n_readings")
        .agg(F.flatten(F.sort_array(F.collect_list(run))["copies"]).alias("readings"))
    )
