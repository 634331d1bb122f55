"""Partitioning helpers for workloads where input size, Spark's only heuristic, is a poor guide to task count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCHES_PER_MERGE = 1000


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism (the number of concurrent tasks)."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        get_parallelism(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to keep the cluster busy, such as a single gzip file."""
    return (
        df.repartition(get_parallelism(df))
        if 2 * df.rdd.getNumPartitions() < get_parallelism(df)
        else df
    )


def repartition_by_group(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Assign groups with 0-based IDs to partitions round-robin, for small but compute-intensive inputs."""
    return df.repartitionById(min(n_groups, get_shuffle_partitions(df)), group_col)


def sketch_salt() -> Column:
    """Return a salt column to group by, so per-task sketches merge in two stages rather than in a single task."""
    return (F.spark_partition_id() % SKETCHES_PER_MERGE).alias("lane")
