"""Materialize intermediate tables on shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.session import new_checkpoint_path
from wardlens.sources.files import temporary_folder

Store = Callable[..., DataFrame]

MAX_BROADCAST_ROWS = 500_000
# For megabyte-sized rows. By default, Parquet buffers 100 rows before its first size check.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(
    frame: DataFrame, path: str | None = None, options: Mapping | None = None
) -> DataFrame:
    """Write ``frame`` as Parquet to ``path`` (by default a new checkpoint path) and read it back."""
    spark = frame.sparkSession
    path = path or new_checkpoint_path(spark, "table")
    with freeing_shuffles(spark):
        frame.write.options(**options or {}).parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when a query ends instead of at garbage collection. For queries that run only once."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``store`` function for temporary tables that are needed only until the context exits."""
    with temporary_folder(spark) as temp_dir:
        yield lambda frame, *options: store(
            frame, f"{temp_dir}/{uuid.uuid4().hex}", *options
        )


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table with at most ``MAX_BROADCAST_ROWS`` rows.

    Assumes the table has only a few fixed-width columns. A larger table gets a shuffle join hint instead. Because it
    is a plain scan, Spark can then split skewed keys on the other side of the join.
    """
    return (
        F.broadcast(stored)
        if stored.count() <= MAX_BROADCAST_ROWS
        else hint_shuffle_join(stored)
    )


def hint_shuffle_join(frame: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that Spark does not auto-broadcast either side.

    Spark estimates size from the compressed files, which can be 100 times smaller than the rows in memory.
    """
    return frame.hint("merge")
