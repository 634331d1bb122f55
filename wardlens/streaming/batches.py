"""Read a landing directory as a stream and write micro-batches to output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.session import apply_default_settings
from wardlens.sources.files import working_tables
from wardlens.sources.results import ResultStore
from wardlens.sources.schemas import get_schema
from wardlens.streaming.tables import open_table


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(get_schema(table))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(landing_dir)


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    results: ResultStore,
    mode: str = "append",
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch until all available input is processed.

    After a restart, Spark replays the uncommitted batch with the same ID, so ``process_batch`` must key its
    output by batch ID to be idempotent. Its intermediate tables are deleted after each batch.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(results.spark):
            process_batch(batch_df, batch_id)

    apply_default_settings(stream_df.sparkSession)
    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", f"{results.path}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_changes(
    aggregated_df: DataFrame, results: ResultStore, name: str
) -> DataFrame:
    """Run a streaming aggregation and upsert each micro-batch's updated rows into the table ``name``."""
    table = open_table(results, name)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(f"batch-{batch_id}", updates_df):
            # The batch was already written, but Spark commits its state only if the rows are computed.
            updates_df.write.format("noop").mode("append").save()

    process_available_batches(aggregated_df, upsert_batch, results, mode="update")
    return table.read()
