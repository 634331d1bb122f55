"""Streaming jobs for bedside readings. No watermarks are used, so late-arriving readings are never dropped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numeric import finite, is_finite
from wardlens.functions.times import hour_start, one_day_after
from wardlens.models.lstm import networks_from_table, score_series
from wardlens.operators.joins import attach_labels
from wardlens.operators.series import (
    MIN_SERIES_ROWS,
    is_first_segment,
    series_segments,
    time_order,
    value_summary,
)
from wardlens.plans.hypertension.features import is_vital, vital_name
from wardlens.session import run_concurrently
from wardlens.sources.incremental import (
    ADDRESS_COLUMN,
    AppendTable,
    HashBuckets,
    HistoryTable,
)
from wardlens.sources.results import ResultStore, work_table
from wardlens.sources.schemas import STATISTICS, VITALS
from wardlens.streaming.batches import process_available_batches, upsert_changes
from wardlens.streaming.tables import HOUR_KEYS, open_table


def track_measurement_ranges(
    readings: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Update ``ranges`` with the minimum value, maximum value and latest chart time per patient and item."""
    ranges_df = (
        readings.where(F.col("itemid").isNotNull())
        .groupBy("subject_id", "itemid")
        .agg(*value_summary(), F.max("charttime").alias("last_charttime"))
        .drop("mean_value")
    )
    results = ResultStore.open(
        readings.sparkSession, output_dir, job="measurement ranges"
    )
    return upsert_changes(ranges_df, results, "ranges")


def track_vital_features(
    readings: DataFrame, labels: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Update the labelled vital-sign feature matrix in ``features``, keeping one state row per admission."""

    def build_feature_columns(item_id: int, vital: str) -> list[Column]:
        is_item = F.col("itemid") == item_id
        has_min_rows = F.count_if(is_item) >= MIN_SERIES_ROWS
        value = F.when(is_item, F.col("valuenum"))
        return [
            F.when(has_min_rows, aggregate(value)).alias(f"{vital}_{statistic}")
            for statistic, aggregate in zip(STATISTICS, (F.min, F.max, F.avg))
        ]

    # If an admission has more rows than distinct items, some item has at least two rows and so forms a series.
    has_series = F.count("*") > F.size(F.collect_set("itemid"))
    features_df = (
        readings.dropna(subset=["hadm_id", "itemid"])
        .withColumn("valuenum", finite("valuenum"))
        .groupBy("hadm_id")
        .agg(
            has_series.alias("has_series"),
            *(
                column
                for item in VITALS.items()
                for column in build_feature_columns(*item)
            ),
        )
        .where("has_series")
        .drop("has_series")
    )
    results = ResultStore.open(readings.sparkSession, output_dir, job="vital features")
    return upsert_changes(
        attach_labels(features_df, labels, "hadm_id"), results, "features"
    )


def track_hourly_vitals(
    readings: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Update ``hourly`` with each patient's vital signs, aggregated by event-time hour.

    Readings whose ``storetime`` is over a day after their ``charttime`` go to ``late`` instead. This does not bound
    arrival time, so hourly windows never close; they are merged in the table rather than kept as streaming state.
    """

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("hour_start", hour_start("charttime"))
            .groupBy(*HOUR_KEYS)
            .agg(*value_summary())
        )

    valid_df = readings.where(
        is_vital() & F.col("charttime").isNotNull() & is_finite("valuenum")
    )
    is_late = F.coalesce(F.col("storetime") > one_day_after("charttime"), F.lit(False))
    results = ResultStore.open(readings.sparkSession, output_dir, job="hourly vitals")
    hourly_table = open_table(results, "hourly")
    late_table = AppendTable(results.folder("late"), valid_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            results.spark,
            [
                lambda: late_table.append(batch_id, batch_df.where(is_late)),
                lambda: hourly_table.upsert(
                    f"batch-{batch_id}", aggregate_hourly(batch_df.where(~is_late))
                ),
            ],
        )

    process_available_batches(valid_df, write_batch, results)
    return hourly_table.read()


def track_sequence_scores(
    readings: DataFrame, model: Callable[[], DataFrame], output_dir: str | None = None
) -> DataFrame:
    """Update ``series_scores`` with each series' probability, predicted by the stored LSTM for its vital sign.

    ``series_ends`` stores the LSTM state at the end of each series, and in-order readings resume from that state.
    An out-of-order reading changes every later time step, so its series is recomputed from ``history``.
    In both tables, a batch reads only the buckets and Parquet pages for its own admissions.
    """
    results = ResultStore.open(
        readings.sparkSession,
        output_dir,
        job="sequence scores",
        sorted_by=ADDRESS_COLUMN,
    )
    networks = networks_from_table(results.table("model", model), "vital")
    valid_df = readings.where(
        vital_name().isin(list(networks))
        & F.col("hadm_id").isNotNull()
        & is_finite("valuenum")
    )
    buckets = HashBuckets.of(results, "hadm_id")
    series_keys = ["hadm_id", "itemid"]
    history = HistoryTable(results.folder("history"), valid_df.schema, buckets)
    state_table, scores_table = (
        open_table(results, name, buckets) for name in ("series_ends", "series_scores")
    )

    def compute_state_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        sort_key = F.struct(*time_order())
        is_in_order = F.col("first_new") >= F.col("last")
        affected_series_df = work_table(
            batch_df.groupBy(series_keys)
            .agg(
                F.min(sort_key).alias("first_new"),
                F.max(sort_key).alias("last_new"),
                F.count("*").alias("n_new"),
            )
            .join(state_table.look_up(batch_df), series_keys, "left")
            .select(
                *series_keys,
                (~is_in_order).alias("is_late"),
                F.when(is_in_order, F.col("state")).alias("state"),
                F.greatest("last", "last_new").alias("last"),
                (F.col("n_new") + F.coalesce("n_readings", F.lit(0))).alias("n_in_all"),
            )
        )
        input_df = batch_df.unionByName(
            history.matching(
                affected_series_df.where("is_late"), series_keys, before=batch_id
            )
        )
        segments_df = series_segments(
            input_df,
            series_keys,
            affected_series_df.withColumnRenamed("n_in_all", "n_readings"),
        ).join(affected_series_df, series_keys)
        initialised_df = segments_df.withColumns(
            {"vital": vital_name(), "state": F.when(is_first_segment(), F.col("state"))}
        )
        scored_df = score_series(
            initialised_df, networks, "vital", "hadm_id", keep_state=True
        )
        return scored_df.withColumn("n_readings", F.col("n_in_all"))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if batch_name not in state_table.applied():
            state_table.upsert(
                batch_name,
                compute_state_updates(history.append(batch_id, batch_df), batch_id),
            )
        scored_df = state_table.rows_of(batch_name).where(
            F.col("n_readings") >= MIN_SERIES_ROWS
        )
        scores_table.upsert(batch_name, scored_df.withColumn("vital", vital_name()))

    process_available_batches(valid_df, score_batch, results)
    return scores_table.read()
