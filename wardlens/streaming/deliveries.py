"""Upsert named deliveries of records into output tables, skipping any name that was already applied."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import finite, is_finite
from wardlens.functions.splits import is_train
from wardlens.operators.scaling import value_stats
from wardlens.plans.mortality.tabular import score_stays
from wardlens.sources import files
from wardlens.sources.incremental import UpsertTable
from wardlens.sources.results import ResultStore
from wardlens.sources.tables import read_table
from wardlens.streaming.tables import newest_readings, open_table

log = logging.getLogger(__name__)


def list_deliveries(spark: SparkSession, landing_dir: str) -> list[str]:
    """List the subdirectories of ``landing_dir`` by name. Each is a delivery, laid out like an input directory."""
    return [
        f"{landing_dir}/{name}" for name in files.list_visible_names(spark, landing_dir)
    ]


def merge_chart_corrections(
    spark: SparkSession, deliveries: Iterable[str], output_dir: str | None = None
) -> DataFrame:
    """Update ``readings`` with the latest record for each patient, item and chart time.

    Records are ranked by ``storetime``, then ``row_id``, so delivery order does not matter.
    Rows with a null ``itemid`` or ``charttime`` are written to ``quarantine``.
    """
    results = ResultStore.open(spark, output_dir, job="chart corrections")
    table = open_table(results, "readings")
    has_valid_key = F.col("itemid").isNotNull() & F.col("charttime").isNotNull()

    def prepare_updates(delivery_name: str, readings: DataFrame) -> DataFrame:
        results.folder("quarantine").store(
            f"delivery={delivery_name}", readings.where(~has_valid_key)
        )
        return newest_readings(readings.where(has_valid_key)).withColumn(
            "valuenum", finite("valuenum")
        )

    return _upsert_deliveries(deliveries, "chartevents", prepare_updates, table)


def merge_scaler_stats(
    labels: DataFrame, deliveries: Iterable[str], output_dir: str | None = None
) -> DataFrame:
    """Update ``statistics`` with per-item scaling statistics over the readings of training admissions.

    Each delivery's statistics are merged with the stored ones, so earlier deliveries are never reread.
    """
    results = ResultStore.open(labels.sparkSession, output_dir, job="scaler statistics")
    table = open_table(results, "statistics")

    def prepare_updates(_: str, readings: DataFrame) -> DataFrame:
        valid_df = readings.where(F.col("itemid").isNotNull() & is_finite("valuenum"))
        return value_stats(
            valid_df.join(labels.where(is_train()), "hadm_id", "left_semi"), "itemid"
        )

    return _upsert_deliveries(deliveries, "hypertension_charts", prepare_updates, table)


def upsert_risk_scores(
    spark: SparkSession,
    model: Callable[[], DataFrame],
    deliveries: Iterable[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``stay_scores`` with each delivered stay's mortality risk, using the stored scaler and weights."""
    results = ResultStore.open(spark, output_dir, job="stay scores")
    weights = results.table("model", model)
    table = open_table(results, "stay_scores")
    return _upsert_deliveries(
        deliveries, "adult_icu", lambda _, stays: score_stays(stays, weights), table
    )


def _upsert_deliveries(
    deliveries: Iterable[str],
    source_table: str,
    prepare_updates: Callable[[str, DataFrame], DataFrame],
    target: UpsertTable,
) -> DataFrame:
    """Upsert the output of ``prepare_updates`` for each new delivery, identified by its directory's base name."""
    for delivery_dir in deliveries:
        name = delivery_dir.rstrip("/").rpartition("/")[2]
        if name in target.applied():
            log.info("Delivery %s was applied before", name)
        else:
            target.upsert(
                name,
                prepare_updates(
                    name, read_table(target.folder.spark, delivery_dir, source_table)
                ),
            )
    return target.read()
