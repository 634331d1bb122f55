"""One LSTM per vital sign, trained on each admission's readings in chronological order.

Missing values are dropped first; a series then needs at least two values, a split and a binary label to be usable.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import (
    average_probabilities,
    count_present,
    finite,
    log_loss,
    threshold_label,
)
from wardlens.functions.splits import is_binary, is_test, is_train, split_name
from wardlens.models import lstm_cell
from wardlens.models.lstm import (
    Network,
    networks_from_table,
    networks_to_table,
    score_series,
)
from wardlens.models.lstm_training import fit_networks
from wardlens.operators.joins import attach_labels
from wardlens.operators.rows import fill_missing_groups
from wardlens.operators.scaling import value_stats
from wardlens.operators.series import MIN_SERIES_ROWS, join_segments, series_segments
from wardlens.plans.evaluation import store_evaluation
from wardlens.plans.hypertension.features import (
    LABEL,
    is_vital,
    read_charts,
    read_labels,
    vital_name,
)
from wardlens.sources.results import ResultStore, work_table
from wardlens.sources.schemas import VITALS

CUTOFF = 0.5


def vital_segments(charts: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Return the ``series_segments`` for each ``hadm_id`` and ``vital``."""
    segments = series_segments(charts.where(is_vital()), ["hadm_id", "itemid"], sizes)
    return segments.select("hadm_id", vital_name(), "segment", "n_readings", "readings")


def score_admissions(charts: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Score each series with at least two values whose vital sign has a model in ``networks``."""
    item_ids = [code for code, vital in VITALS.items() if vital in networks]
    segments = vital_segments(charts.where(F.col("itemid").isin(item_ids))).where(
        _has_min_readings()
    )
    return score_series(segments, networks, "vital", "hadm_id").select(
        "vital", "hadm_id", "n_readings", "probability"
    )


class SequenceStudy:
    """LSTM training and evaluation pipeline. Each step's output is saved, and reused if it already exists."""

    def __init__(self, charts: DataFrame, labels: DataFrame, results: ResultStore):
        self.charts = charts
        self.labels = labels
        self.results = results

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> SequenceStudy:
        """Create a study from the input tables in ``data_dir``."""
        charts = read_charts(spark, data_dir)
        labels = read_labels(spark, data_dir)
        return cls(
            charts,
            labels,
            ResultStore.open(
                spark, output_dir, job="hypertension", input=data_dir
            ).folder("lstm"),
        )

    @cached_property
    def sizes(self) -> DataFrame:
        """Row and finite-value counts per series, computed once to find long series and to report the cohort."""
        counts = [
            F.count("*").alias("n_rows"),
            F.count(finite("valuenum")).alias("n_readings"),
        ]
        return work_table(
            self.charts.where(is_vital()).groupBy("hadm_id", "itemid").agg(*counts)
        )

    @cached_property
    def series(self) -> DataFrame:
        """The ``series`` table: train and test segments, including short and unlabelled series."""
        splits = self.labels.where(is_binary("train"))
        return self.results.table(
            "series",
            lambda: vital_segments(self.charts, self.sizes).join(splits, "hadm_id"),
        )

    @property
    def usable(self) -> DataFrame:
        """The segments of series with a binary label and enough readings for training or testing."""
        return self.series.where(is_binary(LABEL) & _has_min_readings())

    def train(self) -> list[dict[str, Network]]:
        """Train the networks and return per-epoch snapshots. Inputs are standardised per vital on all training data."""
        readings = self.series.where(is_train()).select(
            "vital", F.explode("readings").alias("valuenum")
        )
        stats = {
            row.vital: (row.mean_value, row.std_value or 0.0)
            for row in value_stats(readings, "vital").collect()
        }
        train_segments = self.usable.where(is_train())
        return fit_networks(
            train_segments,
            "vital",
            "hadm_id",
            LABEL,
            stats,
            self.results.folder("training"),
        )

    @cached_property
    def networks(self) -> DataFrame:
        """The ``networks`` table: trained weights, with each network's input mean and standard deviation."""
        return self.results.table(
            "networks",
            lambda: networks_to_table(self.results.spark, self.train()[-1], "vital"),
        )

    def score(self, split: Column) -> DataFrame:
        """Score the usable series of a split with the stored networks."""
        scored = score_series(
            self.usable.where(split),
            networks_from_table(self.networks, "vital"),
            "vital",
            "hadm_id",
        )
        predicted = threshold_label(F.col("probability"), CUTOFF).alias("predicted")
        return scored.select(
            "vital", "hadm_id", LABEL, "n_readings", "probability", predicted
        )

    @cached_property
    def predictions(self) -> DataFrame:
        """The ``predictions`` table: scores for the test series."""
        return self.results.table("predictions", lambda: self.score(is_test()))

    def report(self) -> DataFrame:
        """Write ``roc``, ``metrics`` and ``cohort``, and return one summary row per vital sign."""
        vitals = list(VITALS.values())
        cohort = self._cohort()
        metrics = store_evaluation(
            self.results,
            self.predictions,
            "vital",
            vitals,
            LABEL,
            CUTOFF,
            cohort=lambda: cohort,
        )
        in_test_split = F.col("status") == "test"
        split_counts = (
            self.results.read("cohort", cohort.schema)
            .groupBy("vital")
            .agg(
                F.sum(F.when(F.col("status") == "train", F.col("n_series"))).alias(
                    "n_train"
                ),
                F.sum(F.when(in_test_split, F.col("n_series"))).alias("n_test"),
                F.sum(F.when(in_test_split, F.col("n_positive"))).alias("n_positive"),
            )
        )
        return (
            fill_missing_groups(split_counts, split_counts.columns[1:], vital=vitals)
            .join(metrics.select("vital", "auc", "f1"), "vital")
            .withColumn("f1", F.when(F.col("n_train") > 0, F.col("f1")))
        )

    def _cohort(self) -> DataFrame:
        """Count series and readings per vital and ``status`` (the split, or the first applicable exclusion reason)."""
        status = (
            F.when(~is_binary("train"), "no_split")
            .when(~is_binary(LABEL), "no_label")
            .when(~_has_min_readings(), "too_short")
            .otherwise(split_name())
        )
        return (
            attach_labels(self.sizes, self.labels, "hadm_id")
            .groupBy(vital_name(), status.alias("status"))
            .agg(
                F.count("hadm_id").alias("n_series"),
                F.count_if(F.col(LABEL) == 1).alias("n_positive"),
                F.sum("n_readings").alias("n_readings"),
                F.sum(F.col("n_rows") - F.col("n_readings")).alias("n_missing_values"),
            )
        )


def ordered_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable series as a chronological array of raw values, with its split and label."""
    labels = read_labels(spark, data_dir).where(is_binary("train") & is_binary(LABEL))
    segments = series_segments(
        read_charts(spark, data_dir).where(is_vital()), ["hadm_id", "itemid"]
    )
    series = join_segments(segments.where(_has_min_readings()))
    return series.join(labels, "hadm_id").select(
        "hadm_id", vital_name(), "train", LABEL, "n_readings", "readings"
    )


def sequence_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the four networks, write their evaluation tables, and return the score for each test series."""
    study = SequenceStudy.open(spark, data_dir, output_dir)
    study.report()
    return study.predictions


def stored_networks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the four networks, and return the stored table used for inference."""
    return SequenceStudy.open(spark, data_dir, output_dir).networks


def lstm_fit_and_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the four networks, and return the reloaded weights (4,385 per network)."""
    return stored_networks(spark, data_dir, output_dir).where(
        F.col("tensor").isin(list(lstm_cell.TENSOR_SIZES))
    )


def training_series_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the four networks and return their predictions on the training set."""
    return SequenceStudy.open(spark, data_dir, output_dir).score(is_train())


def lstm_training_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute loss and accuracy on the full training set with each epoch's final weights; epoch 0 is untrained.

    Rerunning with the same ``output_dir`` resumes after the last completed epoch.
    """
    study = SequenceStudy.open(spark, data_dir, output_dir)
    history = study.train()
    snapshots = {
        f"{vital} {epoch}": net
        for epoch, networks in enumerate(history)
        for vital, net in networks.items()
    }
    series = (
        study.usable.where(is_train())
        .withColumn("epoch", F.explode(F.lit(list(range(len(history))))))
        .withColumn("snapshot", F.concat_ws(" ", "vital", "epoch"))
    )
    is_correct = threshold_label(F.col("probability"), CUTOFF) == F.col(LABEL)
    return (
        score_series(series, snapshots, "snapshot", "hadm_id")
        .groupBy("vital", "epoch")
        .agg(
            F.count("*").alias("n_series"),
            F.sum("n_readings").alias("n_readings"),
            F.avg(log_loss(F.col("margin"), F.col(LABEL))).alias("loss"),
            F.avg(is_correct.cast("double")).alias("accuracy"),
        )
    )


def vital_sequence_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average each test admission's available per-vital probabilities, and write the predictions and metrics."""
    study = SequenceStudy.open(spark, data_dir, output_dir)
    probability_cols = [f"p_{vital}" for vital in VITALS.values()]
    averaged = (
        study.predictions.groupBy("hadm_id", LABEL)
        .pivot("vital", list(VITALS.values()))
        .agg(F.first("probability"))
        .toDF("hadm_id", LABEL, *probability_cols)
        .select(
            "hadm_id",
            LABEL,
            count_present(probability_cols).alias("n_vitals"),
            *probability_cols,
        )
        .withColumn("probability", average_probabilities(probability_cols))
        .withColumn("predicted", threshold_label(F.col("probability"), CUTOFF))
    )
    results = study.results.folder("ensemble")
    predictions = results.store("predictions", averaged)
    store_evaluation(
        results,
        predictions.withColumn("model", F.lit("ensemble")),
        "model",
        ["ensemble"],
        LABEL,
        CUTOFF,
    )
    return predictions


def _has_min_readings() -> Column:
    return F.col("n_readings") >= MIN_SERIES_ROWS
