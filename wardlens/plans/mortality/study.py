"""The averaging ensemble of the stay and note models, and the end-to-end study pipeline."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numeric import average_probabilities
from wardlens.functions.splits import is_test
from wardlens.models.logistic import LinearModel
from wardlens.models.text_model import TextModel
from wardlens.operators.estimates import compare_aucs
from wardlens.operators.joins import left_join_suffixed, prefilter_by_keys
from wardlens.plans.evaluation import store_evaluation
from wardlens.plans.mortality.cohort import LABEL
from wardlens.plans.mortality.tabular import (
    report_stay_model,
    score_usable_stays,
    load_or_fit_stay_model,
)
from wardlens.plans.mortality.text import (
    read_notes,
    report_note_model,
    load_or_fit_note_model,
)
from wardlens.session import run_concurrently
from wardlens.sources.results import ResultStore, work_table
from wardlens.sources.tables import read_stop_words, read_table

COMPARISONS = (("ensemble", "tabular"), ("ensemble", "text"), ("tabular", "text"))

log = logging.getLogger(__name__)


class MortalityStudy:
    """The study pipeline, holding its inputs and a result store with one subfolder per model."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.stays = read_table(spark, data_dir, "adult_icu")
        self.notes = read_notes(spark, data_dir)
        self.stop_words = read_stop_words(spark, data_dir)
        self.results = ResultStore.open(
            spark, output_dir, job="mortality", input=data_dir
        )

    def fit(self) -> tuple[LinearModel, TextModel]:
        """Load both models, fitting and saving any that are missing. Does not evaluate them."""
        stay_model, note_model = run_concurrently(
            self.spark,
            [
                lambda: load_or_fit_stay_model(
                    self.stays, self.results.folder("tabular")
                ),
                lambda: load_or_fit_note_model(
                    self.notes, self.stop_words, self.results.folder("text")
                ),
            ],
        )
        return stay_model, note_model

    def report_ensemble(
        self, stay_model: LinearModel, note_model: TextModel
    ) -> DataFrame:
        """Save the ensemble's ``predictions``, ``roc``, ``metrics`` and ``label_check``; return the predictions."""
        results = self.results.folder("ensemble")
        predictions = results.table(
            "predictions", lambda: self._predict(stay_model, note_model)
        )
        label_check = predictions.agg(
            F.count_if(F.col(LABEL) != F.col("note_label")).alias("n_label_mismatch"),
            F.count_if(F.col("note_id").isNull()).alias("n_without_note"),
        )
        tagged_predictions = predictions.withColumn("model", F.lit("ensemble"))
        store_evaluation(
            results,
            tagged_predictions,
            "model",
            ["ensemble"],
            LABEL,
            label_check=lambda: label_check,
        )
        n_mismatches, n_without_note = results.read(
            "label_check", label_check.schema
        ).first()
        if n_mismatches:
            log.error(
                "%d notes of test stays carry another label than their stay",
                n_mismatches,
            )
        log.info(
            "%d test stays have no note and were scored as empty text", n_without_note
        )
        return predictions.drop("note_label")

    def run(self) -> DataFrame:
        """Fit and evaluate all three models, reusing any saved results, and return the ``report``."""
        stay_model, note_model = self.fit()
        run_concurrently(
            self.spark,
            [
                lambda: report_stay_model(
                    self.stays, stay_model, self.results.folder("tabular")
                ),
                lambda: report_note_model(
                    self.notes, note_model, self.results.folder("text")
                ),
                lambda: self.report_ensemble(stay_model, note_model),
            ],
        )
        n_train = {
            "tabular": stay_model.n_train,
            "text": note_model.n_train,
            "ensemble": None,
        }
        summaries = [
            self.results.folder(name)
            .read("metrics")
            .select(
                "model",
                F.lit(n).cast("long").alias("n_train"),
                (F.col("n_positive") + F.col("n_negative")).alias("n_test"),
                F.col("n_positive").alias("n_deaths"),
                "auc",
                F.when(F.col("model") != "ensemble", F.col("accuracy")).alias(
                    "accuracy"
                ),
            )
            for name, n in n_train.items()
        ]
        return self.results.store("report", reduce(DataFrame.union, summaries))

    def _predict(self, stay_model: LinearModel, note_model: TextModel) -> DataFrame:
        scored = score_usable_stays(
            self.stays.where(is_test() & F.lit(note_model.is_fitted)), stay_model
        )
        stays = work_table(
            scored.select("icustay_id", LABEL, F.col("probability").alias("p_tabular"))
        )
        # Score notes before joining to stays so that only the scores are shuffled, not the text.
        notes = prefilter_by_keys(self.notes.drop("train"), stays, ["icustay_id"])
        joined = left_join_suffixed(
            stays,
            work_table(note_model.score(notes, "chartext", "p_text")),
            "icustay_id",
        )
        return joined.withColumn(
            "p_text", F.coalesce("p_text", note_model.score_of_empty_text())
        ).select(
            "icustay_id",
            "note_id",
            F.col(f"{LABEL}_x").alias(LABEL),
            "p_tabular",
            "p_text",
            average_probabilities(["p_tabular", "p_text"]).alias("probability"),
            F.col(f"{LABEL}_y").alias("note_label"),
        )


def ensemble_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average both models' probabilities per usable test stay and note. A missing note is scored as empty text."""
    study = MortalityStudy(spark, data_dir, output_dir)
    return study.report_ensemble(*study.fit())


def mortality_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the three models' AUCs pairwise on the same stays to test whether notes add predictive value.

    Each test stay counts once, using the mean score of its notes. The result is empty unless both models are fitted.
    """
    study = MortalityStudy(spark, data_dir, output_dir)
    models = study.fit()
    # Clamp the mean to [min, max] so that floating-point error in averaging equal scores cannot break a tie.
    mean_text_score = F.least(
        F.greatest(F.avg("p_text"), F.min("p_text")), F.max("p_text")
    )
    stay_scores = (
        study.report_ensemble(*models)
        .groupBy("icustay_id", LABEL, F.col("p_tabular").alias("tabular"))
        .agg(mean_text_score.alias("text"))
        .withColumn("ensemble", average_probabilities(["tabular", "text"]))
    )
    comparisons = compare_aucs(stay_scores, "icustay_id", LABEL, COMPARISONS)
    return comparisons.where(F.lit(all(model.is_fitted for model in models)))


def mortality_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study and return one row of test metrics per model. Reruns resume from saved results."""
    return MortalityStudy(spark, data_dir, output_dir).run()
