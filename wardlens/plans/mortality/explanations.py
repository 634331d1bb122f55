"""Feature attributions for test predictions. Both models are linear, so log-odds decompose exactly by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.splits import is_binary, is_test, is_train
from wardlens.models.logistic import LinearModel
from wardlens.models.text_model import TextModel
from wardlens.operators.rows import drop_incomplete
from wardlens.plans.mortality.cohort import LABEL
from wardlens.plans.mortality.study import MortalityStudy
from wardlens.session import create_local_dataframe

BASELINE = "(baseline)"
SCHEMA = "model string, record_id bigint, feature string, value double, contribution double, rank int"


def mortality_risk_explanations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the contribution of each stay feature or note term to the log-odds of every test prediction.

    A record's features are ranked from 1 by absolute ``contribution``, and its baseline has rank 0. Together they
    sum to its log-odds. The study's saved models are reused if present in ``output_dir``. A model that could not be
    fitted produces no rows.
    """
    study = MortalityStudy(spark, data_dir, output_dir)
    stay_model, note_model = study.fit()
    result = create_local_dataframe(spark, [], SCHEMA)
    if stay_model.is_fitted:
        valid_df = drop_incomplete(study.stays, list(stay_model.weights), LABEL)
        result = result.union(
            explain_stays(
                valid_df.where(is_test()), valid_df.where(is_train()), stay_model
            )
        )
    if note_model.is_fitted:
        result = result.union(
            explain_notes(study.notes.where(is_test() & is_binary(LABEL)), note_model)
        )
    return result


def explain_stays(
    stays: DataFrame, reference_stays: DataFrame, model: LinearModel
) -> DataFrame:
    """Compute feature contributions for complete stays relative to the mean of ``reference_stays``.

    The baseline is the log-odds at that mean. Ranking requires no shuffle.
    """
    inputs = {name: model.scaled_input(name) for name in model.weights}
    means = dict(
        zip(
            inputs,
            reference_stays.selectExpr(
                *(f"avg({expr})" for expr in inputs.values())
            ).first(),
        )
    )
    baseline = model.intercept + sum(
        weight * means[name] for name, weight in model.weights.items()
    )
    structs = ", ".join(
        f"struct('{name}' AS feature, {inputs[name]} - {means[name]!r}D AS value, {weight!r}D AS weight)"
        for name, weight in model.weights.items()
    )
    contributions = f"transform(array({structs}), e -> struct(-abs(e.value * e.weight), e.feature, e.value, e.weight))"
    ranked = stays.select(
        "icustay_id", F.posexplode(F.sort_array(F.expr(contributions)))
    ).selectExpr(
        "icustay_id",
        "col.feature",
        "col.value",
        "col.value * col.weight AS contribution",
        "pos + 1 AS rank",
    )
    return _with_baseline("tabular", ranked, stays.select("icustay_id"), baseline)


def explain_notes(notes: DataFrame, model: TextModel) -> DataFrame:
    """Return each in-vocabulary term's TF-IDF value and contribution per note. The baseline is an empty note."""
    vectors = model.vectors(notes.select("note_id", "chartext"), "chartext")
    contribution = F.col("value") * F.col("weight")
    rank = F.row_number().over(
        Window.partitionBy("note_id").orderBy(F.abs(contribution).desc(), "term")
    )
    ranked = vectors.select("note_id", "term", "value", contribution, rank)
    return _with_baseline("text", ranked, notes.select("note_id"), model.intercept)


def _with_baseline(
    model: str, ranked: DataFrame, record_ids: DataFrame, baseline: float
) -> DataFrame:
    df = ranked.union(
        record_ids.select("*", F.lit(BASELINE), F.lit(None), F.lit(baseline), F.lit(0))
    )
    return df.toDF("record_id", "feature", "value", "contribution", "rank").select(
        F.lit(model).alias("model"), "*"
    )
