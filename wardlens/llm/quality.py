"""Perplexity-based quality filtering with a Kneser-Ney language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.corpus import IDENTITY_COLUMNS
from wardlens.llm.kneser_ney import NgramModels, fit_kneser_ney
from wardlens.llm.ngram_scoring import compute_log_likelihoods
from wardlens.llm.ngrams import SHARED, NgramSpec, count_ngrams
from wardlens.llm.storage import scratch, store
from wardlens.operators.ordering import OrderedGroups, group_total, position


def fit_language_model(
    trusted_df: DataFrame, tokenizer_path: str, order: int = 3, path: str | None = None
) -> NgramModels:
    """Fit an interpolated modified Kneser-Ney model on ``trusted_df``, without sampling or pruning.

    The weights table is written to ``path`` or the shared directory. Empty input gives a uniform distribution over
    tokens.
    """
    ngram_spec = NgramSpec.of(tokenizer_path, order)
    with scratch(trusted_df.sparkSession) as materialise:
        return fit_kneser_ney(
            count_ngrams(trusted_df, ngram_spec, materialise),
            ngram_spec,
            [SHARED],
            materialise,
            path,
        )


def classify_quality(
    documents: DataFrame, model: NgramModels, keep_fraction: float = 0.875
) -> DataFrame:
    """Return each document's ``lang``, ``n_tokens``, ``perplexity``, per-language ``threshold`` and ``kept`` flag.

    The threshold is the exact ``keep_fraction`` quantile of perplexity within the language: the smallest value
    with at least that fraction of documents at or below it. Documents tied at the threshold are kept.

    Null or empty text is scored as an immediate end of sequence, which has low probability unless the training data
    included such texts. Long texts are not truncated. Null ``lang`` values form their own group. Every row is counted
    and scored regardless of its id. Extra columns are ignored, and empty input returns no rows.
    """
    if not 0 < keep_fraction <= 1:
        raise ValueError("The share to keep must be above 0 and at most 1")
    perplexity = F.exp(-F.col(SHARED) / F.col("n_tokens")).alias("perplexity")
    scored_df = store(
        compute_log_likelihoods(documents, model, ["lang"]).select(
            *IDENTITY_COLUMNS, "lang", "n_tokens", perplexity
        )
    )
    is_quantile = F.col("rank") == F.ceil(
        F.col("n_documents") * F.lit(keep_fraction).cast("decimal(13, 12)")
    )
    return (
        OrderedGroups.of(scored_df, ["lang"], ["perplexity", *IDENTITY_COLUMNS])
        .add(rank=position(), n_documents=group_total(F.lit(1)))
        .add(
            threshold=group_total(
                F.when(is_quantile, F.col("perplexity")).otherwise(0.0)
            )
        )
        .rows()
        .select(
            *scored_df.columns,
            "threshold",
            (F.col("perplexity") <= F.col("threshold")).alias("kept"),
        )
    )
