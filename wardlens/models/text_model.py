"""A risk model on free text: TF-IDF over an unpruned vocabulary, then sparse logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.numeric import sigmoid
from wardlens.functions.splits import is_binary
from wardlens.functions.text import risk_terms
from wardlens.models.logistic import INTERCEPT
from wardlens.models.sparse_logistic import SparseRegression
from wardlens.operators.terms import Vocabulary, term_counts, term_frequencies, with_idf
from wardlens.session import create_local_dataframe
from wardlens.sources.results import ResultStore


def fit_text_model(
    train_df: DataFrame,
    key: str,
    text_col: str,
    label_col: str,
    stop_words: Sequence[str],
    strength: float = 1.0,
    progress: ResultStore | None = None,
) -> DataFrame:
    """Fit the vocabulary on all rows of ``train_df`` and the weights on those with a 0/1 label.

    The text is read once. Returns the model as a single table, to be persisted and loaded with
    ``TextModel.from_table``: ``doc_freq``, ``idf`` and ``weight`` per ``term``, plus an intercept row
    that also holds ``n_train``, ``iterations`` and ``stop_words``. The term counts and every solver
    pass are checkpointed to ``progress``, so an interrupted fit can resume.
    """
    progress = progress or ResultStore.open(train_df.sparkSession, None)
    class_counts = [
        F.count_if(F.col(label_col) == 1).alias("n_positive"),
        F.count_if(F.col(label_col) == 0).alias("n_negative"),
    ]
    n_documents, n_positive, n_negative = train_df.agg(
        F.count("*"), *class_counts
    ).first()
    counts_df = progress.store(
        "counts",
        term_counts(train_df.select(key, label_col, _tokenize(text_col, stop_words))),
    )
    terms_df = progress.store(
        "terms", with_idf(term_frequencies(counts_df, *class_counts), n_documents)
    )
    regression = SparseRegression(
        counts_df.where(is_binary(label_col)),
        terms_df,
        key,
        label_col,
        n_positive,
        n_negative,
        strength,
    )
    fit = regression.fit(progress)
    summary_df = create_local_dataframe(
        train_df.sparkSession,
        [
            (
                INTERCEPT,
                fit.intercept,
                n_positive + n_negative,
                fit.iterations,
                list(stop_words),
            )
        ],
        "term string, weight double, n_train bigint, iterations int, stop_words array<string>",
    )
    weights_df = terms_df.select("term", "doc_freq", "idf").join(
        fit.weights, "term", "left"
    )
    if fit.intercept is not None:
        weights_df = weights_df.fillna(0.0, ["weight"])
    return weights_df.unionByName(summary_df, allowMissingColumns=True)


@dataclass(frozen=True)
class TextModel:
    """A persisted text model. If the training data lacked a class, all weights and scores are null."""

    table: DataFrame
    vocabulary: Vocabulary
    intercept: float | None
    n_train: int
    stop_words: Sequence[str]

    @classmethod
    def from_table(cls, table: DataFrame) -> TextModel:
        """Load the persisted output of ``fit_text_model``. Only the intercept row is collected."""
        is_summary = F.col("term") == INTERCEPT
        (summary,) = table.where(is_summary).collect()
        return cls(
            table,
            Vocabulary(table.where(~is_summary)),
            summary.weight,
            summary.n_train,
            summary.stop_words,
        )

    @property
    def is_fitted(self) -> bool:
        """Whether the model has fitted weights."""
        return self.intercept is not None

    def score_of_empty_text(self) -> Column:
        """Return the predicted probability for a text with no in-vocabulary terms."""
        return sigmoid(F.lit(self.intercept).cast("double"))

    def score(
        self, df: DataFrame, text_col: str, output_col: str = "probability"
    ) -> DataFrame:
        """Replace ``text_col`` with the predicted probability. The other columns must uniquely identify each row.

        Identical texts get exactly the same score.
        """
        key_cols = [column for column in df.columns if column != text_col]
        documents = df.select(*key_cols, _tokenize(text_col, self.stop_words))
        tf_idf = F.col("term_count") * F.col("idf")
        sum_exprs = {"_product": tf_idf * F.col("weight"), "_square": tf_idf * tf_idf}
        sums_df = self.vocabulary.sums(
            term_counts(documents), key_cols, ["idf", "weight"], **sum_exprs
        )
        normalized_dot = F.try_divide("_product", F.sqrt("_square"))
        margin = F.lit(self.intercept).cast("double") + F.coalesce(
            normalized_dot, F.lit(0.0)
        )
        return sums_df.select(*key_cols, sigmoid(margin).alias(output_col))

    def vectors(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode ``text_col`` into in-vocabulary terms, each with its L2-normalized TF-IDF ``value`` and ``weight``."""
        key_cols = [column for column in df.columns if column != text_col]
        documents = df.select(*key_cols, _tokenize(text_col, self.stop_words))
        tf_idf = F.col("term_count") * F.col("idf")
        normalized = tf_idf / F.sqrt(
            F.sum(tf_idf * tf_idf).over(Window.partitionBy(*key_cols))
        )
        matched_df = self.vocabulary.attach(term_counts(documents), ["idf", "weight"])
        return matched_df.select(*key_cols, "term", normalized.alias("value"), "weight")


def _tokenize(text_col: str, stop_words: Sequence[str]) -> Column:
    return risk_terms(text_col, stop_words).alias("tokens")
