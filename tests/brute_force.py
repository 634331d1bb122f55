"""Brute-force reference implementations of the models and metrics, used to verify the library independently."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import regex

from tests.support import query
from wardlens.sources.schemas import CONTINUOUS_STAY_FEATURES, STAY_FEATURES, VITALS


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def auc(scores, labels) -> float | None:
    """Compute ROC AUC by comparing all positive-negative pairs."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def f1(predicted, labels) -> float:
    predicted = np.asarray(predicted) == 1
    labels = np.asarray(labels) == 1
    return 2 * (predicted & labels).sum() / max(predicted.sum() + labels.sum(), 1)


def complete(df: pd.DataFrame, features, label: str) -> pd.DataFrame:
    return df[
        np.isfinite(df[list(features)].astype(float)).all(axis=1)
        & df[label].isin([0, 1])
    ]


class RidgeLogisticRegression:
    """L2 logistic regression with min-max scaling, fit by iteratively reweighted least squares on the full matrix."""

    def __init__(
        self,
        train_df: pd.DataFrame,
        features,
        scaled_features,
        label: str,
        inverse_reg: float,
    ):
        self.features = list(features)
        self.scaled = list(scaled_features)
        self.low = train_df[self.scaled].min()
        self.span = (train_df[self.scaled].max() - self.low).replace(0, np.inf)
        x = self._matrix(train_df)
        y = train_df[label].to_numpy(float)
        penalty = np.eye(x.shape[1])[:-1] / math.sqrt(inverse_reg)
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = sigmoid(x @ w)
            sqrt_variance = np.sqrt(p * (1 - p))
            targets = np.append(
                sqrt_variance * (x @ w) + (y - p) / sqrt_variance,
                np.zeros(len(penalty)),
            )
            w = np.linalg.lstsq(
                np.vstack([x * sqrt_variance[:, None], penalty]), targets
            )[0]
        self.weights = pd.Series(w, [*self.features, "(intercept)"])

    def margin(self, df: pd.DataFrame) -> pd.Series:
        return pd.Series(self._matrix(df) @ self.weights.to_numpy(), df.index)

    def probability(self, df: pd.DataFrame) -> pd.Series:
        return sigmoid(self.margin(df))

    def _matrix(self, df: pd.DataFrame) -> np.ndarray:
        x = df[self.features].astype(float)
        x[self.scaled] = (x[self.scaled] - self.low) / self.span
        return x.assign(one=1.0).to_numpy()


def load_complete_stays(data_dir: str) -> pd.DataFrame:
    stays = query(data_dir, "FROM adult_icu ORDER BY icustay_id").set_index(
        "icustay_id"
    )
    return complete(stays, STAY_FEATURES, "mort_icu")


def fit_stay_model(
    stays: pd.DataFrame, inverse_reg: float = 1.0
) -> RidgeLogisticRegression:
    return RidgeLogisticRegression(
        stays[stays.train == 1],
        STAY_FEATURES,
        CONTINUOUS_STAY_FEATURES,
        "mort_icu",
        inverse_reg,
    )


def stop_words(data_dir: str) -> set[str]:
    return set(query(data_dir, "FROM stop_words").word)


def tokens(text: str | None, stop_set: set[str]) -> list[str]:
    return [
        token
        for token in regex.findall(r"[\p{L}\p{N}_]+", text or "")
        if token not in stop_set
    ]


def tokenize_for_topics(text: str | None, stop_set: set[str]) -> list[str]:
    return tokens((text or "").lower(), stop_set)


def extract_risk_terms(text: str | None, stop_set: set[str]) -> list[str]:
    return [
        term
        for term in tokenize_for_topics(" ".join(tokens(text, stop_set)), set())
        if len(term) >= 2
    ]


def fit_l1_logistic(
    x: np.ndarray, y: np.ndarray, inverse_reg: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit L1 logistic regression by coordinate descent until the KKT conditions hold within tolerance."""
    w, intercept = np.zeros(x.shape[1]), 0.0
    while True:
        margin = x @ w + intercept
        residual = inverse_reg * (sigmoid(margin) - y)
        gradient = x.T @ residual
        kkt_violations = np.where(
            w == 0, np.abs(gradient) - 1, np.abs(gradient + np.sign(w))
        )
        if max(kkt_violations.max(initial=0), abs(residual.sum())) < 1e-7:
            return w, intercept
        for j in np.flatnonzero(kkt_violations > 0):
            curvature = inverse_reg * x[:, j] @ x[:, j] / 4
            unpenalized = (
                w[j] - inverse_reg * x[:, j] @ (sigmoid(margin) - y) / curvature
            )
            soft_thresholded = np.sign(unpenalized) * max(
                abs(unpenalized) - 1 / curvature, 0
            )
            margin += (soft_thresholded - w[j]) * x[:, j]
            w[j] = soft_thresholded
        intercept -= 4 * (sigmoid(margin) - y).mean()


class NoteModel:
    """L1 logistic regression on dense TF-IDF features."""

    def __init__(self, data_dir: str):
        self.stop = stop_words(data_dir)
        self.notes = query(data_dir, "FROM adult_notes ORDER BY note_id").set_index(
            "note_id"
        )
        train_df = self.notes[self.notes.train == 1]
        doc_counts = Counter(
            term
            for text in train_df.chartext
            for term in set(extract_risk_terms(text, self.stop))
        )
        self.doc_freq = pd.Series(doc_counts).sort_index()
        self.idf = np.log((1 + len(train_df)) / (1 + self.doc_freq.to_numpy())) + 1
        labelled_df = train_df[train_df.mort_icu.isin([0, 1])]
        self.x = self.vectors(labelled_df.chartext)
        self.y = labelled_df.mort_icu.to_numpy()
        weights, self.intercept = fit_l1_logistic(self.x, self.y)
        self.weights = pd.Series(weights, self.doc_freq.index)

    def vectors(self, texts) -> np.ndarray:
        x = np.zeros((len(texts), len(self.idf)))
        for row, text in zip(x, texts):
            term_indices = self.doc_freq.index.get_indexer(
                extract_risk_terms(text, self.stop)
            )
            np.add.at(row, term_indices[term_indices >= 0], 1)
        x *= self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)

    def probability(self, texts) -> np.ndarray:
        return sigmoid(self.vectors(texts) @ self.weights.to_numpy() + self.intercept)


def load_vital_series(data_dir: str) -> pd.DataFrame:
    """Load all vital-sign series with at least two readings, including the split and label where available."""
    series = query(
        data_dir,
        """SELECT itemid, hadm_id, train, hypertension,
                  list(valuenum ORDER BY charttime NULLS LAST, valuenum) AS readings
           FROM hypertension_charts LEFT JOIN hypertension_patients USING (hadm_id)
           WHERE isfinite(valuenum) AND hadm_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2""",
    )
    series["vital"] = series.itemid.map(VITALS)
    return series.dropna(subset="vital").set_index(["vital", "hadm_id"]).sort_index()


def lstm_probability(network, readings) -> float:
    """Run the standard LSTM forward pass on a single series, one time step at a time."""
    weights = network.weights.astype(float)
    w_input, w_recurrent, bias, w_output, (output_bias,) = np.split(
        weights, [128, 4224, 4352, 4384]
    )
    hidden = cell = np.zeros(32)
    for value in readings:
        x = (value - network.mean) / network.deviation if network.deviation else 0.0
        i, f, g, o = (
            x * w_input + hidden @ w_recurrent.reshape(32, 128) + bias
        ).reshape(4, 32)
        cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
        hidden = sigmoid(o) * np.tanh(cell)
    return float(sigmoid(hidden @ w_output + output_bias))


def umass_coherence(terms, documents: list[set[str]]) -> float:
    postings = {
        term: {i for i, document in enumerate(documents) if term in document}
        for term in terms
    }
    n = len(documents)
    return np.mean(
        [
            math.log(
                (len(postings[a] & postings[b]) / n + 1e-12) / (len(postings[a]) / n)
            )
            for a, b in combinations(terms, 2)
        ]
    )
