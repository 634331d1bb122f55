"""Fixtures that provide small corpora and vocabulary files for the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.llm import made_up
from wardlens.llm import queries
from wardlens.llm.vocabularies import tokenizer_path
from wardlens.session import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash",
    "document",
    "identity",
    "row",
    "key",
    "shard",
    "slot",
    "fingerprint",
    "kept",
    "score",
    "toxic",
    "n_tokens",
    "ids",
    "position",
    "lines",
    "segment",
    "start",
    "count",
    "rank",
    "node",
    "vector",
    "first",
    "a.b",
)


@pytest.fixture(scope="session")
def table(spark):
    """Factory that builds a multi-partition DataFrame with extra columns to expose column name collisions."""

    def build_df(rows, schema: str = "doc_id long, text string"):
        extra_columns_ddl = "".join(
            f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES
        )
        return create_local_dataframe(
            spark,
            [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows],
            schema + extra_columns_ddl,
        ).repartition(3)

    return build_df


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Edge-case (id, text) rows with nulls, blanks, ties, duplicates, rare characters and one very long text."""
    return made_up.edge_case_documents()


@pytest.fixture(scope="session")
def piece_model() -> str:
    """Path to a SentencePiece BPE model."""
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    """Path to a BPE tokenizer that lowercases text and drops whitespace."""
    return tokenizer_path(queries.LOWER_CASE_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    """Path to a byte-level BPE tokenizer."""
    return tokenizer_path(queries.BYTE_TOKENIZER)
