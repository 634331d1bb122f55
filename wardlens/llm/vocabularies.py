"""Locate the vocabulary files of public tokenizers and broadcast them to executors."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from wardlens.llm.batches import broadcast_per_worker
from wardlens.llm.json_tokenizer import JsonEncoder
from wardlens.llm.piece_model import PieceModel
from wardlens.llm.span_encoding import SpanEncoder

EncoderFactory = Callable[[bytes], SpanEncoder]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def vocabulary_size(path: str) -> int:
    """Return the highest token id plus one."""
    return _get_encoder_factory(path)(Path(path).read_bytes()).n_ids


def broadcast_encoder(
    spark: SparkSession, path: str, factory: EncoderFactory | None = None
) -> Callable[[], SpanEncoder]:
    """Broadcast a vocabulary file and return a function that tasks call to get its encoder.

    Executors need no local copy of the file. The encoder is built once per Python worker, and its cache is reused
    across tasks.
    """
    return broadcast_per_worker(
        spark, factory or _get_encoder_factory(path), Path(path).read_bytes()
    )


def _get_encoder_factory(path: str) -> EncoderFactory:
    return PieceModel if str(path).endswith(".model") else JsonEncoder
