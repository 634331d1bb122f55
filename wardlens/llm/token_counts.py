"""Compute exact token counts in a single pass without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.llm.batches import (
    BATCH_BYTES,
    split_batches_by_bytes,
    get_bytes_and_offsets,
    replace_text_column,
)
from wardlens.llm.corpus import IDENTITY_SCHEMA, select_text_bytes
from wardlens.llm.vocabularies import broadcast_encoder


def count_tokens(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return each document's UTF-8 size ``n_bytes`` and ``n_tokens``, without adding BOS, EOS or other special tokens.

    Counts match the ``sentencepiece`` library for a ``.model`` file and ``tokenizers`` for any other file.
    Documents are processed in batches of roughly equal byte size and split at safe boundaries. The tokenizer
    encodes the spans in batches, and only the lengths are returned to Spark.

    Null and empty texts have zero bytes and tokens, and long texts are not truncated. Text with no safe boundary,
    such as base64, is tokenized as a single span, which needs on the order of 100 times its size in memory.
    Every row produces a result regardless of its id, extra columns are ignored, and empty input returns no rows.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, batch_bytes):
            n_bytes = np.diff(get_bytes_and_offsets(batch["text"])[1])
            yield replace_text_column(
                batch, n_bytes=n_bytes, n_tokens=get_encoder().count(batch["text"])
            )

    return select_text_bytes(documents).mapInArrow(
        count_batch_tokens, f"{IDENTITY_SCHEMA}, n_bytes long, n_tokens long"
    )
