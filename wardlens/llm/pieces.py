"""SentencePiece encoding and decoding of a corpus. Both run per partition, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import (
    BATCH_BYTES,
    balanced_slices,
    split_batches_by_bytes,
    sizes_to_offsets,
    replace_text_column,
)
from wardlens.llm.corpus import IDENTITY_SCHEMA, select_text_bytes
from wardlens.llm.piece_model import MergeOrderSearch, PieceModel, SharedPrefixViterbi
from wardlens.llm.vocabularies import broadcast_encoder

SEGMENTATION_RULES = {"scores": SharedPrefixViterbi, "merges": MergeOrderSearch}


def encode_pieces(
    documents: DataFrame, model_path: str, rule: str = "scores"
) -> DataFrame:
    """Encode each document to piece ``ids``, with a ``round_trip`` flag for whether they decode to the original text.

    The distinct boundary-marked words in a batch are sorted into a trie and segmented by a single Viterbi search that
    reuses forward scores for common prefixes. The ``scores`` rule maximises the sum of piece scores, breaking ties by
    the longer last piece; for a unigram model this matches the ``sentencepiece`` library except on ties.
    For a BPE model the library applies merges instead, and the ``merges`` rule reproduces its ids exactly.

    Null or empty text produces no ids. Long text is encoded in linear time without truncation, but a span with no
    spaces or delimiters gets no prefix reuse and costs seconds and about 150 MB per megabyte. The round trip fails
    where the model is lossy: it treats the boundary marker U+2581 as a space, and may normalise or lack characters.
    Every row is encoded regardless of its id, extra columns are ignored, and empty input returns no rows.
    """
    get_model = broadcast_encoder(
        documents.sparkSession, model_path, SEGMENTATION_RULES[rule]
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ids, offsets = get_model().encode(batch["text"])
            decoded = get_model().decode(ids, offsets)
            is_lossless = [
                text.encode() == original
                for text, original in zip(decoded, batch["text"].to_pylist())
            ]
            yield replace_text_column(
                batch,
                ids=pa.ListArray.from_arrays(offsets, ids),
                round_trip=is_lossless,
            )

    return select_text_bytes(documents).mapInArrow(
        encode_batches, f"{IDENTITY_SCHEMA}, ids array<int>, round_trip boolean"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` to ``doc_id`` and ``text``. Extra columns are ignored.

    A null or empty array decodes to an empty string. Control pieces are dropped, null and out-of-vocabulary ids
    decode as the unknown piece, and byte pieces that form invalid UTF-8 decode as U+FFFD.
    """
    get_model = broadcast_encoder(encoded_df.sparkSession, model_path, PieceModel)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in balanced_slices(sizes, BATCH_BYTES):
                ids = batch["ids"][row_slice].flatten().fill_null(-1).to_numpy()
                texts = get_model().decode(ids, sizes_to_offsets(sizes[row_slice]))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    typed_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return typed_df.mapInArrow(decode_batches, "doc_id long, text string")
