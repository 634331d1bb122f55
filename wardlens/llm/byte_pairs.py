"""Byte-level BPE encoding, decoding and incremental editing of documents. No operation requires a shuffle.

A vocabulary is a ``.tiktoken`` rank file. Token ids match those that ``tiktoken`` produces for the same file with
``prefix_tables.SPLIT_PATTERN`` and no special tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import (
    BATCH_BYTES,
    balanced_slices,
    binary_array,
    split_batches_by_bytes,
    sizes_to_offsets,
    replace_text_column,
)
from wardlens.llm.corpus import IDENTITY_SCHEMA, select_text_bytes
from wardlens.llm.prefix_tables import PrefixEncoder, PrefixTableEncoder
from wardlens.llm.vocabularies import broadcast_encoder

OUTPUT_TYPES = {
    "ids": "array<int>",
    "packed_ids": "binary",
    "last_tokens": "array<int>",
    "decoded": "binary",
}


def encode_bytes(
    documents: DataFrame, ranks_path: str, outputs: Sequence[str] = ("ids",)
) -> DataFrame:
    """Encode each document and return the columns requested in ``outputs``:

    - ``ids``, or ``packed_ids`` as little-endian 32-bit integers;
    - ``last_tokens``, the last token of each byte prefix, used as input to ``append_text`` and ``edit_text``;
    - ``decoded``, the bytes that the ids decode to.

    Null or empty text produces no ids. Long text is encoded in full and in linear time, even if it is a single word.
    Invalid UTF-8 bytes are encoded as U+FFFD. Each input row produces one output row regardless of its id, including
    duplicates. Extra columns are ignored, and empty input produces an empty result.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, ranks_path, PrefixEncoder)
    get_table_encoder = (
        broadcast_encoder(spark, ranks_path, PrefixTableEncoder)
        if "last_tokens" in outputs
        else None
    )

    def build_output_columns(texts: pa.Array) -> dict[str, pa.Array]:
        ids, offsets = get_encoder().encode(texts)
        columns = {"ids": pa.ListArray.from_arrays(offsets, ids)}
        if "packed_ids" in outputs:
            columns["packed_ids"] = binary_array(ids.astype("<u4"), 4 * offsets).cast(
                pa.binary()
            )
        if "decoded" in outputs:
            columns["decoded"] = get_encoder().decode(ids, offsets).cast(pa.binary())
        if "last_tokens" in outputs:
            last_tokens, text_offsets = get_table_encoder().encode(texts)
            columns["last_tokens"] = pa.ListArray.from_arrays(text_offsets, last_tokens)
        return {name: columns[name] for name in outputs}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield replace_text_column(batch, **build_output_columns(batch["text"]))

    schema = ", ".join(
        [IDENTITY_SCHEMA, *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    return select_text_bytes(documents).mapInArrow(encode_batches, schema)


def decode_bytes(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` with the ``decoded`` bytes. Extra columns are ignored.

    The output is binary because a token sequence may end mid-character. Null or empty ``ids`` decode to empty
    bytes, and a null or out-of-vocabulary token id decodes to U+FFFD.
    """
    get_encoder = broadcast_encoder(encoded_df.sparkSession, ranks_path, PrefixEncoder)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in balanced_slices(token_counts, BATCH_BYTES):
                ids = batch["ids"][row_slice].flatten().fill_null(-1).to_numpy()
                decoded = (
                    get_encoder()
                    .decode(ids, sizes_to_offsets(token_counts[row_slice]))
                    .cast(pa.binary())
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    typed_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return typed_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def append_text(encoded_df: DataFrame, ranks_path: str, suffix: Column) -> DataFrame:
    """Append ``suffix`` to each encoded document. See ``edit_text`` for the input and output columns."""
    return edit_text(encoded_df, ranks_path, F.lit(None), F.lit(None), suffix)


def edit_text(
    encoded_df: DataFrame,
    ranks_path: str,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Replace the characters in ``[start, end)`` and return ``doc_id`` with the updated ``ids`` and ``last_tokens``.

    ``encoded_df`` must have ``doc_id`` and the ``last_tokens`` from ``encode_bytes``, which fully determine the text.
    The result matches re-encoding the edited text, but only prefix table entries near the edit are recomputed.

    Positions are zero-based. Null positions and those past the text map to its end; negative ones map to its start.
    If ``end`` precedes ``start``, nothing is removed. Null prefix tables and replacements are treated as empty.
    Each input row produces one output row.
    """
    get_encoder = broadcast_encoder(encoded_df.sparkSession, ranks_path, PrefixEncoder)

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in balanced_slices(
                batch["table"].value_lengths().to_numpy(), BATCH_BYTES
            ):
                edits = batch[row_slice].drop_columns("doc_id").to_pylist()
                prefix_tables = [get_encoder().edited(**edit) for edit in edits]
                ids = list(map(get_encoder().tokens.trace_back, prefix_tables))
                list_arrays = [
                    pa.array(values, pa.list_(pa.int32()))
                    for values in (ids, prefix_tables)
                ]
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], *list_arrays],
                    ["doc_id", "ids", "last_tokens"],
                )

    prefix_table = F.coalesce(F.col("last_tokens").cast("array<int>"), F.array())
    start, end = (
        F.greatest(F.coalesce(pos.cast("long"), F.size(prefix_table)), F.lit(0))
        for pos in (start, end)
    )
    typed_df = encoded_df.select(
        F.col("doc_id").cast("long"),
        prefix_table.alias("table"),
        start.alias("start"),
        end.alias("end"),
        F.make_valid_utf8(F.coalesce(replacement.cast("string"), F.lit(""))).alias(
            "replacement"
        ),
    )
    return typed_df.mapInArrow(
        edit_batches, "doc_id long, ids array<int>, last_tokens array<int>"
    )
