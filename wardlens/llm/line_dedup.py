"""Cross-document line deduplication for boilerplate such as menus and licence notices, using only DataFrame APIs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.storage import scratch, store

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns each input row as the struct ``document``, with its ``kept_text``, ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared by a 128-bit hash after trimming whitespace and lowercasing A-Z.
    A line of at least ``min_length`` characters that occurs in at least ``min_documents`` documents is kept only
    in the one with the smallest id, where all its occurrences are retained.

    A null or empty text counts as one empty line. Rows that share an id count as one document, as do all rows
    with a null id, which sort last. Duplicate rows each get an output row, and extra columns are nested in
    ``document`` to avoid name collisions. A very long text or line is processed whole, using a few times its size
    in memory. Empty input produces no rows.

    Only hashes and positions are aggregated and joined; the texts are shuffled at most once, for the join with
    the positions to drop.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    identity = F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("identity")
    drop_positions = _find_positions_to_drop(
        documents.select(identity, text.alias("text")), min_documents, min_length
    )
    joined = (
        documents.select(identity, F.struct("*").alias("document"))
        .join(drop_positions, "identity", "left")
        .select(
            "document",
            F.split(
                F.coalesce(F.col("document.text").cast("string"), F.lit("")), "\n"
            ).alias("lines"),
            F.coalesce("positions", F.array().cast("array<int>")).alias("positions"),
        )
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "positions"
    )
    return joined.select(
        "document",
        F.array_join(
            F.transform(keep_positions, lambda position: F.col("lines")[position]), "\n"
        ).alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("positions").cast("long").alias("n_dropped"),
    )


def _find_positions_to_drop(
    texts: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``positions`` of the lines to drop, for each ``identity`` that has any."""
    doc_id = F.col("identity.doc_id")
    with scratch(texts.sparkSession) as materialise:
        # Filter after the write; otherwise predicate pushdown would normalise every line twice.
        line_hashes = materialise(
            texts.select(
                "identity",
                F.posexplode(F.split("text", "\n")).alias("position", "line"),
            )
            .select(
                "identity", "position", _normalise_line(F.col("line")).alias("line")
            )
            .select(
                "identity",
                "position",
                F.when(F.length("line") >= min_length, _hash_line("line")).alias(
                    "hash"
                ),
            )
        ).where(F.col("hash").isNotNull())
        # Materialise so the join below reads plain scans and Spark can split partitions skewed by a very common line.
        duplicate_hashes = materialise(
            line_hashes.select("hash", doc_id)
            .distinct()
            .groupBy("hash")
            .agg(F.count("*").alias("n_documents"), F.min("doc_id").alias("owner"))
            .where(F.col("n_documents") >= min_documents)
            .select("hash", "owner")
        )
        return store(
            line_hashes.join(duplicate_hashes, "hash")
            .where(~doc_id.eqNullSafe(F.col("owner")))
            .groupBy("identity")
            .agg(F.collect_set("position").alias("positions"))
        )


def _normalise_line(line: Column) -> Column:
    return F.translate(
        F.btrim(line, F.lit(_WHITE_SPACE)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _hash_line(line_col: str) -> Column:
    return F.unhex(F.md5(line_col))
