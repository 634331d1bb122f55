"""Jobs that take (spark, data_dir) and run each operator on a full corpus directory with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.byte_pairs import encode_bytes
from wardlens.llm.corpus import (
    filter_documents_by_id,
    read_corpus_table,
    stream_documents,
)
from wardlens.llm.decontamination import detect_contamination
from wardlens.llm.embedding_dedup import find_near_duplicate_vectors
from wardlens.llm.filter_audit import audit_filters
from wardlens.llm.line_dedup import drop_repeated_lines
from wardlens.llm.pieces import encode_pieces
from wardlens.llm.quality import classify_quality, fit_language_model
from wardlens.llm.sharding import assign_shards
from wardlens.llm.simhash import find_near_duplicate_groups
from wardlens.llm.spelling import group_spellings, extract_word_occurrences
from wardlens.llm.token_counts import count_tokens
from wardlens.llm.token_store import write_token_store
from wardlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from wardlens.llm.vocabularies import tokenizer_path
from wardlens.session import new_checkpoint_path

N_SHARDS = 16
END_ID = 2
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.7
# Vocabulary files, resolved against the job's ``tokenizer_dir``, which defaults to TOKENIZER_DIR.
LOWER_CASE_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size (bytes plus one) and checksum. Null text is treated as empty.

    The balancing strategy (``law``) is ``rows``: shard row counts differ by at most one. Assignment therefore depends
    on the other documents, so ``grown_shard``, which only a purely key-based strategy can guarantee, is null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    metric_columns = (F.length(text).cast("long") + 1).alias("size"), F.crc32(
        text
    ).alias("text_crc32")
    return assign_shards(
        _read_documents(spark, data_dir).select("doc_id", *metric_columns),
        N_SHARDS,
        tie="text_crc32",
    ).select(
        "document.*",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, using a model fitted on all documents labelled as good."""
    documents = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    trusted_df = filter_documents_by_id(documents, labels.where(F.col("quality") == 1))
    model = fit_language_model(trusted_df, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return classify_quality(documents, model).drop("text_hash")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, length and checksum."""
    path = output_dir or new_checkpoint_path(spark, "tokens")
    vocabulary_path = tokenizer_path(LOWER_CASE_TOKENIZER, tokenizer_dir)
    token_store = write_token_store(
        _read_documents(spark, data_dir), path, vocabulary_path, END_ID
    )
    n_tokens = F.shiftright(F.length("ids"), 2).cast("long").alias("n_tokens")
    return token_store.read(packed=True).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint, near-duplicate group and ``kept`` flag."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id", "kept"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first; return each document's total and dropped line counts and output hash."""
    return drop_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.95, near-duplicate group and ``kept`` flag."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's toxicity score and prediction at ``TOXICITY_THRESHOLD``.

    Labels of ``held_out`` documents are excluded from training.
    """
    scored_df = score_toxicity(
        _read_documents(spark, data_dir),
        train_toxicity_model(spark, data_dir, tokenizer_dir),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def train_toxicity_model(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out one third for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(
        _read_documents(spark, data_dir),
        labels,
        tokenizer_path(LOWER_CASE_TOKENIZER, tokenizer_dir),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, with a hash of the matching item ids."""
    return detect_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def likeliest_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ids of each document's best-scoring SentencePiece segmentation, and whether they round-trip."""
    return piece_ids(_read_documents(spark, data_dir), tokenizer_dir)


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like ``likeliest_pieces``, but apply the model's BPE merges so the ids match the ``sentencepiece`` library."""
    return piece_ids(_read_documents(spark, data_dir), tokenizer_dir, rule="merges")


def piece_ids(
    documents: DataFrame, tokenizer_dir: str | None = None, rule: str = "scores"
) -> DataFrame:
    """Return each document's ``n_tokens``, ``ids`` and ``round_trip``, using the given ``encode_pieces`` rule."""
    encoded_df = encode_pieces(
        documents, tokenizer_path(PIECE_MODEL, tokenizer_dir), rule
    )
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def filter_interactions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report what the five standard filters remove per language, at each step of all 120 permutations.

    With a ``state_dir``, reruns are incremental and read only newly added files.
    """
    return audit_filters(
        stream_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels"),
        state_dir,
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of its ids and decoded bytes."""
    ranks_path = tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return encode_bytes(
        _read_documents(spark, data_dir), ranks_path, ["packed_ids", "decoded"]
    ).select(
        "doc_id",
        F.shiftright(F.length("packed_ids"), 2).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling it is likely a variant of."""
    return group_spellings(extract_word_occurrences(_read_documents(spark, data_dir)))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
