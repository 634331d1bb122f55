"""End-to-end tests for the corpus jobs and pipeline on sample corpora."""

import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.made_up import generate_text
from tests.llm.test_byte_pairs import load_tiktoken_encoder
from tests.llm.test_language_models import LABELS_SCHEMA, generate_toxic_text
from tests.llm.test_tokens import library
from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    stopped_at,
    snapshot_data_files,
    to_pandas,
)
from wardlens.llm import queries
from wardlens.llm.__main__ import main
from wardlens.llm.token_store import TokenStore
from wardlens.llm.vocabularies import tokenizer_path
from wardlens.session import get_checkpoint_dir, create_local_dataframe


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
        .text.to_dict()
    )


@pytest.fixture(scope="module")
def planted_dir(spark, table, odd_rows, tmp_path_factory) -> str:
    """Write a synthetic corpus with known test cases for each pipeline stage and return its directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    boilerplate = "All rights reserved by nobody"
    labelled_docs = [
        (i, generate_text(i) if i % 5 else generate_toxic_text(i))
        for i in range(1000, 1400)
    ]
    injected_docs = [
        (100, generate_toxic_text(100)),
        (101, f"{generate_text(101)}\n{boilerplate}"),
        (102, f"{boilerplate}\n{generate_text(102)}"),
        (103, generate_text(103, 600)),
        (104, generate_text(103, 600).replace("\n", " ")),
        (105, f"{generate_text(105)} {generate_text(77, 12)}"),
    ]
    documents = [
        (i, text, len(text or ""))
        for i, text in labelled_docs + injected_docs + odd_rows
    ]
    table(documents, "doc_id long, text string, n_chars long").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_local_dataframe(
        spark, [(i, int(i % 5 == 0)) for i, _ in labelled_docs], LABELS_SCHEMA
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    table([(1, generate_text(77, 12))], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "path",
    sorted(Path(queries.__file__).parent.glob("*.sql")),
    ids=lambda path: path.stem,
)
def test_job_matches_reference_sql(spark, sample_dir, path):
    assert_same_rows(
        getattr(queries, path.stem)(spark, sample_dir),
        run_sql(sample_dir, path.read_text()),
    )


def test_document_shards(spark, sample_dir, texts):
    actual = to_pandas(queries.document_shards(spark, sample_dir), "doc_id")
    assert actual["size"].tolist() == [
        len(text.encode()) + 1 for text in texts.values()
    ]
    assert actual.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in texts.values()
    ]
    assert (
        set(actual.shard) == set(range(16)) and np.ptp(actual.shard.value_counts()) <= 1
    )


def test_stored_token_ids(spark, sample_dir, texts, word_tokenizer):
    encode = library(word_tokenizer)
    expected = []
    start = 0
    for doc_id, text in texts.items():
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)


def test_token_counts_and_sentence_pieces(
    spark, sample_dir, texts, byte_tokenizer, piece_model
):
    counts = zip(texts.items(), map(len, map(library(byte_tokenizer), texts.values())))
    expected = [
        (doc_id, len(text.encode()), n, n > 512) for (doc_id, text), n in counts
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)
    pieces = zip(texts, map(library(piece_model), texts.values()))
    assert rows(queries.sentence_pieces(spark, sample_dir)) == [
        (i, len(ids), ids, True) for i, ids in pieces
    ]


def test_likeliest_pieces(spark, sample_dir, texts, piece_model):
    pieces = zip(texts, map(plain.ReferenceViterbiEncoder(piece_model), texts.values()))
    assert rows(queries.likeliest_pieces(spark, sample_dir)) == [
        (i, len(ids), ids, True) for i, ids in pieces
    ]


def test_byte_pair_digests(spark, sample_dir, texts):
    encode = load_tiktoken_encoder(
        Path(tokenizer_path(queries.BYTE_RANKS)).read_bytes()
    )
    encoded = {doc_id: np.array(encode(text), "<u4") for doc_id, text in texts.items()}
    expected = [
        (i, len(ids), sha256(ids).hexdigest(), sha256(texts[i].encode()).hexdigest())
        for i, ids in encoded.items()
    ]
    assert_same_rows(queries.byte_pair_digests(spark, sample_dir), expected)


def test_simhash_groups(spark, sample_dir, texts):
    fingerprints = list(map(plain.simhash, texts.values()))
    groups = plain.min_component_ids(
        list(texts), plain.find_hamming_pairs(fingerprints, 3)
    )
    expected = [
        (i, f"{fingerprint % (1 << 64):016x}", group, i == group)
        for i, fingerprint, group in zip(texts, fingerprints, groups)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_toxicity_on_held_out_labels(spark, large_sample_dir):
    scores = to_pandas(queries.toxicity_scores(spark, large_sample_dir))
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_sample_dir}/labels.parquet")
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[0] < 0.01 and positive_rate[1] > 0.9


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, sample_dir, tmp_path):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.doc_id]
    labels.assign(toxic=labels.toxic ^ np.int32(held_out)).to_parquet(
        tmp_path / "labels.parquet"
    )
    documents = pd.read_parquet(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    documents.to_parquet(tmp_path / "documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, sample_dir),
        0,
    )


def test_quality_on_held_out_labels(spark, large_sample_dir, tmp_path):
    labels = pd.read_parquet(f"{large_sample_dir}/labels.parquet")
    labels[::2].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    retention_rate = (
        to_pandas(queries.document_quality(spark, str(tmp_path)))
        .merge(labels[1::2])
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rate[0] < 0.25 and retention_rate[1] > 0.97


def test_cli_is_idempotent(spark, planted_dir, tmp_path):
    for _ in range(2):
        main(["token-store", "--input", planted_dir, "--output", str(tmp_path)])
    (store_path,) = tmp_path.glob("store-*")
    assert (
        TokenStore.open(spark, str(store_path)).index().count()
        == spark.read.parquet(f"{tmp_path}/result").count()
        == 422
    )


def test_pipeline_resumes_after_interruption_and_stages_drop_expected_rows(
    spark, planted_dir, piece_model, tmp_path
):
    initial_checkpoints = set(Path(get_checkpoint_dir(spark)).iterdir())
    with stopped_at("simhash_near_dedup"):
        corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    committed_files = snapshot_data_files(tmp_path)
    result = corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    assert committed_files < snapshot_data_files(tmp_path)
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == initial_checkpoints

    input_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    stage_dfs = [
        input_df,
        *(
            spark.read.parquet(f"{tmp_path}/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
    ]
    assert all(df.schema == input_df.schema for df in stage_dfs)
    dropped_ids = [
        [i for i, in rows(before.select("doc_id").exceptAll(after.select("doc_id")))]
        for before, after in zip(stage_dfs, stage_dfs[1:])
    ]
    assert dropped_ids == [
        [100, *range(1000, 1400, 5)],
        [],
        [2, 3, 6, 7, 104, None],
        [105],
    ]

    final_rows = rows(stage_dfs[-1].select("doc_id", "text", "n_chars"))
    assert (102, generate_text(102), len(generate_text(102))) in final_rows and (
        1,
        None,
        0,
    ) in final_rows
    encode = plain.ReferenceViterbiEncoder(piece_model)
    assert_same_rows(
        result.drop("n_tokens"),
        [(doc_id, encode(text or ""), True) for doc_id, text, _ in final_rows],
    )


def test_stages_handle_empty_input(spark, table, planted_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table([]), planted_dir).collect() == []
