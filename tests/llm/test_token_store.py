"""Tests for writing and reading token IDs compressed with a shared Zstandard dictionary."""

import hashlib
import itertools

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.made_up import generate_text
from tests.llm.test_tokens import library
from tests.support import assert_same_rows
from wardlens.llm.token_store import MAGIC, TokenStore, write_token_store

SHORT_DOCUMENTS = [(doc_id, generate_text(doc_id, 24)) for doc_id in range(1500)]


@pytest.fixture
def short_store(table, word_tokenizer, tmp_path):
    path = str(tmp_path / "a store")
    return write_token_store(
        table(SHORT_DOCUMENTS), path, word_tokenizer, 2, dictionary_bytes=8192
    )


@pytest.mark.parametrize("end_id, id_bytes", [(2, 2), (70_000, 4)])
def test_edge_case_rows_round_trip_in_order(
    table, odd_rows, word_tokenizer, tmp_path, end_id, id_bytes
):
    store = write_token_store(table(odd_rows), str(tmp_path), word_tokenizer, end_id)
    encode = library(word_tokenizer)
    actual = store.read().toArrow().sort_by("start")
    assert store.id_bytes == id_bytes
    assert_same_rows(
        actual.select(["doc_id", "ids"]),
        [(i, [*encode(text or ""), end_id]) for i, text in odd_rows],
    )
    assert actual["doc_id"].to_pylist() == sorted(
        (i for i, _ in odd_rows), key=lambda i: (i is None, i)
    )
    assert (
        actual["start"].to_pylist()
        == [0, *itertools.accumulate(map(len, actual["ids"].to_pylist()))][:-1]
    )


def test_supports_random_access_via_store_and_raw_zstandard(
    spark, short_store, word_tokenizer, tmp_path
):
    expected = [*library(word_tokenizer)(SHORT_DOCUMENTS[77][1]), 2]
    reopened = TokenStore.open(spark, short_store.path)
    assert (
        reopened.read(F.col("doc_id") == 77, packed=True).first().ids
        == np.array(expected, "<u4").tobytes()
    )

    entry = reopened.index().where("doc_id = 77").first()
    content = (tmp_path / "a store" / "frames" / entry.file).read_bytes()
    assert content.startswith(MAGIC + hashlib.sha256(reopened.dictionary).digest())
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(reopened.dictionary)
    )
    raw = decompressor.decompress(content[entry.offset : entry.offset + entry.n_bytes])
    assert np.frombuffer(raw, "<u2").tolist() == expected and entry.n_bytes < 0.9 * len(
        zstandard.compress(raw)
    )


def test_ignores_orphan_files_and_detects_corruption(short_store, tmp_path):
    frame_file = min((tmp_path / "a store" / "frames").iterdir())
    content = frame_file.read_bytes()
    frame_file.with_name("00000000-lost-attempt.bin").write_bytes(content)
    assert short_store.read().count() == len(SHORT_DOCUMENTS)
    # Simulate corruption by flipping one bit in the dictionary hash, then one in the last frame.
    for offset, message in ((len(MAGIC), "dictionary"), (len(content) - 1, "checksum")):
        frame_file.write_bytes(
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
        with pytest.raises(Exception, match=message):
            short_store.read().collect()


def test_empty_input_creates_empty_store_and_overwrite_is_rejected(
    table, word_tokenizer, tmp_path
):
    assert (
        write_token_store(table([]), str(tmp_path), word_tokenizer, 2).read().collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_store(table([]), str(tmp_path), word_tokenizer, 2)
