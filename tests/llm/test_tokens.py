"""Tests for token counting and SentencePiece encoding against the reference libraries run on unsplit texts."""

import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm import plain
from tests.llm.made_up import fuzzed_texts, generate_text, words
from tests.support import assert_same_rows
from wardlens.llm import span_encoding, span_memory
from wardlens.llm.batches import balanced_slices
from wardlens.llm.json_tokenizer import JsonEncoder
from wardlens.llm.piece_model import MergeOrderSearch, PieceModel, SharedPrefixViterbi
from wardlens.llm.pieces import decode_pieces, encode_pieces
from wardlens.llm.token_counts import count_tokens

TOKENIZER_FIXTURES = ["byte_tokenizer", "word_tokenizer", "piece_model"]


def library(path: str):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def build_sentencepiece_model(model_type: str, scores: dict[str, float]) -> bytes:
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = getattr(model.trainer_spec, model_type)
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


@pytest.mark.parametrize(
    ("vocabulary", "kind"),
    [
        *zip(TOKENIZER_FIXTURES, [JsonEncoder, JsonEncoder, PieceModel]),
        ("piece_model", MergeOrderSearch),
    ],
)
def test_span_splitting_preserves_token_ids(request, vocabulary, kind):
    path = request.getfixturevalue(vocabulary)
    encoder = kind(Path(path).read_bytes())
    reference_encode = library(path)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(fuzzed_texts, min_size=1, max_size=8))
    def check(texts):
        assert encode_texts(encoder, texts) == list(map(reference_encode, texts))

    check()


@pytest.mark.parametrize("vocabulary", TOKENIZER_FIXTURES[:2])
def test_skipping_normalisation_preserves_ids_of_plain_unicode_words(
    request, vocabulary
):
    path = request.getfixturevalue(vocabulary)
    rng = random.Random(0)
    characters = [chr(code) for code in range(0x41, 0x530)]
    texts = [f"{c} {c}{rng.choice(characters)} a{c}{c} the{c}Σ" for c in characters]
    assert encode_texts(JsonEncoder(Path(path).read_bytes()), texts) == list(
        map(library(path), texts)
    )


def test_unsupported_tokenizer_config_falls_back_to_unsplit_texts(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = generate_text(1)
    expected = tokenizer.encode(generate_text(1)).ids
    tokenizer.enable_truncation(5)
    assert encode_texts(JsonEncoder(tokenizer.to_str().encode()), [text]) == [expected]


def test_span_cache_eviction_preserves_token_ids(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(span_memory, "MAX_SPANS", 20)
    monkeypatch.setattr(span_encoding, "CALL_BYTES", 30)
    encoder = JsonEncoder(Path(byte_tokenizer).read_bytes())
    reference_encode = library(byte_tokenizer)
    assert all(
        encode_texts(encoder, [generate_text(seed)])
        == [reference_encode(generate_text(seed))]
        for seed in range(5)
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_balanced_slices_cover_all_rows_within_budget(sizes, budget):
    batches = [
        sizes[row_slice]
        for row_slice in balanced_slices(np.array(sizes, np.int64), budget)
    ]
    assert sum(batches, []) == sizes and all(
        batch and sum(batch) - max(batch) <= budget for batch in batches
    )


@pytest.mark.parametrize("vocabulary", TOKENIZER_FIXTURES)
def test_count_tokens_handles_edge_case_rows(request, table, odd_rows, vocabulary):
    reference_encode = library(path := request.getfixturevalue(vocabulary))
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in odd_rows
    ]
    assert_same_rows(
        count_tokens(table(odd_rows), path, batch_bytes=500).drop("text_hash"), expected
    )
    assert count_tokens(table([]), path).collect() == []


@pytest.mark.parametrize(
    ("kind", "search"), [("UNIGRAM", SharedPrefixViterbi), ("BPE", MergeOrderSearch)]
)
def test_search_matches_sentencepiece_on_synthetic_models_with_unknown_characters(
    kind, search
):
    rng = random.Random(0)
    candidates = [
        "".join(letters)
        for n in (2, 3, 4)
        for letters in itertools.product("abc", repeat=n)
    ]
    pieces = ["▁", "a", "b", "▁a", "▁ab", *rng.sample(candidates, 50)]
    model = build_sentencepiece_model(
        kind, {piece: -rng.uniform(1, 9) for piece in pieces}
    )
    texts = ["".join(rng.choices("aaabbbc ?.", k=14)) for _ in range(500)]
    reference = SentencePieceProcessor(model_proto=model)
    for actual, expected in zip(
        encode_texts(search(model), texts), reference.encode(texts)
    ):
        assert actual == expected or (
            kind == "UNIGRAM" and sorted(actual) == sorted(expected)
        )


def test_viterbi_finds_highest_scoring_segmentation(piece_model):
    encoder = SharedPrefixViterbi(Path(piece_model).read_bytes())
    reference = plain.ReferenceViterbiEncoder(piece_model)
    texts = [*set(words(0, 400)), "information", "unbelievably"]
    for text, ids in zip(texts, encode_texts(encoder, texts)):
        totals = {
            tuple(pieces): sum(map(reference.scores.get, pieces))
            for pieces in reference.segmentations("▁" + text)
        }
        assert totals[tuple(reference.model.id_to_piece(ids))] == max(totals.values())

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(fuzzed_texts, min_size=1, max_size=8))
    def check(texts):
        assert encode_texts(encoder, texts) == list(map(reference, texts))

    check()


def test_changing_scores_changes_ids_but_not_decoded_text(piece_model):
    baseline, reversed_ranks = (
        SharedPrefixViterbi(Path(piece_model).read_bytes()) for _ in range(2)
    )
    reversed_ranks.scores = dict(
        zip(baseline.scores, reversed(baseline.scores.values()))
    )
    encodings = [
        np.array(*encode_texts(encoder, [generate_text(1)]))
        for encoder in (baseline, reversed_ranks)
    ]
    assert len(set(encodings[0]) ^ set(encodings[1])) > 20
    assert [baseline.decode(ids, np.array([0, len(ids)])) for ids in encodings] == [
        [generate_text(1)]
    ] * 2


def test_viterbi_visits_each_trie_node_once(piece_model, monkeypatch):
    encoder = SharedPrefixViterbi(Path(piece_model).read_bytes())
    visited = []
    node = encoder._node
    monkeypatch.setattr(
        encoder,
        "_node",
        lambda path, word, n: visited.append(word[:n]) or node(path, word, n),
    )
    encode_texts(encoder, ["them then the", "then there"])
    assert visited == ["▁", "▁t", "▁th", "▁the", "▁them", "▁then", "▁ther", "▁there"]


@pytest.mark.parametrize(
    ("rule", "definition"),
    [("scores", plain.ReferenceViterbiEncoder), ("merges", library)],
)
def test_encodes_and_decodes_edge_case_rows(
    table, odd_rows, piece_model, rule, definition
):
    reference_encode = definition(piece_model)
    encoded_df = encode_pieces(table([*odd_rows, (12, "a▁b")]), piece_model, rule)
    expected = [
        (doc_id, reference_encode(text or ""), True) for doc_id, text in odd_rows
    ]
    assert_same_rows(
        encoded_df.drop("text_hash"), [*expected, (12, reference_encode("a b"), False)]
    )
    assert_same_rows(
        decode_pieces(encoded_df, piece_model),
        [*((i, text or "") for i, text in odd_rows), (12, "a b")],
    )
    assert (
        decode_pieces(encode_pieces(table([]), piece_model), piece_model).collect()
        == []
    )


def test_decode_handles_null_special_and_invalid_ids(table, piece_model):
    hello_ids = library(piece_model)("Hello")
    rows = [
        (1, None),
        (2, []),
        (3, [1, *hello_ids, 2]),
        (4, [*hello_ids, None, 10**6, -5]),
        (5, [3 + 0xFF]),
        (None, [1, 2]),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (3, "Hello"),
        (4, "Hello ⁇  ⁇  ⁇ "),
        (5, "�"),
        (None, ""),
    ]
    input_df = (
        table(rows, "doc_id long, given array<int>")
        .drop("ids")
        .withColumnRenamed("given", "ids")
    )
    assert_same_rows(decode_pieces(input_df, piece_model), expected)
