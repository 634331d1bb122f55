"""Test byte-level BPE with prefix tables against full-text encoding by ``tiktoken``."""

import base64
import itertools
import random
import sys
from pathlib import Path
from unittest import mock

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.made_up import fuzzed_texts, generate_text
from tests.llm.test_tokens import encode_texts
from tests.support import assert_same_rows
from wardlens.llm import queries
from wardlens.llm.byte_pairs import append_text, decode_bytes, edit_text, encode_bytes
from wardlens.llm.prefix_tables import SPLIT_PATTERN, PrefixEncoder
from wardlens.llm.vocabularies import tokenizer_path
from wardlens.session import create_local_dataframe


def load_tiktoken_encoder(rank_file: bytes):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def build_rank_file(tokens: list[str]) -> bytes:
    vocab = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    return b"\n".join(
        b"%s %d" % (base64.b64encode(token_bytes), rank)
        for rank, token_bytes in enumerate(vocab)
    )


def get_prefix_table(encoder: PrefixEncoder, text: str) -> list[int]:
    return next(encoder.tables([text]))


@pytest.fixture(scope="module")
def ranks() -> str:
    return tokenizer_path(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def encoder(ranks) -> PrefixEncoder:
    return PrefixEncoder(Path(ranks).read_bytes())


@pytest.fixture(scope="module")
def whole(ranks):
    return load_tiktoken_encoder(Path(ranks).read_bytes())


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(name):
    rank_file = Path(tokenizer_path(name)).read_bytes()
    prefix_encoder = PrefixEncoder(rank_file)
    tiktoken_encode = load_tiktoken_encoder(rank_file)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(fuzzed_texts, max_size=8))
    def assert_ids_match(texts):
        assert encode_texts(prefix_encoder, texts) == list(map(tiktoken_encode, texts))

    assert_ids_match()


def test_pretokenization_matches_tiktoken_across_code_points():
    # Each probe merges with the next lead byte, so the first id shows whether both are in the same pre-token.
    vocab = [
        probe + bytes([byte])
        for probe in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token_bytes), rank)
        for rank, token_bytes in enumerate(vocab)
    )
    prefix_encoder = PrefixEncoder(rank_file)
    tiktoken_encode = load_tiktoken_encoder(rank_file)
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode // 5)
        if not 0xD800 <= code_point < 0xE000
    ]
    for probe in "a1!":
        assert [
            c
            for c in characters
            if (len(prefix_encoder.words(probe + c)) == 1)
            != (tiktoken_encode(probe + c)[0] >= 256)
        ] == []


@pytest.mark.parametrize("seed", range(20))
def test_handles_out_of_order_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = [
        "".join(letters)
        for length in (2, 3, 4, 5)
        for letters in itertools.product("ab", repeat=length)
    ]
    rank_file = build_rank_file(rng.sample(tokens, 25))
    prefix_encoder = PrefixEncoder(rank_file)
    tiktoken_encode = load_tiktoken_encoder(rank_file)
    texts = [
        "".join(rng.choices("aaabb ", k=rng.randint(0, 60))) for _ in range(100)
    ] + tokens
    assert encode_texts(prefix_encoder, texts) == list(map(tiktoken_encode, texts))
    for text, replacement in zip(texts, rng.sample(texts, len(texts))):
        text, (start, end) = text.replace(" ", "", 6), sorted(
            rng.choices(range(30), k=2)
        )
        edited_table = prefix_encoder.edited(
            get_prefix_table(prefix_encoder, text), start, end, replacement[:3]
        )
        assert edited_table == get_prefix_table(
            prefix_encoder, text[:start] + replacement[:3] + text[end:]
        )


def test_prefix_table_stores_last_token_of_each_prefix(encoder, whole):
    word = " antidisestablishmentarianism"
    assert get_prefix_table(encoder, word) == [
        whole(word[:end])[-1] for end in range(1, len(word) + 1)
    ]


@settings(max_examples=1000, deadline=None)
@given(fuzzed_texts, fuzzed_texts, fuzzed_texts, fuzzed_texts)
def test_incremental_edit_matches_full_recompute(
    encoder, prefix, removed, added, suffix
):
    edited_table = encoder.edited(
        get_prefix_table(encoder, prefix + removed + suffix),
        len(prefix),
        len(prefix + removed),
        added,
    )
    assert edited_table == get_prefix_table(encoder, prefix + added + suffix)


@pytest.mark.parametrize("gap", [" ", ""])
def test_edits_and_appends_recompute_only_nearby_entries_even_in_long_words(
    encoder, whole, gap
):
    text = gap.join(generate_text(1, 5000).replace(".", "").split())
    prefix_table = get_prefix_table(encoder, text)
    for offset in (0, len(text) // 2, len(text)):
        with mock.patch.object(
            encoder.tokens, "can_follow", wraps=encoder.tokens.can_follow
        ) as can_follow_spy:
            edited_table = encoder.edited(prefix_table, offset, offset + 2, "new")
        assert encoder.tokens.trace_back(edited_table) == whole(
            text[:offset] + "new" + text[offset + 2 :]
        )
        assert can_follow_spy.call_count < 1000 < len(prefix_table) / 20


def test_encodes_and_decodes_edge_case_rows(table, odd_rows, ranks, whole, encoder):
    encoded_df = encode_bytes(
        table(odd_rows), ranks, ["ids", "packed_ids", "last_tokens", "decoded"]
    )
    texts = [(doc_id, text or "") for doc_id, text in odd_rows]
    packed_ids = {
        text: b"".join(i.to_bytes(4, "little") for i in whole(text))
        for _, text in texts
    }
    expected = [
        (
            i,
            whole(text),
            packed_ids[text],
            get_prefix_table(encoder, text),
            text.encode(),
        )
        for i, text in texts
    ]
    assert_same_rows(encoded_df.drop("text_hash"), expected)
    assert_same_rows(
        decode_bytes(encoded_df, ranks),
        [(doc_id, text.encode()) for doc_id, text in texts],
    )
    appended_df = append_text(encoded_df, ranks, F.lit("s'll  end"))
    assert_same_rows(
        appended_df.drop("last_tokens"),
        [(doc_id, whole(text + "s'll  end")) for doc_id, text in texts],
    )


def test_edit_text_handles_edge_case_offsets(spark, ranks, whole, encoder):
    edits = {
        (1, 3, "EE"): "cEEé au lait",
        (3, 4, None): "caf au lait",
        (-5, 2, ""): "fé au lait",
        (5, 2, "x "): "café x au lait",
        (4, None, "s"): "cafés",
        (99, 100, "!"): "café au lait!",
        (0, 99, None): "",
    }
    rows = [(0, get_prefix_table(encoder, "café au lait"), *edit) for edit in edits] + [
        (None, None, 0, 1, "new")
    ]
    input_df = create_local_dataframe(
        spark,
        rows,
        "doc_id long, last_tokens array<int>, start int, end int, table string",
    )
    edited_df = edit_text(input_df, ranks, F.col("start"), F.col("end"), F.col("table"))
    expected = [(0, text) for text in edits.values()] + [(None, "new")]
    assert_same_rows(
        edited_df,
        [
            (doc_id, whole(text), get_prefix_table(encoder, text))
            for doc_id, text in expected
        ],
    )


def test_handles_invalid_ids_malformed_text_and_empty_input(spark, table, ranks, whole):
    rows = [(1, None), (2, []), (3, [None, 50_256, -1, 64]), (4, whole("梦")[:1])]
    edge_case_df = create_local_dataframe(spark, rows, "doc_id long, ids array<int>")
    assert_same_rows(
        decode_bytes(edge_case_df, ranks),
        [(1, b""), (2, b""), (3, "���a".encode()), (4, b"\xe6")],
    )
    # Synthetic bytes that are not valid UTF-8.
    malformed_df = create_local_dataframe(
        spark, [(1, b"a\xff b")], "doc_id long, text binary"
    )
    assert encode_bytes(malformed_df, ranks).first().ids == whole("a� b")
    empty_df = encode_bytes(table([]), ranks, ["ids", "last_tokens"])
    assert (
        decode_bytes(empty_df, ranks).collect()
        == append_text(empty_df, ranks, F.lit("x")).collect()
        == []
    )
    with pytest.raises(ValueError, match="every byte"):
        PrefixEncoder(b"YQ== 0")
