import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from factorloom.errors import InvalidSetting
from factorloom.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode,
    document_tokens,
    encode,
)
from factorloom.sources.tables import create_local_df
from tests.llm.corpora import collect_by_key, documents, generate_prose, read_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "b",
    "ab",
    "the",
    "é",
    "ﬁ",
    "①",
    "🦜",
    "▁",
    "<s>",
    "<0x41>",
]
TEXTS_STRATEGY = st.lists(
    st.one_of(
        st.text(), st.lists(st.sampled_from([*FRAGMENTS, "=", "-", "<b>"])).map("".join)
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec.load()


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_unigram_model(byte_fallback, extra_piece):
    """Build a serialized unigram model with NFKC normalisation and no tied segmentation scores."""
    rng = random.Random(3)
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), ("<b>", 0.0, 4)]
    pieces += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256 * byte_fallback)]
    normal_pieces = [*"▁abtehfi1<>s", "▁a", "ab", "the", "▁the", "fi", extra_piece]
    pieces += [(piece, -rng.uniform(1, 9), 1) for piece in normal_pieces]
    return b"".join(
        [
            *(
                field(1, field(1, p.encode()) + field(2, s) + field(3, k))
                for p, s, k in pieces
            ),
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto(),
            field(2, field(3, 1) + field(35, byte_fallback)),
            field(3, field(3, 1) + field(4, 1) + field(5, 1)),
        ]
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(TEXTS_STRATEGY)
def test_encode_and_decode_match_sentencepiece(codec, original, texts):
    encoded = codec.encode(pa.array(texts), verify=True)
    expected = original.encode(texts)
    assert encoded.field("token_ids").to_pylist() == expected
    assert codec.decode(encoded.field("token_ids")).to_pylist() == [
        *map(original.decode, expected)
    ]
    assert encoded.field("round_trip").to_pylist() == [
        "▁" not in text for text in texts
    ]
    assert all(encoded.field("parity").to_pylist())


def test_merge_tie_breaking_matches_sentencepiece(codec, original):
    texts = [
        f"x{c * n}{suffix}"
        for c in " =-.a"
        for n in range(70)
        for suffix in ("", "the", "\n")
    ]
    assert codec.encode(pa.array(texts), False).field(0).to_pylist() == original.encode(
        texts
    )


@pytest.mark.parametrize(
    ("byte_fallback", "extra_piece"), [(1, "he"), (0, "he"), (1, "a▁b")]
)
def test_unigram_encoding_matches_sentencepiece(byte_fallback, extra_piece):
    serialized = make_unigram_model(byte_fallback, extra_piece)
    rng = random.Random(5)
    texts = [
        "".join(rng.choices([*FRAGMENTS, "<b>"], k=rng.randrange(20)))
        for _ in range(500)
    ]
    encoded = PieceCodec(serialized).encode(pa.array(texts), verify=True)
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert encoded.field(0).to_pylist() == expected
    assert all(encoded.field("parity").to_pylist())


@pytest.mark.parametrize("serialized", [b"", b"{not a model}", field(1, b"\x0a\x05ab")])
def test_rejects_invalid_model_files(serialized):
    with pytest.raises(InvalidSetting):
        PieceCodec(serialized)


def test_round_trip_through_spark(spark, codec):
    texts = [None, "", " ", "twice", "twice", generate_prose(1, 200_000), "x" * 300_000]
    rows = decode(encode(documents(spark, texts), codec), codec).collect()
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert [row.n_tokens for row in rows] == [len(row.token_ids) for row in rows]


def test_decodes_null_truncated_and_out_of_range_ids(spark, codec, original):
    truncated_ids = [1, *original.encode("a 🦜")[:-1], 2]
    input_rows = [[None], [[]], [truncated_ids], [[None, -5, 10**6]]]
    rows = decode(
        create_local_df(spark, input_rows, "token_ids array<int>"), codec
    ).collect()
    assert [row.decoded for row in rows] == [
        "",
        "",
        original.decode(truncated_ids),
        " ⁇ " * 3,
    ]


def test_sample_documents_match_sentencepiece_on_full_text(spark, medium_dir, original):
    actual = collect_by_key(document_tokens(spark, medium_dir))
    for row in read_rows(medium_dir):
        assert actual[row["doc_id"]][2:] == (original.encode(row["text"]), True, True)
