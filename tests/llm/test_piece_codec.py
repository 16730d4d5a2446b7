"""Tests for encoding and decoding parity with the sentencepiece library on whole texts."""

from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from orderloom.llm import piece_model, queries
from orderloom.llm.piece_codec import DEFAULT_MODEL, decode_tokens, encode_texts
from orderloom.llm.piece_model import PieceModel
from tests.comparing import collect_as_dict, collect_column, records
from tests.llm import corpora
from tests.llm.corpora import prose, table

_RANDOM = random.Random(5)
_TEXT_FRAGMENTS = [*"ab  \n\té𝄞語▁\x81", "ab", "the", "  ", "<s>", "<0x41>"]
EDGE_CASE_TEXTS = [
    *("x" + " " * n + "y" + " " * (n % 5) for n in range(40)),
    *(
        "".join(_RANDOM.choices(_TEXT_FRAGMENTS, k=_RANDOM.randrange(12)))
        for _ in range(600)
    ),
]


@pytest.fixture(scope="module")
def public_model() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


def build_unigram_model(
    byte_fallback: bool, remove_extra_whitespaces: bool, add_dummy_prefix: bool
) -> bytes:
    """Return a serialized unigram model with synthetic pieces and scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    vocabulary = [
        *"▁abthe<>0x41s",
        "▁a",
        "ab",
        "▁ab",
        "ba",
        "aab",
        "the",
        "▁the",
        "he",
        "▁é",
        "é",
    ]
    rng = random.Random(1)
    pieces = [("<unk>", 0, piece_model.UNKNOWN), ("<s>", 0, piece_model.CONTROL)]
    pieces += [
        (f"<0x{byte:02X}>", 0, piece_model.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -rng.uniform(2, 9), piece_model.NORMAL) for text in vocabulary]
    return (
        b"".join(
            encode_field(
                1,
                encode_field(1, text.encode())
                + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
            )
            for text, score, piece_type in pieces
        )
        + encode_field(2, bytes([0x18, piece_model.UNIGRAM, 0x98, 0x02, byte_fallback]))
        + encode_field(
            3, bytes([0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces])
        )
    )


def assert_parity(spark, model_path: str, texts: list[str]) -> None:
    reference = SentencePieceProcessor(model_file=model_path)
    expected = reference.encode(texts)
    encoded_df = encode_texts(table(spark, enumerate(texts)), model_path)
    for row in records(encoded_df):
        text = texts[row["doc_id"]]
        ids = expected[row["doc_id"]]
        assert (row["token_ids"], row["n_tokens"], row["parity"]) == (
            ids,
            len(ids),
            True,
        ), text
        assert row["round_trip"] == (reference.decode(ids) == text)
    decoded_texts = collect_as_dict(
        decode_tokens(encoded_df, model_path), "doc_id", "text"
    )
    assert decoded_texts == dict(enumerate(map(reference.decode, expected)))


def test_public_bpe_model_matches_sentencepiece(spark, public_model):
    assert_parity(
        spark, public_model, [*EDGE_CASE_TEXTS, prose(1, 60_000), "z" * 100_000]
    )


@pytest.mark.parametrize(
    "options", [(True, False, True), (False, True, True), (True, True, False)]
)
def test_unigram_models_match_sentencepiece(spark, tmp_path, options):
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model(*options))
    assert_parity(spark, str(path), EDGE_CASE_TEXTS)


def test_nfkc_normalizing_model_matches_sentencepiece(spark, tmp_path):
    path = tmp_path / "nfkc.model"
    normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc", escape_whitespaces=True)
    path.write_bytes(
        normalizer.serialized_model_proto() + build_unigram_model(True, True, True)
    )
    assert PieceModel.parse(path.read_bytes()).charsmap
    assert_parity(
        spark, str(path), [*EDGE_CASE_TEXTS, "ｔｈｅ\u3000ﬁ ①\xa0 e\u0301 ¨a"]
    )


def test_parity_check_flags_tokenizer_mismatch(spark, public_model, monkeypatch):
    build_tokenizer = PieceModel.tokenizer

    def build_tokenizer_without_merges(model: PieceModel):
        tokenizer = build_tokenizer(model)
        tokenizer.model.dropout = 1.0
        return tokenizer

    monkeypatch.setattr(PieceModel, "tokenizer", build_tokenizer_without_merges)
    encoded_df = encode_texts(table(spark, [(1, "1 2"), (2, "1 the 2")]), public_model)
    assert collect_as_dict(encoded_df, "doc_id", "parity") == {1: True, 2: False}


def test_query_encodes_every_document_losslessly(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    encoded_df = queries.encoded_documents(spark, data_dir).filter(
        "parity AND round_trip"
    )
    docs_df = queries.read_table(spark, data_dir, "documents")
    assert collect_as_dict(
        decode_tokens(encoded_df), "doc_id", "text"
    ) == collect_as_dict(docs_df, "doc_id", "text")


def test_handles_edge_case_rows(spark):
    docs_df = corpora.with_conflicting_columns(
        table(spark, [(1, None), (2, ""), (2, ""), (None, "a")])
    )
    encoded_df = encode_texts(docs_df, verify=False)
    assert collect_column(encoded_df, "token_ids") == [None, [264], [], []]
    corpora.assert_columns_preserved(decode_tokens(encoded_df), ["n_tokens"])

    edge_case_ids = [
        None,
        [],
        [1, 264, 2],
        [None, -1, 32_000],
        [3 + 0xE2, 3 + 0x82, 264],
    ]
    decoded_df = decode_tokens(
        table(spark, enumerate(edge_case_ids), "n int, token_ids array<bigint>")
    )
    assert collect_as_dict(decoded_df, "n", "text") == dict(
        enumerate([None, "", "a", " ⁇ " * 3, "�� a"])
    )


@pytest.mark.parametrize(
    "proto", [b"", b"\xff", build_unigram_model(True, True, True)[:-1]]
)
def test_rejects_malformed_models(proto):
    with pytest.raises(ValueError, match="SentencePiece"):
        PieceModel.parse(proto)
