"""Tests for tokenizer encoding and decoding, using the SentencePiece library as the reference."""

import os
import random
import struct
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_dirty_input,
)
from tests.support import read_input_rows
from wagelens.llm import tokenizer
from wagelens.llm.piece_lattice import MAX_LATTICE_CHARS
from wagelens.llm.piece_model import DEFAULT_MODEL, PieceModel
from wagelens.sources.tables import create_local_dataframe


@pytest.fixture(scope="module")
def bpe_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def build_unigram_model(pieces):
    """Serialize a synthetic unigram model with default settings from (piece, score, type) tuples."""

    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    return b"".join(
        encode_field(
            0x0A,
            encode_field(0x0A, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for piece, score, piece_type in [("<unk>", 0, 2), ("<s>", 0, 3), *pieces]
    )


def assert_same_as_library(df, texts, model_proto, **options):
    model = PieceModel(model_proto)
    processor = SentencePieceProcessor(model_proto=model_proto)
    rows_by_id = collect_by_id(
        tokenizer.encode(df, model, **options).withColumn(
            "decoded", tokenizer.decode("token_ids", model)
        )
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        expected_ids = processor.encode(text or "")
        assert (rows_by_id[doc_id]["token_ids"], rows_by_id[doc_id]["decoded"]) == (
            expected_ids,
            processor.decode(expected_ids),
        ), repr(text)[:200]
    return rows_by_id


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, small_data, bpe_file):
    rng = random.Random(10)
    processor = SentencePieceProcessor(model_proto=bpe_file)
    pieces = [
        processor.id_to_piece(piece_id).replace("\u2581", " ")
        for piece_id in range(259, processor.vocab_size())
    ]
    texts = [
        row["text"] for row in read_input_rows(small_data, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        "".join(rng.choices(pieces[: rng.choice([300, 3_000, len(pieces)])], k=40))
        for _ in range(300)
    ]
    texts += [
        f"{char * length}{suffix}"
        for char in " -a"
        for length in range(1, 40)
        for suffix in ("", "the", "\r")
    ]
    texts += [" " * 2_000, "<s><unk><0x41>", "a\u2581b"]
    rows_by_id = assert_same_as_library(
        make_dirty_input(make_documents(spark, texts)),
        texts,
        bpe_file,
        verify=True,
        common_words=500,
    )
    assert [doc_id for doc_id, row in rows_by_id.items() if not row["round_trip"]] == [
        len(texts) - 1
    ]


@pytest.mark.parametrize("packed_bits", [63, 0], ids=["integer edges", "struct edges"])
def test_encodes_all_pieces_and_words_near_lattice_length_limit(
    spark, bpe_file, monkeypatch, packed_bits
):
    monkeypatch.setattr("wagelens.llm.piece_lattice._PACKED_BITS", packed_bits)
    rng = random.Random(12)
    processor = SentencePieceProcessor(model_proto=bpe_file)
    pieces = [
        processor.id_to_piece(piece_id).replace("\u2581", " ")
        for piece_id in range(259, processor.vocab_size())
    ]
    texts = ["\n".join(pieces), "".join(rng.sample(pieces, len(pieces)))]
    for length in (MAX_LATTICE_CHARS - 1, MAX_LATTICE_CHARS, MAX_LATTICE_CHARS + 1):
        texts += [
            "\n" + "".join(rng.choices(alphabet, k=length))
            for alphabet in ("-", " ", "ae", "aenst")
        ]
    assert_same_as_library(make_documents(spark, texts), texts, bpe_file)


def test_unigram_ids_match_sentencepiece(spark_at_scale):
    rng = random.Random(11)
    stems = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("abcé", repeat=length)
    ]
    vocabulary = ["\u2581", *stems[:4], *rng.sample(stems[4:], 40)]
    vocabulary += [f"\u2581{stem}" for stem in rng.sample(stems, 30)]
    # Sums of these scores are exact in SentencePiece's 32-bit floats and often produce ties.
    model_proto = build_unigram_model(
        (piece, -rng.randint(4, 40) / 4, 1) for piece in vocabulary
    )
    texts = [
        "".join(rng.choices("aabbccé  ?", k=rng.randint(0, 60))) for _ in range(300)
    ] + ["abc" * 400, "??", "?"]
    assert_same_as_library(
        make_documents(spark_at_scale, texts), texts, model_proto, common_words=0
    )


def test_frequent_long_word_is_not_used_as_join_key(spark, bpe_file, monkeypatch):
    long_word_counts = []
    original_segment = tokenizer.Lattice.segment

    def spy_segment(lattice, words_df):
        long_word_counts.append(words_df.filter("length(word) >= 200").count())
        return original_segment(lattice, words_df)

    monkeypatch.setattr(tokenizer.Lattice, "segment", spy_segment)
    texts = [f"text {doc_id} {'-' * 200}" for doc_id in range(200)]
    assert_same_as_library(make_documents(spark, texts), texts, bpe_file)
    assert long_word_counts == [1, 0]


def test_decodes_edge_case_token_ids(spark, bpe_file):
    cases = [(None, None), ([], ""), ([1, 272, 2], "the"), ([258], "\ufffd")]
    cases += [([None], " \u2047 "), ([272, 10**6], "the \u2047 ")]
    cases_df = create_local_dataframe(spark, cases, "ids array<int>, expected string")
    for decoded, expected in cases_df.select(
        tokenizer.decode("ids", PieceModel(bpe_file)), "expected"
    ).collect():
        assert decoded == expected


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(build_unigram_model([("<mask>", 0, 4)]))
