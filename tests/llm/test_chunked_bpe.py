"""Test chunked BPE against the ``tokenizers`` library run on unchunked texts."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
    sha256,
    make_dirty_input,
)
from tests.support import read_input_rows
from wagelens.llm import queries
from wagelens.llm.byte_bpe import DEFAULT_VOCABULARY, ByteBpe
from wagelens.llm.chunked_bpe import Chunker, decode, encode, repair_chunk_boundaries
from wagelens.sources.tables import create_local_dataframe

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_VOCABULARY))
VOCABULARY = ByteBpe.load()
TINY_CHUNKS = Chunker(min_bytes=1, mean_gap_bytes=5, max_bytes=9)
# Synthetic text fragments that exercise the pre-tokenization regex.
TEXT_FRAGMENTS = [
    *"'sltre1!-= \n\t\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000é日😀\0"
]
TEXT_FRAGMENTS += ["  ", "'ll", " the", "<|endoftext|>", "<|"]


def encode_reference(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_chunked(text, vocabulary=VOCABULARY):
    [chunks] = TINY_CHUNKS.split(pa.array([text]))
    assert b"".join(chunks) == text.encode() and all(chunks)
    return repair_chunk_boundaries(
        vocabulary,
        text.encode(),
        [np.array(vocabulary.encode(chunk)) for chunk in chunks],
    ).tolist()


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=60
    ).map("".join)
)
def test_repairs_arbitrary_chunk_boundaries(text):
    assert encode_chunked(text) == encode_reference(text)


def test_character_classification_matches_reference():
    characters = [
        chr(code_point)
        for code_point in (
            *range(0xD800),
            *range(0xE000, 0x34000),
            *range(0xE0000, 0xE0200),
        )
    ]
    for start in range(0, len(characters), 1_000):
        text = "".join(
            f"{character}'s" for character in characters[start : start + 1_000]
        )
        assert VOCABULARY.encode(text.encode()) == encode_reference(text)


@pytest.mark.parametrize(
    "chunker", [Chunker(), Chunker(min_bytes=8, mean_gap_bytes=16, max_bytes=64)]
)
def test_duplicates_shared_passages_and_edge_cases_match_reference(spark, chunker):
    rng = random.Random(9)
    original = generate_text(rng, 2_000)
    passage = generate_text(rng, 800)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 20,
        *(apply_random_edits(rng, original, 3) for _ in range(10)),
    ]
    texts += [" " * 200_000, "日本" * 20_000]
    texts += [
        f"{generate_text(rng, num_words)} {passage}<|endoftext|>{generate_text(rng, num_words)}"
        for num_words in range(1, 200, 9)
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=2_000)) for _ in range(20)]
    encoded = encode(
        make_dirty_input(make_documents(spark, texts)), VOCABULARY, chunker
    )
    rows = collect_by_id(encoded.withColumn("text", decode("token_ids", VOCABULARY)))
    assert [(row["token_ids"], row["text"]) for _, row in sorted(rows.items())] == [
        (encode_reference(t), t or "") for t in texts
    ]


def test_shared_passage_is_encoded_once_regardless_of_offset(spark):
    encoded_bytes = spark.sparkContext.accumulator(0)

    class CountingByteBpe(ByteBpe):
        def encode(self, chunk):
            encoded_bytes.add(len(chunk))
            return ByteBpe.encode(self, chunk)

    rng = random.Random(10)
    passage = generate_text(rng, 8_000)
    texts = [f"{generate_text(rng, num_words)} {passage}" for num_words in range(1, 41)]
    vocabulary = CountingByteBpe(
        (TOKENIZER_DIR / DEFAULT_VOCABULARY).read_text("utf-8")
    )
    rows = collect_by_id(encode(make_documents(spark, texts), vocabulary))
    assert all(
        row["token_ids"] == encode_reference(texts[doc_id])
        for doc_id, row in rows.items()
    )
    assert all(row["n_chunks"] - row["n_shared"] <= 2 for row in rows.values())
    assert 0 < encoded_bytes.value < 0.15 * sum(map(len, texts))


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(11)
    id_sequences = [
        rng.choices([*range(300), 50_256, 60_000], k=rng.randint(0, 40))
        for _ in range(200)
    ]
    df = create_local_dataframe(
        spark, enumerate([*id_sequences, None, [None, -1, 64]]), "n int, ids array<int>"
    )
    texts = [
        row["text"]
        for _, row in sorted(
            collect_by_id(df.withColumn("text", decode("ids", VOCABULARY))).items()
        )
    ]
    assert texts == [
        *REFERENCE_TOKENIZER.decode_batch(id_sequences, skip_special_tokens=False),
        None,
        "a",
    ]


def test_bpe_digests_query_matches_reference(spark, medium_data):
    rows = collect_by_id(queries.bpe_digests(spark, medium_data))
    for doc in read_input_rows(medium_data, "documents"):
        ids = encode_reference(doc["text"])
        row = rows.pop(doc["doc_id"])
        expected = (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)),
        )
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == expected
    assert not rows


def test_respects_merge_order_and_rejects_unsupported_vocabulary():
    tokenizer_config = json.loads(
        (TOKENIZER_DIR / DEFAULT_VOCABULARY).read_text("utf-8")
    )
    tokenizer_config["model"]["merges"].reverse()
    text = generate_text(random.Random(12), 200)
    expected = Tokenizer.from_str(json.dumps(tokenizer_config)).encode(text).ids
    assert (
        encode_chunked(text, ByteBpe(json.dumps(tokenizer_config)))
        == expected
        != encode_reference(text)
    )
    with pytest.raises(ValueError):
        ByteBpe.load(str(TOKENIZER_DIR / "word_bpe_49k.json"))
