"""Tests for passage deduplication, using a brute-force lookup of every byte window as the reference."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
    make_dirty_input,
)
from tests.support import as_tuples, read_input_rows
from wagelens.llm import suffix_dedup
from wagelens.llm.queries import repeated_passages
from wagelens.llm.suffix_dedup import PassageDedupSettings, remove_duplicate_passages


def brute_force_dedup(texts, min_bytes=50):
    """Yield the byte length, removed spans and retained bytes of each text."""
    seen_windows = set()
    for text in texts:
        data = (text or "").encode()
        windows = [
            data[offset : offset + min_bytes]
            for offset in range(len(data) - min_bytes + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[offset : offset + min_bytes] = b"\1" * min_bytes
        seen_windows.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def make_corpus():
    rng = random.Random(2)
    source_text = generate_text(rng, 400)
    shared_phrase = generate_text(rng, 8)
    texts = EDGE_CASE_TEXTS * 2 + [
        source_text,
        apply_random_edits(rng, source_text, 30),
        "x" * 49,
        "x" * 50,
        "é" * 30,
        "aé" + "é" * 24 + "è",
    ]
    for length in range(40, 70):
        start = rng.randrange(1_000)
        texts.append(
            f"{generate_text(rng, 9)}#{source_text[start : start + length]}#{generate_text(rng, 3)} {shared_phrase} {generate_text(rng, 9)}"
        )
        texts.append("".join(rng.choices(["ab" * 9, "a" * 21, "\0" * 17], k=6)))
    rng.shuffle(texts)
    return [*texts, generate_text(rng, 30) * 3]


def collect_results(df):
    return [
        (row["n_bytes"], row["spans"], row["kept"])
        for _, row in sorted(collect_by_id(df).items())
    ]


def test_removes_exactly_the_windows_seen_in_earlier_documents(spark):
    texts = make_corpus()
    assert collect_results(
        remove_duplicate_passages(make_dirty_input(make_documents(spark, texts)))
    ) == list(brute_force_dedup(texts))


@pytest.mark.parametrize("size", [16, 53])
def test_matches_brute_force_with_hot_anchors_and_custom_min_bytes(
    spark_at_scale, size
):
    texts = make_corpus()
    settings = PassageDedupSettings(min_bytes=size, passes=1, hot_stretches=2)
    assert collect_results(
        remove_duplicate_passages(make_documents(spark_at_scale, texts), settings)
    ) == list(brute_force_dedup(texts, size))


def test_processes_long_documents_in_chunks(spark, monkeypatch):
    monkeypatch.setattr("wagelens.llm.suffix_dedup._PART_BYTES", 777)
    texts = make_corpus()
    assert collect_results(
        remove_duplicate_passages(
            make_documents(spark, texts), PassageDedupSettings(passes=1)
        )
    ) == list(brute_force_dedup(texts))


def test_passage_occurring_once_per_chunk_does_not_cause_shard_skew(spark, monkeypatch):
    max_anchor_counts = []
    original_map_shards = suffix_dedup.map_shards

    def spy_map_shards(segments_df, *args):
        anchors_df = segments_df.selectExpr("explode(anchor) AS anchor").dropna()
        max_anchor_counts.append(
            anchors_df.groupBy("anchor").count().groupBy().max("count").first()[0]
        )
        return original_map_shards(segments_df, *args)

    monkeypatch.setattr(suffix_dedup, "map_shards", spy_map_shards)
    monkeypatch.setattr(suffix_dedup, "_PART_BYTES", 300)
    rng = random.Random(4)
    footer = generate_text(rng, 30)[:80]
    texts = [f"{rng.randbytes(150).hex()} {footer}" for _ in range(600)]
    deduplicated_df = remove_duplicate_passages(
        make_documents(spark, texts), PassageDedupSettings(passes=1, hot_stretches=100)
    )
    assert collect_results(deduplicated_df) == list(brute_force_dedup(texts))
    assert max_anchor_counts[0] < 150


def test_matches_do_not_cross_document_boundaries(spark):
    full_text = generate_text(random.Random(3), 30)[:90]
    deduplicated_df = remove_duplicate_passages(
        make_documents(spark, [full_text[:45], full_text[45:], full_text]).coalesce(1)
    )
    assert [spans for _, spans, _ in collect_results(deduplicated_df)] == [[], [], []]


def test_query_matches_brute_force_on_sample_documents(spark, medium_data):
    rows = sorted(
        read_input_rows(medium_data, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            row["doc_id"],
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for row, (n_bytes, spans, retained_bytes) in zip(
            rows, brute_force_dedup(row["text"] for row in rows)
        )
    ]
    assert as_tuples(repeated_passages(spark, medium_data)) == expected
