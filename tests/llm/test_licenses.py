"""Tests for license scanning. The documents are synthetic, and some notices are intentionally corrupted."""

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
from tests.llm.test_building_blocks import reference_edit_distances
from tests.support import read_input_rows
from wagelens.llm.license_templates import KEY_PHRASES, TEMPLATES, Template
from wagelens.llm.licenses import scan_licenses
from wagelens.llm.queries import license_labels


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_key_phrase_columns(text):
    words, matches = split(text), []
    for template in KEY_PHRASES:
        phrase = split(template.text)
        matches += [
            (i, template.label)
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_query_counts_every_key_phrase_occurrence(spark, medium_data, tmp_path):
    texts = [
        row["text"] for row in read_input_rows(medium_data, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        "CC-BY cc_by;cc\nby",
        "cc",
        "by",
        "cc cc by by",
        "cc byé all rights\u00a0reserved",
        "cc by " * 3_000,
    ]
    texts += ["All rights reserved. GENERAL PUBLIC LICENSE, all rights not reserved"]
    make_dirty_input(make_documents(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_id = collect_by_id(license_labels(spark, str(tmp_path)))
    assert len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert expected_key_phrase_columns(text).items() <= row.items()
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0.8 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_labels_each_notice_without_confusing_similar_licenses(spark):
    texts = [f"Some words. {template.text} More words." for template in TEMPLATES]
    rows_by_id = collect_by_id(scan_licenses(make_documents(spark, texts)))
    for i, template in enumerate(TEMPLATES):
        full_match = {
            "first_word": 2,
            "end_word": 2 + len(split(template.text)),
            "template": i,
        }
        assert (
            full_match | {"label": template.label, "similarity": 1.0}
            in rows_by_id[i]["notices"]
        )
        assert not {"gpl-2.0", "gpl-3.0"} <= {
            notice["label"] for notice in rows_by_id[i]["notices"]
        }


def test_voting_finds_every_notice_within_max_edit_distance(any_spark):
    rng = random.Random(5)
    notice = generate_text(rng, 30)
    texts = [
        f"{generate_text(rng, n % 7)} {apply_random_edits(rng, notice, n % 11)} {generate_text(rng, n % 3)}"
        for n in range(150)
    ]
    rows_by_id = collect_by_id(
        scan_licenses(make_documents(any_spark, texts), [Template("made-up", notice)])
    )
    for doc_id, text in enumerate(texts):
        distance = min(reference_edit_distances(split(notice), split(text)))
        assert [match["similarity"] for match in rows_by_id[doc_id]["notices"]] == [
            1 - distance / 30
        ] * (distance <= 6)


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(make_documents(spark, []), [Template("blank", "--")])
