"""Tests for text feature counts and adaptive per-group thresholds, using plain Python as the reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    make_dirty_input,
)
from tests.support import as_dicts, read_input_rows
from wagelens.llm import quality
from wagelens.llm.queries import quality_results, read_documents
from wagelens.sources.tables import create_local_dataframe


def reference_counts(text):
    text = text or ""
    words = re.findall(quality.WORD, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def reference_outliers(row, rows, min_documents):
    """Yield the metrics for which a row is an outlier in its most specific group with enough documents."""
    eligible_rows = [other for other in rows if not other["base_failed"]]
    language_rows = [other for other in eligible_rows if other["lang"] == row["lang"]]
    source_rows = [other for other in language_rows if other["source"] == row["source"]]
    group = next(
        (
            group
            for group in (source_rows, language_rows)
            if len(group) >= min_documents
        ),
        eligible_rows,
    )
    bucket_ratio = (1 + quality.SKETCH_ERROR) / (1 - quality.SKETCH_ERROR)

    def compute_threshold(percentiles):
        quartile = percentiles[24]
        boundary = percentiles[74]
        for candidate in percentiles[75:]:
            boundary = (
                candidate
                if abs(candidate - boundary) <= 3 * abs(boundary - quartile)
                else boundary
            )
        return boundary + 3 * (boundary - quartile)

    for metric in quality.QUALITY_METRICS:
        values = sorted(
            (other[metric.count] + 1) / other[metric.per] for other in group
        )
        exact_percentiles = (
            values[-(-percent * len(values) // 100) - 1] for percent in range(1, 100)
        )
        approx_percentiles = [
            2
            * bucket_ratio ** math.ceil(math.log(value, bucket_ratio))
            / (bucket_ratio + 1)
            for value in exact_percentiles
        ]
        lower_estimate, upper_estimate = (
            (row[metric.count] + sign * row[metric.count] ** 0.5) / row[metric.per]
            for sign in (-1, 1)
        )
        if lower_estimate > compute_threshold(approx_percentiles) or (
            metric.can_be_too_low
            and upper_estimate < compute_threshold(approx_percentiles[::-1])
        ):
            yield metric.name


def test_quality_results_match_reference(spark, medium_data):
    settings = quality.QualitySettings(min_documents=25)
    rows = as_dicts(
        quality.evaluate_quality(read_documents(spark, medium_data), settings)
    )
    expected = [
        not row["base_failed"] and not any(reference_outliers(row, rows, 25))
        for row in rows
    ]
    assert (
        [row["kept"] for row in rows]
        == expected
        != [not row["base_failed"] for row in rows]
    )


def test_thresholds_scale_with_spread_of_each_source(spark):
    rng = random.Random(5)
    doc_specs = [
        (source, rng.randint(20 - spread, 20 + spread))
        for source, spread in [("even", 1), ("mixed", 10)] * 150
    ]
    rows = [
        (doc_id, generate_text(rng, 100).replace(" ", "# ", n_symbols), "en", source, 0)
        for doc_id, (source, n_symbols) in enumerate(doc_specs)
    ]
    sketches_df = quality.build_metric_sketches(
        quality.count_text_features(
            create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        )
    )
    upper_thresholds = {
        row["scope"]: dict(row["limits"])["symbols"]["high"]
        for row in as_dicts(quality.compute_thresholds(sketches_df))
    }
    assert (
        upper_thresholds['["en","even"]'],
        upper_thresholds['["en","mixed"]'],
    ) == pytest.approx((0.28, 0.76), rel=0.1)


def test_counts_match_reference_on_edge_case_texts(spark):
    words = [f"w{i}" for i in range(75)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na \r\na",
        "<a> #1 & $2|%*",
        " ".join(words + words[:25]),
        " ".join(words + words[:26]),
    ]
    rows_by_id = collect_by_id(
        quality.evaluate_quality(make_dirty_input(make_documents(spark, texts)))
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= rows_by_id[doc_id].items()
    assert [rows_by_id[len(texts) - offset]["base_failed"] for offset in (2, 1)] == [
        False,
        True,
    ]
    assert not any(row["kept"] for row in rows_by_id.values() if row["base_failed"])


def test_thresholds_are_per_source_with_language_and_corpus_fallback(any_spark):
    rng = random.Random(4)

    def make_plain_text():
        return generate_text(rng, 80)

    def make_tabular_text():
        return make_plain_text().replace(" ", "| ")

    baseline_specs = (
        [("en", "news", make_plain_text)] * 130
        + [("de", "tables", make_tabular_text)] * 12
        + [(None, None, make_tabular_text)] * 12
    )
    test_groups = [
        ("en", "news"),
        ("en", "new source"),
        ("new language", "tables"),
        ("de", "new source"),
    ]
    doc_specs = [
        *((lang, source, make_tabular_text) for lang, source in test_groups),
        *baseline_specs,
    ]
    rows = [
        (doc_id, make_text(), lang, source, 0)
        for doc_id, (lang, source, make_text) in enumerate(doc_specs)
    ]
    input_df = create_local_dataframe(any_spark, rows, DOCUMENTS_SCHEMA)
    filtered_df = quality.drop_low_quality(
        input_df, quality.QualitySettings(min_documents=10)
    )
    assert filtered_df.columns == input_df.columns
    assert set(range(len(rows))) - collect_by_id(filtered_df).keys() == {0, 1, 2}


def test_sketches_are_mergeable_and_within_error_bound(spark, small_data):
    counts_df = spark.createDataFrame(
        quality.count_text_features(read_documents(spark, small_data)).toArrow()
    )
    settings = quality.QualitySettings(spreads=0, min_documents=20)

    def collect_thresholds(sketches_df):
        return {
            row["scope"]: dict(row["limits"])
            for row in as_dicts(quality.compute_thresholds(sketches_df, settings))
        }

    partial_sketches = [
        quality.build_metric_sketches(counts_df.filter(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    full_thresholds = collect_thresholds(quality.build_metric_sketches(counts_df))
    assert (
        collect_thresholds(partial_sketches[0].union(partial_sketches[1]))
        == full_thresholds
    )
    eligible_rows = as_dicts(
        counts_df.filter("n_words >= 50 AND 2 * n_repeat_words <= n_words")
    )
    mean_word_lengths = [
        (row["word_chars"] + 1) / row["n_words"] for row in eligible_rows
    ]
    exact_quartiles = np.quantile(
        mean_word_lengths, [0.25, 0.75], method="inverted_cdf"
    )
    assert list(full_thresholds["[]"]["word_length"].values()) == pytest.approx(
        exact_quartiles, rel=quality.SKETCH_ERROR
    )


def test_query_agrees_with_held_out_labels(spark, medium_data):
    rows_by_id = collect_by_id(quality_results(spark, medium_data))
    for row in read_input_rows(medium_data, "documents"):
        assert (
            reference_counts(row["text"]).items() <= rows_by_id[row["doc_id"]].items()
        )
    labelled_rows = [
        (row["quality"], rows_by_id[row["doc_id"]])
        for row in read_input_rows(medium_data, "labels")
    ]
    assert all(
        row["kept"] or row["base_failed"]
        for is_high_quality, row in labelled_rows
        if is_high_quality
    )
    assert (
        np.mean(
            [
                row["kept"]
                for is_high_quality, row in labelled_rows
                if not is_high_quality
            ]
        )
        < 0.1
    )
