"""Tests for periodic run detection with synchronising sets, using a search over all periods as the reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    make_dirty_input,
)
from wagelens.llm import arrays, periodic_runs
from wagelens.llm.periodic_runs import RunSettings, collapse_runs, digest_runs


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, min_words=6, min_repeats=4):
    """Return all runs as (start, length, period), reporting each span with its smallest period."""
    vocabulary, period_by_span = {}, {}
    word_ids = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words]
    )
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.array(
            [
                -1,
                *np.flatnonzero(word_ids[period:] != word_ids[:-period]),
                len(words) - period,
            ]
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(boundaries[i]) + 1, int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def generate_nested_repeats(rng, depth):
    """Generate nested repeats over a small vocabulary, many of them just short of four repetitions."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 6))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    length = rng.choice(
        [4 * len(unit) - 1, 4 * len(unit), rng.randint(1, 6 * len(unit))]
    )
    return (unit * 6)[:length] + generate_nested_repeats(rng, 0)[: rng.randint(0, 2)]


def assert_all_runs_found(df, texts, run_settings=RunSettings()):
    rows_by_id = collect_by_id(collapse_runs(df, run_settings))
    assert len(rows_by_id) == len(texts)
    for doc_id, words in enumerate(map(words_of, texts)):
        expected_runs = brute_force_runs(
            words, run_settings.min_words, run_settings.min_repeats
        )
        assert [
            tuple(run.values()) for run in rows_by_id[doc_id]["runs"]
        ] == expected_runs
        assert (rows_by_id[doc_id]["n_words"], rows_by_id[doc_id]["text"]) == (
            len(words),
            reference_collapse_runs(words, expected_runs),
        )


def test_finds_runs_in_nested_repeats_and_edge_case_texts(spark):
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a", "\tb\nb  b\rb\fb\vb "]
    texts += [" ".join(generate_nested_repeats(rng, 4)) for _ in range(300)]
    assert_all_runs_found(make_dirty_input(make_documents(spark, texts)), texts)


def test_detects_exactly_four_repeats_but_not_one_word_fewer(spark):
    rng = random.Random(7)
    units = [
        generate_text(rng, period).split()
        for period in (*range(1, 140), 255, 256, 257, 1_024, 3_000)
    ]
    units += [["x"] * period + ["y"] for period in range(1, 140)]
    texts = [" ".join((unit * 4)[offset:]) for unit in units for offset in (0, 1)]
    assert_all_runs_found(make_documents(spark, texts), texts)


def test_applies_stricter_settings_and_rejects_low_min_repeats(spark):
    rng = random.Random(8)
    texts = [" ".join(generate_nested_repeats(rng, 3)) for _ in range(100)]
    assert_all_runs_found(
        make_documents(spark, texts), texts, RunSettings(min_words=20, min_repeats=5)
    )
    with pytest.raises(ValueError):
        RunSettings(min_repeats=3)


@settings(max_examples=300, deadline=None)
@given(st.randoms(use_true_random=True))
def test_runs_match_brute_force_on_random_nested_repeats(rng):
    word_ids = [ord(word) for _ in range(3) for word in generate_nested_repeats(rng, 4)]
    runs = periodic_runs._find_runs(
        np.array([*word_ids, -1]), np.array([len(word_ids) + 1])
    )
    assert sorted(map(tuple, runs.T.tolist())) == sorted(
        brute_force_runs(word_ids, min_words=4)
    )


def test_synchronising_positions_are_sparse_with_bounded_gaps():
    positions = periodic_runs.synchronising_positions(
        arrays.mix64(np.arange(100_000)), 64
    )
    assert np.diff(positions).max() <= 64 and len(positions) < 2.2 * 100_000 / 64


def test_collapses_million_word_run(spark):
    [row] = collect_by_id(
        collapse_runs(make_documents(spark, ["go " + "on and " * 500_000]))
    ).values()
    assert (row["runs"], row["text"]) == (
        [{"start": 1, "length": 1_000_000, "period": 2}],
        "go on and",
    )


def test_digest_breaks_highest_exponent_ties_by_earliest_run(spark):
    rows_by_id = collect_by_id(
        digest_runs(
            collapse_runs(
                make_documents(
                    spark, ["z " + "a b " * 6 + "c " * 6 + "d e f " * 5, None]
                )
            )
        )
    )
    fields = ("n_runs", "start", "length", "period", "exponent_milli")
    assert [[rows_by_id[doc_id][name] for name in fields] for doc_id in (0, 1)] == [
        [3, 1, 12, 2, 6000],
        [0, *[None] * 4],
    ]
    assert digest_runs(collapse_runs(make_documents(spark, []))).count() == 0
