"""The in-task algorithms against plain Python."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wagelens.llm import arrays, suffix_sort
from wagelens.llm.edit_distance import Match, iter_edit_distances, find_matches
from wagelens.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    Words,
    rolling_hashes,
)

TEXTS = st.lists(st.text("aAbÉé0_. \t\n\x00\x1c\u00a0😀", max_size=50), max_size=5)


def reference_edit_distances(pattern, text, free_start=True):
    """The last row of the textbook table of edit distances."""
    row = [0 if free_start else end for end in range(len(text) + 1)]
    for number, wanted in enumerate(pattern, 1):
        above, row = row, [number]
        for end, found in enumerate(text):
            row.append(
                min(above[end] + (wanted != found), above[end + 1] + 1, row[end] + 1)
            )
    return row


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_distances_equal_the_table(pattern, text):
    assert (
        list(iter_edit_distances(pattern, text))
        == reference_edit_distances(pattern, text)[1:]
    )


@settings(deadline=None)
@given(st.text("abc", min_size=3, max_size=9), st.text("abc", max_size=60))
def test_matches_have_their_distance_and_do_not_overlap(pattern, text):
    matches = list(find_matches(pattern, text, 2))
    assert [match.distance for match in matches[:1]] == [
        d for d in [min(reference_edit_distances(pattern, text))] if d <= 2
    ]
    covered = [place for match in matches for place in range(match.start, match.end)]
    assert len(covered) == len(set(covered))
    for distance, start, end in matches:
        assert (
            reference_edit_distances(pattern, text[start:end], free_start=False)[-1]
            == distance
        )


def test_adjacent_matches_are_all_found():
    assert list(find_matches("ab", "ababxab", 0)) == [
        Match(0, 0, 2),
        Match(0, 2, 4),
        Match(0, 5, 7),
    ]


@pytest.mark.parametrize(
    "folding, word",
    [
        (WHITESPACE_TRANSLATION, rb"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_TRANSLATION, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_words_and_their_hashes(folding, word, texts):
    texts = [*texts, " ".join("q" * size + tail for size in range(42) for tail in "ab")]
    words = Words(pa.array(texts, pa.string()), folding)
    expected = [re.findall(word, text.encode().lower()) for text in texts]
    assert [words.of_text(number) for number in range(len(texts))] == expected
    flat = sum(expected, [])
    for size, hashes in rolling_hashes(words.hashes(), 3):
        grams = [
            tuple(flat[start : start + size]) for start in range(len(flat) - size + 1)
        ]
        assert (
            len(set(grams))
            == len(set(hashes))
            == len(set(zip(grams, hashes, strict=True)))
        )


def test_slices_keep_every_row_and_bound_the_text():
    texts = ["abc", "", "x" * 50, "de", "fgh", "ijkl"]
    parts = [
        part["text"].to_pylist()
        for part in arrays.slice_batches([pa.record_batch({"text": texts})], 5)
    ]
    assert sum(parts, []) == texts
    assert all(len("".join(part[:-1])) <= 5 for part in parts)


def test_the_cover_has_every_difference():
    cover = suffix_sort.DIFFERENCE_COVER
    period = suffix_sort.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"banana"]),
            st.integers(1, 60),
        ),
        max_size=8,
    )
)
def test_buckets_make_up_the_suffix_array(parts):
    text = b"".join(unit * times for unit, times in parts) * 2
    buckets = list(
        suffix_sort.iter_sorted_buckets(text, np.arange(len(text)), bucket_suffixes=64)
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda at: text[at:]
    )


def test_buckets_are_small():
    text = np.random.default_rng(1).integers(97, 101, 50_000, np.uint8).tobytes()
    assert (
        max(
            map(
                len,
                suffix_sort.iter_sorted_buckets(
                    text, np.arange(len(text)), bucket_suffixes=2_048
                ),
            )
        )
        < 4_096
    )


def test_a_match_beside_a_better_one_ends_where_its_distance_holds():
    assert list(find_matches("bba", "baac", 2)) == [(1, 0, 2), (2, 2, 3)]
