"""Tests for the grouped prefix-filter Jaccard join, using all-pairs comparison as the reference."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
    make_dirty_input,
)
from tests.support import as_tuples
from wagelens.llm import jaccard_join
from wagelens.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_components,
)


def brute_force_components(texts, shingle_words=5, min_percent=75):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_words])
                for i in range(max(len(words) - shingle_words + 1, bool(words)))
            }
        )
    component_ids = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= min_percent * len(shingle_sets[a] | shingle_sets[b]):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(shingle_sets))
    ]


def make_near_duplicate_texts():
    """Generate near-duplicates above and below the threshold, an edit chain, a large cluster, shared boilerplate and edge cases."""
    rng = random.Random(1)
    boilerplate = generate_text(rng, 60)
    cluster_text = generate_text(rng, 150)
    chain_text = generate_text(rng, 100)
    texts = (
        EDGE_CASE_TEXTS * 2
        + [cluster_text] * 30
        + [apply_random_edits(rng, cluster_text, rng.randint(1, 3)) for _ in range(90)]
    )
    for _ in range(25):
        original = generate_text(rng, rng.randint(6, 200))
        texts += [
            original,
            original.upper(),
            *(apply_random_edits(rng, original, n_edits) for n_edits in (1, 2, 4)),
        ]
        texts += [
            f"{boilerplate} {generate_text(rng, rng.randint(2, 30))}",
            chain_text := apply_random_edits(rng, chain_text, 2),
        ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    assert as_tuples(
        jaccard_components(make_dirty_input(make_documents(spark, texts)))
    ) == brute_force_components(texts)


def test_components_match_with_small_blocks_hot_shingles_and_custom_threshold(
    spark_at_scale,
):
    texts = make_near_duplicate_texts()
    settings = JoinSettings(
        shingle_words=3, min_percent=82, block_shingles=4_000, hot_documents=20
    )
    assert as_tuples(
        jaccard_components(make_documents(spark_at_scale, texts), settings)
    ) == brute_force_components(texts, 3, 82)


def test_sparse_cluster_without_original_stays_connected_across_stripes(spark):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    texts = [apply_random_edits(rng, original, rng.randint(3, 7)) for _ in range(500)]
    expected = brute_force_components(texts)
    assert 50 < len({component_id for _, _, component_id in expected}) < 450
    assert (
        as_tuples(
            jaccard_components(
                make_documents(spark, texts), JoinSettings(block_shingles=20_000)
            )
        )
        == expected
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record how many shingle sets each join routes to tiles."""
    row_counts = []
    original_tiles = jaccard_join._tiles

    def spy_tiles(routing, settings):
        assignments_df = original_tiles(routing, settings)
        row_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    return row_counts


def test_large_cluster_is_connected_without_all_pairs_comparison(spark, tile_rows):
    rng = random.Random(2)
    original = generate_text(rng, 250)
    cluster_df = make_documents(
        spark, (apply_random_edits(rng, original, 2) for _ in range(5_000))
    )
    assert as_tuples(
        jaccard_components(cluster_df).groupBy("component_id").count()
    ) == [(0, 5_000)]
    assert tile_rows[0] < 50


def test_tile_rows_scale_linearly_for_cluster_with_mixed_edit_counts(spark, tile_rows):
    rng = random.Random(4)
    original_words = generate_text(rng, 250).split(" ")

    def make_variant(n_edits):
        edit_positions = set(rng.sample(range(len(original_words)), n_edits))
        return " ".join(
            f"{word}{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(original_words)
        )

    for cluster_size in (2_000, 10_000):
        jaccard_components(
            make_documents(
                spark, (make_variant(doc_id % 13) for doc_id in range(cluster_size))
            )
        )
    assert tile_rows[1] <= 6 * tile_rows[0] + 50


def test_threshold_is_inclusive_and_dedup_keeps_one_row_per_component(spark):
    words = "a b c d e f g h i j".split()
    three_shingles, four_shingles, six_shingles = (
        " ".join(words[: n_shingles + 4]) for n_shingles in (3, 4, 6)
    )
    input_df = make_dirty_input(
        make_documents(
            spark, [six_shingles, four_shingles, three_shingles, None, None, ""]
        )
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(deduplicated_df).items()
    } == {0: six_shingles, 1: four_shingles, 3: None, 4: None, 5: ""}


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        JoinSettings(min_percent=0)
