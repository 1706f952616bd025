"""Test the comparable-postings search against a brute-force all-pairs comparison on synthetic data."""

import random

import pytest

from tests.support import as_tuples
from wagelens.operators import comparables
from wagelens.sources.tables import create_local_dataframe

SCHEMA = """
    posting_id bigint, standardized_title string, standardized_location string, salary_avg double, skills array<string>
"""


@pytest.mark.parametrize("tile_postings", [40, 50_000])
def test_tiled_top_k_matches_brute_force(spark, monkeypatch, tile_postings):
    monkeypatch.setattr(comparables, "TILE_POSTINGS", tile_postings)
    rng, rows, expected = random.Random(1), [], []
    for posting_id in range(500):
        skills = (
            rng.sample(range(9), rng.randrange(6))
            if posting_id % 25
            else rng.sample(range(400), 350)
        )
        rows.append(
            (
                posting_id,
                "role",
                rng.choice("ab"),
                float(posting_id) if posting_id % 3 else None,
                sorted(map(str, skills)),
            )
        )
    for posting_id, _, location, _, query_skills in (
        row for row in rows if row[3] is None and row[4]
    ):
        candidates = (row for row in rows if row[3] is not None and row[2] == location)
        ranked = sorted(
            (
                -len({*query_skills} & {*candidate_skills})
                / len({*query_skills, *candidate_skills}),
                candidate_id,
                salary,
            )
            for candidate_id, *_, salary, candidate_skills in candidates
        )
        top_matches = enumerate(ranked[:5], 1)
        expected += [
            (posting_id, rank, candidate_id, -neg_jaccard, salary)
            for rank, (neg_jaccard, candidate_id, salary) in top_matches
            if neg_jaccard <= -0.5
        ]
    assert (
        as_tuples(
            comparables.find_comparables(create_local_dataframe(spark, rows, SCHEMA))
        )
        == expected
    )
