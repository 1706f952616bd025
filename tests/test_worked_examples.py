"""Check queries on small synthetic datasets against hand-computed results."""

from datetime import date

import pytest

from tests.support import as_tuples, raw_postings, utc
from wagelens.queries import skills
from wagelens.sources.tables import input_path

ENGINEER = "Software Engineer"
ANALYST = "Data Analyst"
CHICAGO = "Chicago, IL"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

POSTING_COLUMNS = (
    "collected_at",
    "title",
    "company",
    "location",
    "skills",
    "salary",
    "job_id",
)
POSTINGS = [
    (utc("2024-01-05"), "Developer", "Acme", "Chicago", "a, b", "$100", "j"),
    (utc("2024-01-20"), "Developer", "Acme", "Chicago", "a", "$200", "j"),
    (utc("2024-02-03"), "Developer", "Acme", "Remote", "a, b", "$600.00", None),
    (utc("2024-02-10"), "Analyst", " ACME", "Remote", "b", "$100", "j"),
    (utc("2024-02-11"), "Developer", "Bolt", "Chicago", "a, b, c", "Ask  us", None),
]
REPORTS = [
    (1, "acme", utc("2024-01-10"), 99, "Retail"),
    (2, "Acme", utc("2024-02-03"), 100, None),
    (3, "Acme", utc("2024-02-03"), 1_000, "Energy"),
    (4, "Acme", utc("2024-02-05"), 0, "Retail"),
]
SEARCHES = [
    (1, utc("2024-01-01"), " C++ & é", None, 1, None),
    (2, utc("2024-01-01"), "x", "y", 0, 5),
]
ENCODED_KEYWORD = "C%2B%2B+%26+%C3%A9"


def test_skill_bundles_require_min_support_of_ten_postings(spark, tmp_path):
    rows = [("a, b, c", "$100")] * 9 + [
        ("a, b", "$200"),
        ("b, c, d", None),
        (None, "$900"),
    ]
    postings = raw_postings(
        spark,
        ({"skills": skill_names, "salary": salary} for skill_names, salary in rows),
    )
    postings.write.parquet(input_path(str(tmp_path), "raw_postings"))
    assert as_tuples(skills.skill_bundles(spark, str(tmp_path))) == [
        (["a", "b"], 2, 10, 10 / 12, 110.0),
        (["b", "c"], 2, 10, 10 / 12, 100.0),
    ]
