"""Check skill tagging against a brute-force search for each term."""

import random
import re

import pytest

from tests import brute_force
from tests.support import as_dicts, as_tuples, read_input_rows
from wagelens.operators.tagging import SkillTagger, with_advert_text
from wagelens.plans.collect import grow_dictionary
from wagelens.queries.inputs import load_postings_with_features
from wagelens.sources.dictionaries import read_dictionary
from wagelens.sources.tables import input_path, create_local_dataframe

TERMS = [
    "c",
    "c++",
    "c#",
    "SQL",
    "sql",
    "sql server",
    "ruby on rails",
    "node.js",
    ".net",
    "++",
    "ré",
    "o'q",
    "",
]
TEXT_FRAGMENTS = [
    *TERMS,
    "tools",
    "Code",
    "language",
    " ",
    " ",
    "\xa0",
    ",",
    "-",
    ".",
    "+",
    "_",
    "17",
    "é",
    "\U0001d400",
    "\U0001f680",
]
WORKED_CASES = {
    "SQL Server, not sql  server": ["sql", "sql server"],
    "C++ or C# required": ["c"],
    "C++17": ["++", "c", "c++"],
    "ASP.NET, not .net": [".net"],
    "Ruby on Railsé and cé": [],
    "tools, Docker": [","],
    "programming language zed-2.x/y. System": ["language", "zed-2.x/y"],
    "low-code apps, code.org now": [],
    "tech " + "a-" * 20_000 + "a": ["a-" * 20_000 + "a"],
    "x " * 20_000 + "node.js": ["node.js"],
    "": [],
}


def tag_texts(spark, texts, terms=TERMS, sizes=(100,), **options) -> list[list[str]]:
    tagger = SkillTagger(
        create_local_dataframe(spark, zip(terms), "term string"), *sizes
    )
    postings = create_local_dataframe(
        spark, enumerate(texts), "id int, advert_text string"
    ).repartition(2)
    return [skills for _, skills in as_tuples(tagger.tag(postings, ["id"], **options))]


def generate_random_texts() -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3_000)
    ]


@pytest.mark.parametrize(
    "sizes", [(100,), (1,), (1, 0)], ids=["inline", "automaton", "joined"]
)
def test_all_strategies_match_terms_on_word_boundaries(spark, sizes):
    random_texts = generate_random_texts()
    expected = [
        sorted(
            brute_force.extract_dictionary_skills(t, TERMS)
            | brute_force.extract_context_skills(t)
        )
        for t in random_texts
    ]
    actual = tag_texts(spark, [*WORKED_CASES, *random_texts], sizes=sizes)
    assert actual == [*WORKED_CASES.values(), *expected]


@pytest.mark.parametrize("sizes", [(0,), (0, 0)], ids=["automaton", "joined"])
def test_terms_of_any_length_require_a_full_match(spark, sizes):
    long_term = "a-" * 20_000 + "a"
    dotted_term = ".b c d e f."
    texts = [
        f"x {long_term}-a",
        f"{long_term}b",
        long_term[2:],
        f"a{dotted_term}g",
        f"a{dotted_term} g",
        "a.b c d e g.",
    ]
    assert tag_texts(spark, texts, [long_term, dotted_term], sizes, context=False) == [
        [long_term],
        [],
        [],
        [dotted_term],
        [],
        [],
    ]


def test_context_skills_can_be_disabled(spark):
    assert tag_texts(spark, ["sql tools team"], context=False) == [["sql"]]


def test_empty_dictionary_returns_only_context_skills(spark):
    assert tag_texts(spark, ["sql tools team"], terms=[]) == [["team"]]


def test_large_dictionary_uses_single_scan_and_no_shuffle(spark, tmp_path, capsys):
    texts = [
        *generate_random_texts(),
        "w7 w99999, not w100000",
        "a-" * 300 + "a",
        "a-" * 299 + "b",
    ]
    terms = {
        *map(str.lower, TERMS),
        "w7",
        "w99999",
        "a-" * 299 + "a",
        ",",
        " ",
        "-é",
    } - {""}
    filler_terms = spark.range(100_000).selectExpr("concat('w', id) AS term")
    tagger = SkillTagger(
        filler_terms.union(create_local_dataframe(spark, zip(terms), "term string"))
    )
    create_local_dataframe(
        spark, enumerate(texts), "id int, advert_text string"
    ).write.parquet(str(tmp_path / "postings"))
    postings = spark.read.parquet(str(tmp_path / "postings"))

    def compute_expected_coverage(term: str) -> tuple[str, int, int]:
        matches = [
            bool(brute_force.extract_dictionary_skills(text, [term])) for text in texts
        ]
        standalone_matches = [
            bool(re.search(rf"(?<!\w){re.escape(term)}(?!\w)", text.lower()))
            for text in texts
        ]
        return (
            term,
            sum(matches),
            sum(
                standalone and not matched
                for standalone, matched in zip(standalone_matches, matches)
            ),
        )

    coverage = tagger.coverage(postings, ["id"])
    assert as_tuples(coverage.filter("postings + missed > 0")) == sorted(
        map(compute_expected_coverage, terms)
    )
    tagger.tag(postings, ["id"]).explain()
    assert "Exchange" not in capsys.readouterr().out
    coverage.explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("search_texts(")) == (1, 1)


def test_expanded_dictionary_matches_brute_force_tagging(spark, awkward_data, tmp_path):
    postings = as_dicts(
        with_advert_text(load_postings_with_features(spark, awkward_data)).select(
            "advert_text", "skills"
        )
    )
    dictionary_terms = {
        row["term"].lower() for row in read_input_rows(awkward_data, "skill_terms")
    } - {""}
    origins = {
        tag: "context"
        for row in postings
        for tag in brute_force.extract_context_skills(row["advert_text"])
    }
    origins |= dict.fromkeys(
        {tag for row in postings for tag in row["skills"]}, "stored"
    )
    origins |= dict.fromkeys(dictionary_terms, "dictionary")
    counts = {term: [origin, 0, 0] for term, origin in origins.items()}
    for text, stored_skills in (row.values() for row in postings):
        known_terms = {
            *stored_skills,
            *brute_force.extract_context_skills(text),
            *dictionary_terms,
        }
        for term in brute_force.extract_dictionary_skills(text, origins):
            counts[term][1:] = counts[term][1] + 1, counts[term][2] + (
                term not in known_terms
            )

    inputs = (
        input_path(awkward_data, name) for name in ("raw_postings", "skill_terms")
    )
    assert as_tuples(grow_dictionary(spark, *inputs, str(tmp_path))) == sorted(
        (t, *row) for t, row in counts.items()
    )
    assert {row.term for row in read_dictionary(spark, str(tmp_path)).collect()} == set(
        origins
    )


def test_small_dictionary_coverage_scans_postings_once(spark, tmp_path, capsys):
    create_local_dataframe(
        spark, enumerate(generate_random_texts()), "id int, advert_text string"
    ).write.parquet(str(tmp_path / "in"))
    postings = spark.read.parquet(str(tmp_path / "in"))
    terms = create_local_dataframe(spark, zip(TERMS), "term string")
    coverage = SkillTagger(terms).coverage(postings, ["id"])
    coverage.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
    assert as_tuples(coverage) == as_tuples(
        SkillTagger(terms, automaton_bytes=0).coverage(postings, ["id"])
    )
