"""Test the row-level transformations against hand-computed expected values."""

from datetime import date

from pyspark.sql import functions as F

from tests.support import as_dicts, utc
from wagelens.functions import (
    companies,
    dates,
    experience,
    hashing,
    locations,
    salary,
    skills,
    text,
    titles,
)
from wagelens.sources.tables import create_local_dataframe


def assert_rule_results(spark, rule, cases: dict, data_type: str = "string") -> None:
    input_df = create_local_dataframe(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    results = as_dicts(input_df.select("value", rule(F.col("value")).alias("result")))
    assert {row["value"]: row["result"] for row in results} == cases


def test_missing_to_null_requires_exact_token_match(spark):
    near_misses = {value: value for value in (" N/A", "none", " ", "Null")}
    assert_rule_results(
        spark,
        text.missing_to_null,
        dict.fromkeys([None, "", "N/A", "-1.#IND", "<NA>"]) | near_misses,
    )


def test_whitespace_is_collapsed(spark):
    assert_rule_results(
        spark,
        text.collapse_space,
        {None: None, "": None, "\t\xa0": "", " a\n\u2003b\xa0": "a b", "N/A": "N/A"},
    )


def test_salaries_are_parsed_and_annualized(spark):
    parseable = {
        "$100,000 - $150,000 a year": (100_000, 125_000),
        "$150,000 - $100,000": (100_000, 125_000),
        "$40 - $60 an HOUR": (83_200, 104_000),
        "$25.50/hr": (53_040, 53_040),
        "$25.0 - $35.0 PH": (25, 30),
        "$85.5K - $108K a year": (85.5, 96.75),
        "$5,000 a month": (5_000, 5_000),
        "$100,000 plus 401k": (401, 50_200.5),
        "5. or .5 or 1.2.3": (0.5, 2.75),
    }
    unparseable = [
        None,
        "Competitive",
        "$90,000 a year.",
        "Est. $90,000",
        "1.2.3",
        ",",
        "9" * 400,
    ]
    cases = {
        salary_text: {"low": low, "avg": avg}
        for salary_text, (low, avg) in parseable.items()
    }
    assert_rule_results(spark, salary.annual_salary, cases | dict.fromkeys(unparseable))


TITLES = {
    "SWE II": "Software Engineer",
    "Sr. Software Engineer": "Software Engineer",
    "Machine Learning Developer": "Software Engineer",
    "Senior Staff Software\xa0Engineer": "Senior Software Engineer",
    "Jr Developer": "Junior Software Engineer",
    "Staff Programmer": "Principal Software Engineer",
    "Developer,\nFront Office": "Frontend Engineer",
    "Backend Engineer": "Backend Engineer",
    "Full Stack Engineer": "Full Stack Engineer",
    "Data Scientist": "Data Scientist",
    "Lead Data Scientist": "Senior Data Scientist",
    "Junior Analyst": "Junior Data Scientist",
    "Principal Data Scientist": "Principal Data Scientist",
    "Financial Analyst": "Data Analyst",
    "HTML Engineer": "ML Engineer",
    "Sr ML Engineer": "Senior ML Engineer",
    "Junior AI Engineer": "Junior ML Engineer",
    "Staff ML Engineer": "Principal ML Engineer",
    "Deep Learning Researcher": "ML Research Scientist",
    "Senior Cloud Architect": "DevOps/Cloud Engineer",
    "Program Manager": "Product/Project Manager",
    "Front-End Engineer": "Other Tech Role",
    "Audit Clerk": "Other Tech Role",
    "Qualité": "Other",
    None: "Unknown",
}


def test_standard_title_covers_all_22_labels(spark):
    assert len(set(TITLES.values())) == 22
    assert_rule_results(spark, titles.standard_title, TITLES)


def test_job_field_maps_only_title_families_with_seniority_levels(spark):
    assert [len(field_titles) for field_titles in titles.FIELD_TITLES.values()] == [
        7,
        5,
        5,
    ]
    cases = {
        "Backend Engineer": "Software Engineering",
        "Data Analyst": "Data Science",
        "Other": None,
        None: None,
    }
    assert_rule_results(spark, titles.job_field, cases)


def test_experience_years_are_parsed_or_inferred_from_seniority(spark):
    cases = {
        "5+ years of experience": 5,
        "experience : 7 years": 7,
        "3-16\xa0years experience": 16,
        "experience: 2 years, ideally 9 years of experience": 9,
        "senior role, at least 1 year of experience": 1,
        "2147483648 years experience, 6 years experience, experience 4 years": 4,
        "12 years of relevant experience": 3,
        "junior role with a sr. mentor": 5,
        "entry-level opening": 1,
        "mid level opening on the staff": 3,
        "staffing for our staff": 8,
        "reports to the vp": 10,
        "seniority, _head, \U0001d400vp, staffé": 3,
        None: 0,
    }
    assert_rule_results(spark, experience.experience_years, cases)


def test_location_key_strips_remote_markers(spark):
    cases = {
        None: "Unknown",
        "Remote": "",
        "Remote in Ely": "in Ely",
        "\xa0Ely (Remote)": "Ely",
        "A Remote B": "A  B",
        "remote": "remote",
        "Remoteé": "Remoteé",
    }
    assert_rule_results(spark, locations.location_key, cases)


def test_named_area_matches_substrings(spark):
    cases = {
        "Remote in New York": "Remote",
        "Brooklyn": "New York, NY",
        "Bakersfield, CA": "San Francisco Bay Area, CA",
        "New Orleans, LA": "Los Angeles, CA",
        "Redmond": "Seattle, WA",
        "Cambridge": "Boston, MA",
        "CHICAGO": "Chicago, IL",
        "Dallas, Texas": "Austin, TX",
        "Washington, D.C.": "Washington, DC",
        "Laño": None,
        None: "Unknown",
    }
    assert_rule_results(spark, locations.named_area, cases)


def test_decodes_comma_separated_and_bracketed_skills(spark):
    cases = {
        "b, A, a, , c,d,  e": [" e", "a", "b", "c,d"],
        """[ 'B, b' ,"it's",'', 'q\\'s', '\\\\', "\\n"]""": [
            "\\",
            "b, b",
            "it's",
            "n",
            "q's",
        ],
        "['a'": ["['a'"],
        f"['{'x' * 50_000}']": ["x" * 50_000],
    }
    empty_or_malformed = [
        None,
        "[]",
        "[1 + 1]",
        "['a', 7]",
        "['a' 'b']",
        "[unknown]",
        "['a'] + ['b']",
        "['a\\']",
    ]
    assert_rule_results(
        spark, skills.decode_skills, cases | dict.fromkeys(empty_or_malformed, [])
    )


def test_bracketed_skills_round_trip(spark):
    edge_cases = sorted([",", "a, b", "'", '"', "\\", "]", "x\ny"])
    decoded = skills.decode_skills(skills.format_bracketed_skills(F.lit(edge_cases)))
    assert spark.range(1).select(decoded).first()[0] == edge_cases


def test_feature_labels_are_title_cased(spark):
    cases = {
        "skill_node.js": "Node.Js",
        "skill_power_bi": "Power Bi",
        "skill_zed4k": "Zed4K",
        "skills_count": "Skills Count",
        "skill_skill_é": "Skill É",
        "standardized_title_ML": "Standardized Title Ml",
    }
    assert_rule_results(spark, skills.feature_label, cases)


def test_posted_dates_are_parsed_in_utc(spark):
    cases = {
        "3d": date(2024, 2, 27),
        "23h": date(2024, 3, 1),
        "24h": date(2024, 2, 29),
        "Just posted": date(2024, 3, 1),
        "2023-12-05T00:00": date(2023, 12, 5),
    }
    unparseable = [None, "30+ days ago", "3d\n", "12345d", "2023-02-30", " 3d", "3D"]
    collected_at = F.lit(utc("2024-03-01T23:30"))
    assert_rule_results(
        spark,
        lambda value: dates.parse_posted_date(value, collected_at),
        cases | dict.fromkeys(unparseable),
    )


def test_utc_dates_round_down_before_the_epoch(spark):
    assert_rule_results(
        spark,
        dates.utc_date,
        {utc("1969-12-31T23:59"): date(1969, 12, 31)},
        "timestamp",
    )


def test_employer_key_normalizes_formatting_and_legal_suffixes(spark):
    name_variants = [
        "Birch & Pine Énergie",
        " BIRCH and\xa0PINE energie, Inc.",
        "Birch & Pine Énergie Co. L.L.C. (US)",
    ]
    other_cases = {
        "Birch & Pina": "birch and pina",
        "Inc": "inc",
        "Zinc": "zinc",
        "!!": "!!",
        " ": None,
        None: None,
    }
    assert_rule_results(
        spark,
        companies.employer_key,
        dict.fromkeys(name_variants, "birch and pine energie") | other_cases,
    )


def test_size_bands(spark):
    assert_rule_results(
        spark,
        companies.size_band,
        {99: "Small", 100: "Medium", 999: "Medium", 1000: "Large", None: "Unknown"},
        "int",
    )


def test_distinct_tuples_have_distinct_fingerprints(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        (None, None),
        ("-", None),
        ("1:a", ""),
        ("", ""),
    ]
    fingerprints_df = create_local_dataframe(
        spark, pairs * 2, "a string, b string"
    ).select(hashing.fingerprint(F.col("a"), F.col("b")))
    assert fingerprints_df.distinct().count() == len(pairs)


def test_deterministic_randint_is_uniform_and_independent_across_salts(spark):
    bucket_counts = (
        spark.range(30_000)
        .groupBy(
            hashing.deterministic_randint("one", 3, "id"),
            hashing.deterministic_randint("other", 5, "id"),
        )
        .count()
        .collect()
    )
    assert len(bucket_counts) == 15
    assert all(abs(count - 2_000) < 200 for *_, count in bucket_counts)
