"""Test URL filtering against a brute-force rule matcher. All URLs are synthetic."""

import random
from urllib.parse import urlsplit

from tests.llm.corpus import (
    PAGES_SCHEMA,
    collect_by_id,
    make_dirty_input,
    with_clashing_columns,
)
from tests.support import as_tuples, read_input_rows
from wagelens.llm.queries import CRAWL_RULES, url_verdicts
from wagelens.llm.url_filter import RULES_SCHEMA, drop_blocked, apply_url_rules
from wagelens.sources.tables import create_local_dataframe


def make_pages(spark, urls):
    return create_local_dataframe(
        spark, ((page_id, url, "") for page_id, url in enumerate(urls)), PAGES_SCHEMA
    )


def test_parses_and_filters_example_urls(spark):
    long_host = "a." * 9_000 + "com"
    long_path = "/de/" + "b" * 50_000
    cases = {
        "https://WWW.Example.ORG/es/x?q=/en/": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123#top": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://É.com/de/\n1": ("É.com", "/de/\n1", "com/de/", "block"),
        "http://me@example.org.:80/es/": ("me@example.org.:80", "/es/", None, "block"),
        "example.org/es/": ("", "", None, "block"),
        None: ("", "", None, "block"),
        f"http://{long_host}{long_path}": (long_host, long_path, "com/de/", "block"),
    }
    pages_df = make_dirty_input(make_pages(spark, cases))
    rules_df = with_clashing_columns(
        create_local_dataframe(spark, CRAWL_RULES, RULES_SCHEMA)
    )
    results = collect_by_id(apply_url_rules(pages_df, rules_df))
    assert [
        tuple(results[page_id].values())[1:] for page_id in range(len(results))
    ] == list(cases.values())
    allowed_df = drop_blocked(pages_df, rules_df)
    assert (allowed_df.columns, collect_by_id(allowed_df).keys()) == (
        pages_df.columns,
        {2, 3, 4},
    )


def test_precedence_with_overlapping_and_malformed_rules(any_spark):
    rng = random.Random(7)

    def random_host_and_path():
        return ".".join(rng.choices("ab", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 4))
        )

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ] + [("a.b", "", "allow")]
    malformed_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "/", None),
        ("b", "/", "maybe"),
    ]
    malformed_rules += [("a.b", None, "allow")]
    url_parts = [random_host_and_path() for _ in range(300)]
    pages_df = make_pages(
        any_spark, (f"http://{host}{path}" for host, path in url_parts)
    )
    results = collect_by_id(
        apply_url_rules(
            pages_df,
            create_local_dataframe(
                any_spark, rules[:-1] * 2 + malformed_rules, RULES_SCHEMA
            ),
            default="block",
        )
    )
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        assert (results[page_id]["rule"], results[page_id]["verdict"]) == max(
            matching_rules, default=(None, "block")
        )[-2:]


def test_hash_prefix_collision_is_not_a_match(spark, monkeypatch):
    monkeypatch.setattr("wagelens.llm.url_filter.PREFIX_BYTES", 1)
    rules_df = create_local_dataframe(
        spark, ((f"site{i}.example", "/", "block") for i in range(500)), RULES_SCHEMA
    )
    pages_df = make_pages(spark, (f"http://site{i}.example/" for i in range(1_000)))
    assert collect_by_id(drop_blocked(pages_df, rules_df)).keys() == set(
        range(500, 1_000)
    )
    assert drop_blocked(pages_df, rules_df.limit(0)).count() == 1_000


def test_url_verdicts_query_matches_brute_force(spark, medium_data):
    expected = []
    for page in read_input_rows(medium_data, "pages"):
        url = urlsplit(page["url"])
        matching_rules = [
            (len(suffix + prefix), suffix + prefix, verdict)
            for suffix, prefix, verdict in CRAWL_RULES
            if f".{url.netloc.lower()}".endswith(f".{suffix}")
            and url.path.startswith(prefix)
        ]
        expected.append(
            (
                page["page_id"],
                url.netloc.lower(),
                url.path,
                *max(matching_rules, default=(0, None, "allow"))[1:],
            )
        )
    assert as_tuples(url_verdicts(spark, medium_data)) == sorted(expected)
