"""Test payload parsing and the collection jobs against the standard library's parsers."""

import json
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    as_dicts,
    as_tuples,
    assert_rows_match,
    assert_same_rows,
    read_csv_records,
    read_input_rows,
    table,
)
from wagelens import schemas
from wagelens.functions.text import MISSING_TOKENS
from wagelens.operators.collection import number_postings
from wagelens.plans import collect
from wagelens.queries import collection
from wagelens.queries.inputs import payload_paths
from wagelens.sources.html_cards import find_cards
from wagelens.sources.outputs import VersionedOutput
from wagelens.sources.payloads import (
    _find_all_cards,
    flatten_payloads,
    parse_responses,
    extract_postings,
    rejected_items,
)
from wagelens.sources.tables import input_path

# Synthetic HTML fragments that combine into pages with invalid nesting.
FRAGMENTS = [
    '<li class="css-0">',
    "<LI CLASS='paid css-0'>",
    '<li class="css-01">',
    "</li>",
    "<ul>",
    "</ul>",
    '<div data-testid="searchSerpJob">',
    '<div data-testid="searchSerpJob" data-jobkey="k&amp;1">',
    "<div data-jobkey>",
    "<div/>",
    "</div>",
    "</DIV >",
    '<h2 data-testid="searchSerpJobTitle">',
    "</h2>",
    "<a href=/job/1>",
    '<a title="a > b" href="">',
    "<a>",
    "</a>",
    "<span data-testid=companyName>",
    "<span title='data-testid=\"companyName\"'>",
    "</span>",
    '<p data-testid = "searchSerpJobSnippet">',
    "</p>",
    "<br>",
    "<br/>",
    "</br>",
    '<!-- <li class="css-0"> -->',
    "<script>'</div><li class=css-0>'</script>",
    "<style>a>b{}</style>",
    "text",
    " ",
    "&nbsp;",
    "&lt;b&gt;",
    "1 < 2",
    "it's",
]
BROKEN_ENDINGS = {
    "lone bracket": "<",
    "open attribute": "<a href='",
    "open comment": "<!--",
    "open script": "<script>",
    "unfinished tags": "<a " * 50_000,
    "stray end tags": "<b>" * 50_000 + "</i>" * 50_000,
    "endless entity": f"<li class='&#{'9' * 9_000};'>",
}


@pytest.fixture(scope="module")
def payloads(awkward_data):
    return brute_force.load_payloads(awkward_data)


@pytest.fixture(scope="module")
def postings(awkward_data):
    return brute_force.ingest_postings(awkward_data)


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=15, max_size=60).map("".join))
def test_find_cards_matches_full_html_parse(page):
    assert find_cards(page) == brute_force.parse_page_cards(page)


@pytest.mark.parametrize("ending", BROKEN_ENDINGS.values(), ids=BROKEN_ENDINGS)
def test_find_cards_tolerates_malformed_html(ending):
    page = f'<div data-testid="searchSerpJob"><span data-testid="companyName">Acme</span>{ending}'
    assert find_cards(page) == [{"company": "Acme"}]


def test_html_postings(spark, medium_data):
    expected = [
        posting
        for posting in brute_force.ingest_postings(medium_data)
        if posting["source"] == "board"
    ]
    assert_rows_match(collection.html_postings(spark, medium_data), expected)


def test_validation_assigns_outcome_to_every_payload(spark, awkward_data, payloads):
    assert {p["outcome"] for p in payloads} == {
        "ok",
        "no_cards",
        "bad_status",
        "bad_json",
        "no_result",
    }
    expected = [
        {**payload, "postings": len(payload["postings"])} for payload in payloads
    ]
    assert_rows_match(collection.payload_validation(spark, awkward_data), expected)


def test_union_sources_assigns_ids_to_board_postings_first(
    spark_at_scale, awkward_data, postings
):
    assert_rows_match(collection.union_sources(spark_at_scale, awkward_data), postings)


def test_ingest_saves_postings_and_reports(
    spark, awkward_data, payloads, postings, tmp_path
):
    saved_df = collect.ingest(
        spark,
        *payload_paths(awkward_data),
        input_path(awkward_data, "skill_terms"),
        str(tmp_path),
    )
    assert_rows_match(saved_df.drop("collected_at"), postings)

    run_dir = Path(VersionedOutput(spark, str(tmp_path)).current())
    expected_skills = {
        posting["posting_id"]: ", ".join(posting["skills"]) for posting in postings
    }
    assert {
        int(record["posting_id"]): record["skills"]
        for record in read_csv_records(run_dir / "csv")
    } == expected_skills
    expected_rejected = [
        {**p, "rejected_content": p.get("html", p.get("body"))}
        for p in payloads
        if p["outcome"] != "ok"
    ]
    assert_rows_match(
        spark.read.parquet(str(run_dir / "reports/rejected_payloads")),
        expected_rejected,
    )
    expected_counts = {"top_skills": 20, "source_coverage": 2, "first_salaries": 10}
    assert {
        name: spark.read.parquet(str(run_dir / "reports" / name)).count()
        for name in expected_counts
    } == expected_counts


def test_ingest_computes_each_posting_id_once(
    spark_at_scale, small_data, tmp_path, monkeypatch
):
    call_count = spark_at_scale.sparkContext.accumulator(0)
    instrumented_cols = {
        "posting_id": F.udf(
            lambda posting_id: call_count.add(1) or posting_id, "bigint"
        )("posting_id")
    }
    monkeypatch.setattr(
        collect,
        "number_postings",
        lambda df: number_postings(df).withColumns(instrumented_cols),
    )
    terms_path = input_path(small_data, "skill_terms")
    saved_df = collect.ingest(
        spark_at_scale, *payload_paths(small_data), terms_path, str(tmp_path)
    )
    assert call_count.value == saved_df.count() > 0


def test_malformed_items_are_quarantined_without_dropping_valid_items(spark, tmp_path):
    def make_item(**fields) -> str:
        return json.dumps(
            {"MatchedObjectDescriptor": {"PositionTitle": "Clerk", **fields}}
        )

    # Synthetic items, most of them deliberately malformed.
    location = {"LocationCity": "Ely", "LocationState": "NV"}
    items_by_outcome = {
        "not_object": ["1", "[]", json.dumps(make_item())],
        "wrong_type": [
            '{"MatchedObjectDescriptor": "{}"}',
            make_item(UserArea=[]),
            make_item(UserArea={"Details": 1}),
            make_item(ApplyURI="[]"),
            make_item(PositionLocation=location),
            make_item(PositionRemuneration=[7]),
            make_item(QualificationSummary=5),
        ],
        "no_descriptor": ["{}", '{"MatchedObjectDescriptor": null}'],
        "ok": [
            make_item(UserArea=None, PositionLocation=[None], ApplyURI=[]),
            make_item(PositionLocation=[location, 2]),
        ],
    }
    items = [
        (outcome, text) for outcome, texts in items_by_outcome.items() for text in texts
    ] + [("not_object", "null")]
    search_results = [
        f"[{', '.join(text for _, text in items)}]",
        '{"a": 1}',
        "null",
        f'[2, {{"a": 1, "a": 2, {make_item()[1:]}]',
    ]
    bodies = (
        f'{{"SearchResult": {{"SearchResultItems": {items_json}}}}}'
        for items_json in search_results
    )
    rows = [
        {"response_id": response_id, "status_code": 200, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    responses_df = table(spark, schemas.API_RESPONSES, rows * 2)
    responses_df.write.parquet(str(tmp_path / "responses"))

    validated_df = collect.validate_items(
        spark, str(tmp_path / "responses"), str(tmp_path / "out")
    )
    expected = [(0, n, outcome) for n, (outcome, _) in enumerate(items, 1)] + [
        (3, 1, "not_object"),
        (3, 2, "ok"),
    ]
    assert (
        as_tuples(validated_df.select("response_id", "item_no", "outcome")) == expected
    )
    expected_with_title = [
        (13, "Clerk", None),
        (14, "Clerk", "Ely, NV"),
        (2, "Clerk", None),
    ]
    for result_df in (validated_df, extract_postings(parse_responses(responses_df))):
        assert as_tuples(
            result_df.select("item_no", "title", "location").dropna(subset="title")
        ) == sorted(expected_with_title)
    run_dir = VersionedOutput(spark, str(tmp_path / "out")).current()
    quarantined = as_tuples(
        spark.read.parquet(f"{run_dir}/quarantine").filter("response_id = 0")
    )
    assert [json.loads(row[-1]) for row in quarantined] == [
        json.loads(text) for _, text in items[:10] + items[-1:]
    ]
    assert as_tuples(spark.read.parquet(f"{run_dir}/reports/items_not_an_array")) == [
        (1, '{"a":1}')
    ]
    assert (
        rejected_items(flatten_payloads(parse_responses(responses_df)))
        .distinct()
        .count()
        == 12
    )
    assert sorted(
        row.item_no for row in extract_postings(parse_responses(responses_df)).collect()
    ) == [2, 11, 12, 13, 14]


def test_import_dictionary_accepts_csv_and_plain_text(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    rows = [
        {"posting_id": n, "summary": text}
        for n, text in enumerate(["Q++ wanted", "q++17, q++", "a, b null"])
    ]
    table(spark, schemas.RAW_POSTINGS, rows).write.parquet(raw_path)
    csv_with_header = (
        '\ufeff"term",note\r\nQ++,x\r\n\r\nnull,\r\n"a, b",y\r\n,z\r\n idle,\r\nq++,'
    )
    (tmp_path / "terms.csv").write_bytes(csv_with_header.encode())
    (tmp_path / "terms.txt").write_bytes(
        "\ufeffQ++\r\n\r\nnull\na, b\n idle\nq++".encode()
    )
    for filename in ("terms.csv", "terms.txt"):
        output_dir = str(tmp_path / f"{filename}-imported")
        counts_df = collect.import_dictionary(
            spark, str(tmp_path / filename), raw_path, output_dir
        )
        assert as_tuples(counts_df) == [
            (" idle", 0, 0),
            ("a, b", 1, 0),
            ("null", 1, 0),
            ("q++", 1, 1),
        ]
    for terms_path in (output_dir, str(tmp_path / "terms.csv")):
        retagged_df = collect.retag(
            spark, raw_path, terms_path, str(tmp_path / "retagged")
        ).select("posting_id", "tagged")
        assert as_tuples(retagged_df) == [(0, []), (1, ["q++"]), (2, ["a, b", "null"])]
    (tmp_path / "skills.csv").write_text("skill\nsql\n")
    with pytest.raises(ValueError, match="no column 'term'"):
        collect.import_dictionary(
            spark, str(tmp_path / "skills.csv"), raw_path, output_dir
        )


def test_ingest_writes_no_posting_files_without_postings(spark, small_data, tmp_path):
    pages_path, responses_path, output_dir = (
        str(tmp_path / name) for name in ("pages", "responses", "output")
    )
    table(
        spark, schemas.HTML_PAGES, [{"page_id": 1, "html": "<p>No results"}]
    ).write.parquet(pages_path)
    table(spark, schemas.API_RESPONSES, []).write.parquet(responses_path)
    assert collect.ingest(
        spark,
        pages_path,
        responses_path,
        input_path(small_data, "skill_terms"),
        output_dir,
    ).isEmpty()
    assert [
        path.name
        for path in Path(VersionedOutput(spark, output_dir).current()).iterdir()
    ] == ["reports"]


def test_resume_collection_returns_requests_without_a_valid_payload(
    spark, awkward_data, payloads
):
    expected = []
    for request in as_dicts(collection.search_requests(spark, awkward_data)):
        attempts = [
            p
            for p in payloads
            if all(p[k] == request[k] for k in ("search_id", "source", "page_no"))
        ]
        if all(attempt["outcome"] != "ok" for attempt in attempts):
            last_attempt = max(
                attempts, key=lambda p: (p["fetched_at"], p["payload_id"]), default={}
            )
            history = {
                "last_outcome": last_attempt.get("outcome"),
                "last_fetched_at": last_attempt.get("fetched_at"),
            }
            expected.append({**request, "attempts": len(attempts), **history})
    assert_same_rows(collection.resume_collection(spark, awkward_data), expected)


def test_search_yield_counts_advert_as_new_only_in_earliest_search(
    spark, awkward_data, postings
):
    seen_keys, expected = set(), []
    for search in sorted(
        read_input_rows(awkward_data, "searches"),
        key=lambda s: (s["requested_at"], s["search_id"]),
    ):
        search_postings = [p for p in postings if p["search_id"] == search["search_id"]]
        dedup_keys = {
            tuple(
                None if p[n] in MISSING_TOKENS else p[n]
                for n in ("title", "company", "summary")
            )
            for p in search_postings
        }
        valid_keys = {key for key in dedup_keys if None not in key[:2]}
        source_counts = Counter(posting["source"] for posting in search_postings)
        counts = {
            "board_postings": source_counts["board"],
            "api_postings": source_counts["api"],
        }
        expected.append(
            {
                **search,
                **counts,
                "adverts": len(valid_keys),
                "new_adverts": len(valid_keys - seen_keys),
            }
        )
        seen_keys |= valid_keys
    assert_rows_match(collection.search_yield(spark, awkward_data), expected)


def test_page_batch_is_not_materialized_as_python_objects():
    # A synthetic page with one long snippet.
    page = f'<div data-testid="searchSerpJob"><p data-testid="searchSerpJobSnippet">{"word " * 2_000}</p></div>'
    pages = pa.array([page] * 2_000)
    tracemalloc.start()
    cards = _find_all_cards(pages)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < pages.nbytes / 10
    assert cards.flatten().field("summary").to_pylist() == [
        find_cards(page)[0]["summary"]
    ] * len(pages)
