"""Edge-case rows to append to the input tables. All values are synthetic test data."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc
from wagelens.schemas import INPUT_TABLES

FIRST_EDGE_CASE_ID = 1 << 40
START = utc("2024-01-31T23:00")
FETCH_INTERVAL = timedelta(minutes=20)

POSTING_VALUES = {
    "source": ["board", "api", "N/A"],
    "collected_at": [
        None,
        *(START + timedelta(hours=h) for h in (0, 1, 336, 672, 1009, 6000)),
    ],
    "title": [
        None,
        "",
        "N/A",
        " ",
        "Sr\xa0ML Engineer",
        "SWE",
        "sweé",
        "Front-End Developer",
        "Nurse",
        "data\u2003scientist",
        "Developer",
        "Developer",
        "Staff\nAI Engineer",
        "Audit",
    ],
    "company": [
        None,
        "nan",
        " ",
        "Acme",
        "Acme",
        "Acme",
        "ACME\xa0",
        "Acme, Inc.",
        "Ünï",
        "\U0001f680",
        "\uff21",
    ],
    "location": [
        None,
        "NULL",
        " ",
        "Remote",
        "Ely (Remote)",
        "Ely",
        " Ely",
        "Unknown",
        "Other",
        "Olaé",
        "Tula, LA",
        "RemoteX",
        "*x",
    ],
    "skills": [
        None,
        "",
        "N/A",
        "[]",
        "[ ]",
        "[",
        "[1 + 1]",
        "a b, a_b, A B",
        "['a,b', \"it's\", 'A']",
        "x, , y,z",
        r"['q\'s', 'b\\']",
        "['a' 'b']",
        "\uff21, \U0001f680, zed4k, bd/rd",
        "skill_x, a, x",
        "a, x, y,z, tact",
    ],
    "salary": [
        None,
        "N/A",
        "NULL",
        "$5.",
        ".5/HR",
        "1.2.3",
        "Est. $90,000",
        "$100,000 plus 401k",
        "0",
        "9" * 400,
        "$70,000",
        "$70,000",
        "$80,000 - $60,000",
        "$33.65 an hour",
        "$1,000,000",
    ],
    "url": [None, "N/A", *(f"https://board.example/job/{n}" for n in range(150))],
    "posted_date": [
        None,
        "3d",
        "3d\n",
        "0h",
        "24h",
        "9999d",
        "12345d",
        "Just posted",
        "just posted",
        "2024-02-30",
        "2024-02-29T10:00",
        "30+ days ago",
    ],
    "job_id": [None, "", "hot", "hot", "hot", "a", "A", "b"],
    "summary": [
        None,
        "None",
        " ",
        "3-6\xa0years experience",
        "99999999999 years experience; experience: 4 years",
        "headé, \U0001d400senior, _vp, mid-level",
        "tools, Q++17 and q++ or qé",
        'code\n\n"x"\\, a\rb',
        "tech " + "a-" * 20_000 + "a",
        "low-code flow; tech.net x; programming language zed. System",
        "ELDHEV SERVER, eldhev  server, j#x, bd/rd",
        *(f"{n} years of experience" for n in range(8)),
    ],
}
REPORT_VALUES = {
    "company": [None, " ", "acme", " ACME", "ünï"],
    "reported_at": [START + timedelta(hours=h) for h in (-23, 1, 1, 337)],
    "headcount": [None, -1, 0, 1, 99, 100, 999, 1000],
    "industry": [None, "Retail"],
}
PAGES = [
    None,
    "",
    "<li class='css-0'><span data-testid=companyName>No job element</span>",
    "<DIV DATA-TESTID=searchSerpJob data-jobkey=own><h2 data-testid='searchSerpJobTitle'><a href=/x>Q &amp; tools",
    """<li class="css-0"><div data-testid="searchSerpJob" data-jobkey=""><li class="x css-0">
    <span data-testid="companyName">A<span>B</li>C</span></div></li><li class="css-0"></li>""",
]
RESPONSE_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    '{"SearchResult": {}} x',
    '{"SearchResult": {}}]',
    "{'SearchResult': {}}",
    '{"SearchResult": []}',
    '[{"SearchResult": {}}]',
    '{"SearchResult": {"SearchResultItems": null}}',
    json.dumps(
        {
            "SearchResult": {
                "SearchResultItems": [
                    None,
                    {},
                    {
                        "MatchedObjectDescriptor": {
                            "PositionTitle": "code",
                            "QualificationSummary": "\U0001f680" * 201 + " flow",
                            "UserArea": None,
                            "ApplyURI": [],
                            "PositionLocation": [None],
                            "PositionRemuneration": [
                                {"MinimumRange": "1", "MaximumRange": "2"}
                            ],
                        }
                    },
                ]
            }
        }
    ),
]
CSV_FILES = [
    ("a.csv", ""),
    ("a.csv", "title,company"),
    (
        "a.csv",
        '﻿\r\n"title",extra,company,summary\r\n\r\nA,x,"B ""b""","l1\r\nl2"\r\n'
        'A,,B,c,\r\n""\r\n N/A,,"NA"\r\nD,,\\,',
    ),
    ("a.json", ""),
    ("a.json", '{"title": "not an array"}'),
    ("a.json", '[{"title": "trailing text"}] x'),
    ("a.json", '[{"title": "cut off"}, {"ti'),
    (
        "a.json",
        '\n[{}, {"title": "", "skills": ["b", "a", "b"], "other": 1, "url": null}]',
    ),
    ("a.txt", "title,company\nnot,read"),
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables with the edge-case rows appended."""
    rng = random.Random(7)

    def make_random_rows(
        id_column: str, values: dict[str, list], count: int
    ) -> list[dict]:
        return [
            {
                id_column: FIRST_EDGE_CASE_ID - n,
                **{k: rng.choice(v) for k, v in values.items()},
            }
            for n in range(count)
        ]

    def make_payload_rows(
        id_column: str, payload_column: str, payloads: list
    ) -> list[dict]:
        common = {"search_id": FIRST_EDGE_CASE_ID, "url": "u", "status_code": 200}
        rows = [
            {
                id_column: FIRST_EDGE_CASE_ID + n,
                payload_column: text,
                "page_no": n % 4,
                "fetched_at": START + n * FETCH_INTERVAL,
                **common,
            }
            for n, text in enumerate(payloads)
        ]
        return [*rows, rows[-1], {**rows[-1], id_column: -1, "search_id": -1}]

    searches = [("C++ & é*~", "\xa0New York ", None), (None, "", 0), ("x", None, -2)]
    rows_by_table = {
        "raw_postings": make_random_rows("posting_id", POSTING_VALUES, 600),
        "company_profiles": make_random_rows("profile_id", REPORT_VALUES, 40),
        "html_pages": make_payload_rows("page_id", "html", PAGES),
        "api_responses": make_payload_rows("response_id", "body", RESPONSE_BODIES),
        "searches": [
            {
                "search_id": FIRST_EDGE_CASE_ID + n,
                "requested_at": START,
                "keyword": keyword,
                "location": location,
                "page_count": page_count,
            }
            for n, (keyword, location, page_count) in enumerate(searches)
        ],
        "export_files": [
            {"file_id": FIRST_EDGE_CASE_ID + n, "file_name": f, "content": c}
            for n, (f, c) in enumerate(CSV_FILES)
        ],
        "skill_terms": [
            {"term": term, "term_group": "odd"}
            for term in ("", "ZED", ".net", "++", "flow")
        ],
    }
    for name in INPUT_TABLES:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{name}.parquet",
        )
