"""Tests for secret scanning and redaction. All credentials, accounts and hosts are dummy values."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_dirty_input,
)
from tests.support import as_tuples, read_input_rows
from wagelens.llm.queries import secret_spans
from wagelens.llm.secret_scan import (
    DETECTORS,
    MAX_LINK_DISTANCE,
    find_secrets,
    redact_secrets,
    scan_secrets,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "madeUp/Key" * 4
HEX = "0123456789abcdef" * 2
KEY_LINES = ["", "bWFkZSB1" * 8, "cCBrZXkg" * 8, "bWFkZSB1cA==", ""]
KEY_BODIES = {
    "indented": "\n    ".join(KEY_LINES),
    "in a JSON string": r"\n".join(KEY_LINES),
    "on one line": " ".join(KEY_LINES[:-1]),
    "encrypted": "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    + "\n".join(KEY_LINES),
}


def expected_core_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_query_reports_every_core_match(spark, medium_data, tmp_path):
    texts = [
        row["text"] for row in read_input_rows(medium_data, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        f"😀é API_KEY' = '{HEX}' {ACCESS_ID} {ACCESS_ID[:15]} {ACCESS_ID[:16]} {HEX[:31]}",
        "token=secret: abcdefghi, passwd:1234567, passwd:12345678, to\u212aen=abcdefghi",
        "AKIA" + "1" * 40,
        f"user=nobody {HEX} " * 3_000,
    ]
    make_dirty_input(make_documents(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_id = collect_by_id(secret_spans(spark, str(tmp_path)))
    assert len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        row, expected_spans = rows_by_id[doc_id], expected_core_spans(text or "")
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )


def test_linking_matches_all_pairs_comparison(spark):
    rng = random.Random(14)
    fragments = [
        ACCESS_ID,
        RANDOM_KEY,
        "user=nobody",
        "pwd=abcd",
        "host=db.example",
        "\n\n",
        *["." * 97] * 9,
    ]
    texts = [" ".join(rng.choices(fragments, k=30)) for _ in range(150)]
    expected = []
    for doc_id, text in enumerate(texts):
        matches = [
            (
                detector_id,
                start,
                end,
                len(re.findall(r"\n *\n", text[:start])),
                detector.role == "secret",
            )
            for detector_id, detector in enumerate(DETECTORS)
            for start, _, end in detector.spans(text)
        ]
        for detector_id, start, end, paragraph_index, is_secret in matches:
            gaps = (
                max(other_start - end, start - other_end)
                for _, other_start, other_end, *other_key in matches
                if other_key == [paragraph_index, not is_secret]
            )
            if (
                is_linked := any(0 <= gap <= MAX_LINK_DISTANCE for gap in gaps)
            ) or not DETECTORS[detector_id].weak:
                expected.append((doc_id, detector_id, start, is_linked))
    findings_df = find_secrets(make_documents(spark, texts)).select(
        "doc_id", "detector", "start", "linked"
    )
    assert as_tuples(findings_df) == sorted(expected)


def test_weak_matches_require_nearby_complementary_match(any_spark):
    cases = {
        RANDOM_KEY: [],
        f"{RANDOM_KEY} {RANDOM_KEY}": [],
        "user=nobody host=db.example": [],
        f"user={'a1' * 10}{'Z' * 30}": [],
        f"{ACCESS_ID}\n{RANDOM_KEY}": ["access", "random_key"],
        f"{ACCESS_ID}\n \n{RANDOM_KEY}": ["access"],
        f"{RANDOM_KEY}{' ' * MAX_LINK_DISTANCE}{ACCESS_ID}": ["random_key", "access"],
        f"{RANDOM_KEY}{' ' * (MAX_LINK_DISTANCE + 1)}{ACCESS_ID}": ["access"],
        "login: nobody\npwd: s3cr!t\nmysql://db.example/shop": [
            "account",
            "short_password",
            "endpoint",
        ],
        "see https://nobody:made-up@example.org/": ["url_password"],
    }
    rows_by_id = collect_by_id(scan_secrets(make_documents(any_spark, cases)))
    assert {
        text: [finding["kind"] for finding in rows_by_id[doc_id]["findings"]]
        for doc_id, text in enumerate(cases)
    } == cases
    assert [rows_by_id[doc_id]["findings"][0]["linked"] for doc_id in (4, 5)] == [
        True,
        False,
    ]


def test_redaction_replaces_only_findings(spark):
    pem_key = "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----"
    input_df = make_dirty_input(
        make_documents(
            spark,
            [f'😀 token = "{HEX}" and {ACCESS_ID}.', pem_key, RANDOM_KEY, "", None],
        )
    )
    redacted_df = redact_secrets(input_df)
    assert redacted_df.columns == input_df.columns
    rows_by_id = collect_by_id(redacted_df)
    redacted_key = "-----BEGIN PRIVATE KEY-----[REDACTED]-----END PRIVATE KEY-----"
    expected = [
        '😀 token = "[REDACTED]" and [REDACTED].',
        redacted_key,
        RANDOM_KEY,
        "",
        None,
    ]
    assert [rows_by_id[doc_id]["text"] for doc_id in range(len(rows_by_id))] == expected
    assert rows_by_id[0]["findings"] == "findings"


@pytest.mark.parametrize("layout", KEY_BODIES)
def test_private_key_span_excludes_trailing_text(layout):
    [detector] = (detector for detector in DETECTORS if detector.kind == "private_key")
    body = KEY_BODIES[layout].rstrip()
    text = f"-----BEGIN RSA PRIVATE KEY-----{body} and so on"
    assert [text[start:end] for _, start, end in detector.spans(text)] == [body]


def test_fully_redacts_tokens_and_keys_in_any_layout(spark):
    pem_template = "-----BEGIN RSA PRIVATE KEY-----{}-----END RSA PRIVATE KEY-----"
    cases = [(pem_template, body) for body in KEY_BODIES.values()] + [
        ("curl -H 'Authorization: Bearer {}' example.org", "made.up-" * 3),
        ("use {} to push", "ghp_" + "MadeUp" * 6),
        ("see https://nobody:{}@example.org/", "made-up"),
    ]
    clean_texts = [
        "Authorization: basic training is required",
        "the bearer of ghp_news",
    ]
    rows_by_id = collect_by_id(
        redact_secrets(
            make_documents(
                spark,
                [template.format(secret) for template, secret in cases] + clean_texts,
            )
        )
    )
    assert [rows_by_id[doc_id]["text"] for doc_id in range(len(rows_by_id))] == [
        template.format("[REDACTED]") for template, _ in cases
    ] + clean_texts


def test_redacts_secrets_in_text_with_invalid_utf8(spark):
    # The text is corrupted on purpose.
    corrupted_df = spark.range(1).selectExpr(
        "id AS doc_id", f"concat(string(X'C3'), ' {ACCESS_ID}') AS text"
    )
    assert redact_secrets(corrupted_df).collect() == [(0, "\ufffd [REDACTED]")]
