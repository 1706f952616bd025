"""Test reading export directories and writing CSV and JSON output."""

import csv
import random
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from tests.support import as_dicts, as_tuples, read_csv_records, utc
from wagelens.functions.text import MISSING_TOKENS
from wagelens.operators.demand import skill_flags
from wagelens.plans.preprocess import preprocess_files, read_processed
from wagelens.queries.inputs import load_cleaned_postings
from wagelens.sources import exports, text_files
from wagelens.sources.tables import create_local_dataframe
from wagelens.sources.wide_csv import write_wide_csv

# Synthetic strings covering CSV writer edge cases.
TEXTS = [
    "a\r\nb",
    "a\rb",
    "\n",
    " a ",
    '"',
    '""',
    '"a",b',
    "b\\",
    '\\"',
    "\ufeffx",
    "#c",
    "N/A",
    "日本\U0001f680",
    "",
    None,
]


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    df = create_local_dataframe(spark, enumerate(TEXTS), "id int, text string")
    assert as_tuples(text_files.write_csv(df, str(tmp_path / "out"))) == [
        (n, t or None) for n, t in enumerate(TEXTS)
    ]
    assert [record["text"] for record in read_csv_records(tmp_path / "out")] == [
        t or "" for t in TEXTS
    ]


def test_writers_preserve_timestamp_and_numeric_precision(spark, tmp_path):
    row = (utc("2024-03-01T23:59:59.123456"), 2**63 - 1, 0.1 + 0.2)
    df = create_local_dataframe(spark, [row], "at timestamp, id bigint, amount double")
    for write in (text_files.write_csv, text_files.write_json):
        assert as_tuples(write(df, str(tmp_path / write.__name__))) == [row]


def test_writers_skip_empty_dataframe(spark, tmp_path):
    for write in (text_files.write_csv, text_files.write_json):
        assert write(
            create_local_dataframe(spark, [], "id int"), str(tmp_path / "out")
        ).isEmpty()
    assert not (tmp_path / "out").exists()


def test_scan_assigns_file_ids_in_path_order_and_rejects_malformed_input(
    spark, tmp_path
):
    (tmp_path / "b.csv").write_text("company,job_title\nAcme,Second\n1,2,3\nOnly\n")
    (tmp_path / "a.csv").write_text("title\nFirst")
    (tmp_path / "c.json").write_text('[{"title": "Third"}]')
    (tmp_path / "d.json").write_text('[{"title": "Cut')

    postings_df, rejected_df = exports.scan_csv_exports(spark, str(tmp_path))
    assert as_tuples(postings_df.select("file_id", "record_no", "job_title")) == [
        (1, 1, "First"),
        (2, 1, "Second"),
        (2, 3, None),
    ]
    assert as_dicts(rejected_df) == [
        {"file_id": 2, "record_no": 2, "header_cells": 2, "cells": ["1", "2", "3"]}
    ]

    postings_df, rejected_df = exports.scan_json_exports(spark, str(tmp_path))
    assert as_tuples(postings_df.select("file_id", "title")) == [(1, "Third")]
    assert [Path(row.path).name for row in rejected_df.collect()] == ["d.json"]


def test_csv_scan_matches_stdlib_reader(spark, tmp_path):
    rng = random.Random(3)
    expected = []
    expected_rejected = []
    for file_id in range(16):
        header = [
            "title",
            *(f"unknown{n}" for n in range(rng.choice([0, 1, 40]))),
            "company",
        ]
        cell_counts = [
            rng.choice(
                [0, 1, len(header) - 1, len(header), len(header), len(header) + 2]
            )
            for _ in range(200)
        ]
        records = [
            rng.choices([*TEXTS, "", "", "x\r", "a,"], k=count) for count in cell_counts
        ]
        line_end = "\r\n" if file_id & 1 else "\n"
        quoting = csv.QUOTE_MINIMAL if file_id & 2 else csv.QUOTE_ALL
        encoding = "utf-8-sig" if file_id & 8 else "utf-8"
        with open(
            tmp_path / f"export-{file_id}.csv", "w", newline="", encoding=encoding
        ) as file:
            csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
                [header, *records]
            )
        for record_no, cells in enumerate(filter(None, records), 1):
            values = {
                name: None if cell in MISSING_TOKENS else cell
                for name, cell in zip(header, cells)
            }
            if len(cells) > len(header):
                expected_rejected.append((file_id, record_no))
            else:
                expected.append(
                    (file_id, record_no, values["title"], values.get("company"))
                )
    postings_df, rejected_df = exports.scan_csv_exports(spark, str(tmp_path))
    assert as_tuples(rejected_df.select(*exports.RECORD_ORDER)) == expected_rejected
    assert (
        as_tuples(postings_df.select(*exports.RECORD_ORDER, "job_title", "company"))
        == expected
    )


def test_downstream_jobs_can_read_processed_csv(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "output")
    exports_dir.mkdir()
    (exports_dir / "1.csv").write_text(
        'title,company,skills\nAnalyst,,x\nAnalyst,Acme,"b, a"\n'
    )
    (exports_dir / "2.csv").write_text("company,title\nAcme,Nurse\nAcme,Analyst\n")
    preprocess_files(spark, str(exports_dir), output_dir)
    processed_df = read_processed(spark, output_dir).select(
        "posting_id", "standardized_title", "skills"
    )
    assert as_tuples(processed_df) == [
        (2, "Data Analyst", ["a", "b"]),
        (3, "Other", []),
    ]


def test_wide_csv_contains_all_postings_and_skill_flags(spark, awkward_data, tmp_path):
    columns = ["posting_id", "collected_at", "description", "skills"]
    postings_df = load_cleaned_postings(spark, awkward_data, *columns).repartition(3)
    index_df = write_wide_csv(postings_df, str(tmp_path))
    records = read_csv_records(tmp_path / "postings")

    active_flags = []
    for feature, column_no, _ in as_tuples(index_df):
        assert list(records[0])[column_no - 1] == feature
        assert {record[feature] for record in records} == {"0", "1"}
        active_flags += [
            (int(record["posting_id"]), feature)
            for record in records
            if record[feature] == "1"
        ]
    assert sorted(active_flags) == as_tuples(skill_flags(postings_df))

    expected = {
        row["posting_id"]: (row["collected_at"] or "", row["description"] or "")
        for row in as_dicts(postings_df)
    }
    assert len(records) == len(expected)
    for record in records:
        collected_at = record["collected_at"] and datetime.fromisoformat(
            record["collected_at"]
        )
        assert (collected_at, record["description"]) == expected[
            int(record["posting_id"])
        ]


def test_wide_csv_writes_12000_flag_columns_to_one_file(spark, tmp_path):
    skills_expr = "transform(sequence(0, 3999), n -> format_string('s%05d', 3 * n + id)) AS skills"
    postings_df = spark.range(3, numPartitions=1).selectExpr(
        "id AS posting_id", skills_expr
    )
    write_wide_csv(postings_df, str(tmp_path))
    assert len(list(tmp_path.glob("postings/part-*"))) == 1
    assert read_csv_records(tmp_path / "postings") == [
        {
            "posting_id": str(posting_id),
            "skills": str([f"s{n:05d}" for n in range(posting_id, 12_000, 3)]),
        }
        | {f"skill_s{n:05d}": str(int(n % 3 == posting_id)) for n in range(12_000)}
        for posting_id in range(3)
    ]
    with pytest.raises(ValueError, match="cannot be columns"):
        write_wide_csv(postings_df, str(tmp_path / "refused"), max_columns=11_999)


def test_large_partition_is_split_into_ordered_csv_files(spark, tmp_path):
    saved_df = text_files.write_csv(
        spark.range(120_000, numPartitions=1), str(tmp_path / "out")
    )
    assert len(saved_df.inputFiles()) == 3
    assert [int(record["id"]) for record in read_csv_records(tmp_path / "out")] == list(
        range(120_000)
    )
