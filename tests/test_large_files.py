"""Tests for parallel reads and writes of a single file. Small input splits simulate large files."""

import csv
import io
import json
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from wagelens.distributed.lineage import materialize_as_table
from wagelens.schemas import POSTING_TEXT_COLUMNS
from wagelens.sources import storage
from wagelens.sources.outputs import resolve_input_path

# Synthetic text fragments that resemble CSV or JSON syntax.
TEXT_FRAGMENTS = [
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "\n",
    "\r\n",
    "\n\n",
    "{",
    "}",
    "[",
    "]",
    "},\n    {",
    "é😀",
    "N/A",
    " ",
    "word",
]


@pytest.fixture(scope="module")
def split_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3001")
    return session


def make_edge_case_text(rng, max_fragments=8):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, max_fragments)))


def make_edge_case_postings(count):
    rng = random.Random(count)
    return [
        {name: make_edge_case_text(rng) for name in POSTING_TEXT_COLUMNS}
        | {"skills": ["a]", "b"][: index % 3]}
        for index in range(count)
    ]


def test_to_arrow_uri_converts_scheme_or_fails_fast(spark):
    assert storage.to_arrow_uri(spark, "s3a://bucket/a b") == "s3://bucket/a%20b"
    with pytest.raises(ValueError, match="tasks cannot open"):
        storage.to_arrow_uri(spark, "wasbs://container@account.example/folder")
