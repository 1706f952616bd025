"""Tests for wide CSV export with many indicator columns, using synthetic postings."""

import csv
import gzip

from wagelens.sources.wide_csv import write_wide_csv


def test_large_wide_csv_is_compressed_and_preserves_all_values(spark, tmp_path):
    postings = spark.range(1_000, numPartitions=2).selectExpr(
        "id AS posting_id", """array('a,"' || id) AS skills"""
    )
    write_wide_csv(postings, str(tmp_path), plain_bytes=1 << 20)
    part_files = list(tmp_path.glob("postings/part-*.gz"))
    nonzero_flags = {}
    assert sum(part.stat().st_size for part in part_files) < 100_000
    for part in part_files:
        with gzip.open(part, "rt", newline="") as csv_file:
            for record in csv.DictReader(csv_file):
                posting_id, _ = int(record.pop("posting_id")), record.pop("skills")
                assert len(record) == 1_000
                nonzero_flags[posting_id] = {
                    name: value for name, value in record.items() if value != "0"
                }
    assert nonzero_flags == {
        posting_id: {f'skill_a,"{posting_id}': "1"} for posting_id in range(1_000)
    }
    assert all(part.name.endswith(".csv.gz") for part in part_files)
