"""Tests for versioned outputs, merged tables and the incremental jobs that update them."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import as_tuples, assert_same_rows, raw_postings, utc
from wagelens.distributed.bloom import (
    MAX_BLOCKS,
    BloomFilter,
    compute_num_blocks,
    bloom_filter_join,
)
from wagelens.operators.cleaning import clean
from wagelens.plans import incremental
from wagelens.plans.preprocess import read_processed
from wagelens.sources.merged_table import MergedTable, sum_by
from wagelens.sources.outputs import VersionedOutput, resolve_input_path
from wagelens.sources.tables import create_local_dataframe

COUNTS_SCHEMA = "key string, n bigint"


def test_failed_run_keeps_previous_version_current(spark, tmp_path):
    location = str(tmp_path)
    assert resolve_input_path(spark, location, "part") == location
    with VersionedOutput(spark, location).publish() as published_path:
        pass
    with pytest.raises(RuntimeError), VersionedOutput(
        spark, location
    ).publish() as failed_path:
        Path(failed_path).mkdir()
        raise RuntimeError
    assert resolve_input_path(spark, location, "part") == f"{published_path}/part"


def test_batches_merge_exactly_once_across_compactions_and_restarts(spark, tmp_path):
    def open_table() -> MergedTable:
        return MergedTable(
            spark, str(tmp_path), COUNTS_SCHEMA, sum_by("key"), fold_width=2
        )

    assert open_table().read().isEmpty()
    names = ["2024-01", "a/b [c]*", "x=1", "4", "5", "6", "last"]
    for num_batches, name in enumerate(names, 1):
        assert open_table().merge(
            name,
            create_local_dataframe(
                spark, [("all", 1), ("all", 1), (name, 1)], COUNTS_SCHEMA
            ),
        )
        assert dict(open_table().read().collect()) == {
            "all": 2 * num_batches,
            **dict.fromkeys(names[:num_batches], 1),
        }
    assert not open_table().merge(
        names[0], create_local_dataframe(spark, [("all", 100)], COUNTS_SCHEMA)
    )
    assert open_table().batches() == names
    assert dict(open_table().read().collect()) == {"all": 14, **dict.fromkeys(names, 1)}
    assert len(open_table().superseded_folders()) == 3


def test_small_batch_does_not_read_or_shuffle_history(spark, tmp_path):
    row_counts = []

    def combine(df):
        row_counts.append(df.count())
        return sum_by("key")(df)

    table = MergedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, combine, ["key"], fold_width=2
    )
    table.merge(
        "history", spark.range(1_000).selectExpr("string(id) AS key", "1L AS n")
    )
    table.compact()
    row_counts.clear()
    for name in "abcd":
        table.merge(name, create_local_dataframe(spark, [("7", 1)], COUNTS_SCHEMA))
    counts = dict(table.read().collect())
    assert (len(counts), counts["7"], max(row_counts)) == (1_000, 5, 3)


def test_merge_without_broadcast_keys_shuffles_only_changed_rows_and_false_positives(
    spark_at_scale, tmp_path
):
    row_counts = []

    def combine(df):
        row_counts.append(df.count())
        return sum_by("key")(df)

    def make_batch(*range_args):
        return spark_at_scale.range(*range_args).selectExpr(
            "string(id) AS key", "1L AS n"
        )

    table = MergedTable(spark_at_scale, str(tmp_path), COUNTS_SCHEMA, combine, ["key"])
    table.merge("history", make_batch(200_000))
    table.compact()
    table.merge("a", make_batch(0, 200_000, 100))
    table.merge("b", make_batch(199_001, 205_000))
    counts = table.read().groupBy("n").count()
    num_updated = 2_000 + 990
    num_incoming = 2_000 + 5_999
    assert (
        num_updated + num_incoming
        <= row_counts[-1]
        < num_updated + num_incoming + 1_000
    )
    assert as_tuples(counts) == [
        (1, 205_000 - num_updated),
        (2, num_updated - 9),
        (3, 9),
    ]
    assert len(list(tmp_path.glob("*/_keys"))) == 2


def test_merged_bloom_filters_match_filter_built_from_all_keys(spark):
    partial_filters = [
        BloomFilter.of(spark.range(start, 9_000, 2), ["id"], MAX_BLOCKS)
        for start in (0, 1)
    ]
    merged = BloomFilter.merged(partial_filters, compute_num_blocks(9_000))
    assert as_tuples(merged.bits) == as_tuples(
        BloomFilter.of(spark.range(9_000), ["id"]).bits
    )
    candidates, unmatched = merged.split(spark.range(109_000), ["id"])
    assert (
        unmatched.filter("id < 9000").isEmpty()
        and 109_000 - unmatched.count() == candidates.count() < 9_100
    )


def test_bloom_filter_join_matches_regular_join(spark):
    left_df = spark.range(500).selectExpr("nullif(id, 7) AS id")
    right_df = spark.range(0, 900, 9).selectExpr("id", "-id AS n")
    for how in ("left", "inner"):
        assert_same_rows(
            bloom_filter_join(left_df, right_df, "id", how),
            left_df.join(right_df, "id", how),
        )


def test_compaction_writes_plain_parquet_and_preserves_content(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    table_path = str(tmp_path / "table")

    def merge_batch(name, rows):
        raw_postings(spark, rows).write.parquet(str(inbox / name))
        incremental.merge_postings(spark, str(inbox), table_path)
        return as_tuples(incremental.read_merged_postings(spark, table_path))

    merge_batch(
        "a",
        [
            {"posting_id": 10 + n, "summary": str(n), "location": "Ely"}
            for n in range(5)
        ],
    )
    merged_rows = merge_batch(
        "b", [{"posting_id": 20, "summary": "0", "location": "Rye"}]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("wagelens.sources.storage.write_text", lambda *_: 1 / 0)
        incremental.compact_postings(spark, table_path)
    compacted = incremental.compact_postings(spark, table_path)
    assert as_tuples(
        pq.read_table(VersionedOutput(spark, table_path).current()).drop_columns(
            "collected_at"
        )
    ) == [row[:1] + row[2:] for row in merged_rows]
    sizes = spark.read.parquet(
        resolve_input_path(spark, f"{table_path}/_compactions", "reports/stored")
    )
    assert as_tuples(sizes.select("moment", "rows")) == [("after", 5), ("before", 6)]
    assert (
        incremental.compact_postings(spark, table_path).inputFiles()
        == compacted.inputFiles()
    )

    merge_batch("c", [{"posting_id": 1, "summary": "0", "location": "Rye"}])
    final = incremental.compact_postings(spark, table_path).select(
        "posting_id", "standardized_location", "sightings"
    )
    assert as_tuples(final) == [
        (1, "Other", 3),
        *((posting_id, "Other", 1) for posting_id in range(11, 15)),
    ]


def test_appending_to_already_merged_batch_fails_next_merge(spark, tmp_path):
    inbox = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    raw_postings(spark, [{"posting_id": 1}]).write.parquet(str(inbox / "a"))
    incremental.merge_postings(spark, str(inbox), table_path)
    raw_postings(spark, [{"posting_id": 2}]).write.parquet(str(inbox / "a"), "append")
    with pytest.raises(ValueError, match="when it was merged"):
        incremental.merge_postings(spark, str(inbox), table_path)


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_by("key"))
    table.merge("one", create_local_dataframe(spark, [("a", 1)], COUNTS_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.merge(
            "two",
            spark.range(4).selectExpr(
                "'a' AS key", "if(id = 3, raise_error('lost'), id) AS n"
            ),
        )
    assert as_tuples(table.read()) == [("a", 1)]
    assert table.merge("two", create_local_dataframe(spark, [("a", 2)], COUNTS_SCHEMA))
    assert as_tuples(table.read()) == [("a", 3)]


def test_incremental_merge_matches_full_recompute(spark, tmp_path):
    inbox = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    batches = [
        (
            [
                {"posting_id": 10 + n, "summary": str(n), "location": "Ely"}
                for n in range(4)
            ],
            {"Other"},
        ),
        ([{"posting_id": 20, "summary": "fifth", "location": "Ely"}], {"Ely"}),
        (
            [
                {"posting_id": 1, "summary": "0", "location": "Rye"},
                {"posting_id": 30, "summary": "1"},
            ],
            {"Other"},
        ),
    ]
    for batch_id, (rows, expected_locations) in enumerate(batches):
        raw_postings(spark, rows).write.parquet(str(inbox / str(batch_id)))
        incremental.merge_postings(spark, str(inbox), table_path)
        incremental.merge_postings(spark, str(inbox), table_path)
        merged = incremental.read_merged_postings(spark, table_path)
        assert_same_rows(
            merged,
            clean(spark.read.parquet(*map(str, inbox.iterdir())), merged.columns),
        )
        assert {
            row.standardized_location for row in merged.collect()
        } == expected_locations
    incremental.snapshot_postings(spark, table_path, str(tmp_path / "processed"))
    assert_same_rows(
        read_processed(spark, str(tmp_path / "processed")), merged.drop("sightings")
    )


def test_upsert_does_not_overwrite_newer_record_with_late_arrival(spark, tmp_path):
    inbox = tmp_path / "inbox"
    table_path = tmp_path / "table"
    january = utc("2024-01-01")
    march = utc("2024-03-01")
    raw_postings(
        spark, [{"job_id": "j", "collected_at": march}, {"job_id": "N/A"}]
    ).write.parquet(str(inbox / "a"))
    late_record = {
        "posting_id": 9,
        "job_id": "j",
        "collected_at": january,
        "salary": "$1",
    }
    raw_postings(spark, [late_record]).write.parquet(str(inbox / "b"))
    incremental.upsert_listings(spark, str(inbox), str(table_path))
    listings = incremental.upsert_listings(spark, str(inbox), str(table_path))
    assert as_tuples(listings) == [
        ("board", "j", january, march, 2, 1, "Developer", "Acme", None, None)
    ]
    quarantine = MergedTable(
        spark, str(table_path / "unlisted"), "posting_id bigint, reason string"
    )
    assert as_tuples(quarantine.read()) == [(2, "no_job_id")]
