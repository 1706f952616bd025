"""Jobs that incrementally update tables from an inbox with one folder of raw postings per batch.

A batch folder must be complete when it appears, and batches are processed in name order. Each table
records the name and size of its merged batches, so the jobs are idempotent: a rerun skips merged
batches without reading them, and fails if a folder has changed since it was merged.
"""

import posixpath
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens import schemas
from wagelens.operators import cleaning, listings
from wagelens.plans.reports import report
from wagelens.sources import storage
from wagelens.sources.merged_table import MergedTable
from wagelens.sources.outputs import VersionedOutput
from wagelens.sources.tables import (
    column_names,
    read_table,
    create_local_dataframe,
    write_table,
)

_POSTINGS_SCHEMA = f"{schemas.PROCESSED_POSTINGS}, sightings bigint"
_LISTINGS_SCHEMA = """
    source string, job_id string, first_seen timestamp, last_seen timestamp, sightings bigint,
    posting_id bigint, job_title string, company string, location string, salary string
"""
_UNLISTED_SCHEMA = """
    posting_id bigint, collected_at timestamp, source string, job_id string, job_title string,
    company string, location string, salary string, reason string
"""


def merge_postings(spark: SparkSession, inbox: str, table: str) -> None:
    """Merge the inbox's new batches into a stored table of cleaned postings."""
    postings_table = _postings_table(spark, table)
    for batch_id, raw in _read_unmerged_batches(spark, inbox, postings_table):
        postings = cleaning.with_row_features(
            cleaning.deduplicate(cleaning.conform_schema(raw))
        )
        postings_table.merge(batch_id, postings, combined=True)


def read_merged_postings(
    spark: SparkSession, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the cleaned postings from all merged batches, with their observation counts (``sightings``).

    Any batch can change whether a town counts as frequent, so locations are standardized at read
    time to avoid rewriting existing rows.
    """
    return cleaning.select_with_locations(
        _postings_table(spark, table).read(), columns or column_names(_POSTINGS_SCHEMA)
    )


def compact_postings(spark: SparkSession, table: str) -> DataFrame:
    """Compact the merged postings into a single Parquet folder with one fully processed row per posting.

    Returns the result read as plain Parquet. Superseded folders are dropped from the table only once the
    new one is complete. They are reported along with the row and file counts before and after compaction.
    """
    postings_table = _postings_table(spark, table)
    uncompacted = postings_table.read_uncombined()
    compacted_path = postings_table.compact(
        lambda df: cleaning.select_with_locations(df, column_names(_POSTINGS_SCHEMA))
    )
    compacted = spark.read.parquet(compacted_path)
    stats = [
        (phase, df.count(), len(df.inputFiles()))
        for phase, df in (("before", uncompacted), ("after", compacted))
    ]
    with VersionedOutput(
        spark, posixpath.join(table, "_compactions")
    ).publish() as run_dir:
        report(
            spark,
            run_dir,
            stored=lambda: create_local_dataframe(
                spark, stats, "moment string, rows bigint, files bigint"
            ),
            retired=lambda: create_local_dataframe(
                spark, zip(postings_table.superseded_folders()), "folder string"
            ),
        )
    return compacted


def snapshot_postings(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Publish the merged postings as a processed table for the modelling and chart jobs."""
    with VersionedOutput(spark, output).publish() as run_dir:
        return write_table(
            read_merged_postings(spark, table), posixpath.join(run_dir, "postings")
        )


def upsert_listings(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Upsert the inbox's new batches into a table of each listing's latest state."""
    listings_table = _listings_table(spark, table)
    quarantine_table = MergedTable(
        spark, posixpath.join(table, "unlisted"), _UNLISTED_SCHEMA
    )
    for batch_id, raw in _read_unmerged_batches(spark, inbox, listings_table):
        quarantine_table.merge(batch_id, listings.unlisted(raw))
        listings_table.merge(batch_id, listings.extract_observations(raw))
    return listings_table.read()


def compact_listings(spark: SparkSession, table: str) -> DataFrame:
    """Compact the upserted listings into a single Parquet folder with one row per listing."""
    return spark.read.parquet(_listings_table(spark, table).compact())


def _listings_table(spark: SparkSession, table: str) -> MergedTable:
    path = posixpath.join(table, "listings")
    return MergedTable(
        spark, path, _LISTINGS_SCHEMA, listings.latest_states, listings.LISTING_KEY
    )


def _postings_table(spark: SparkSession, table: str) -> MergedTable:
    def merge_duplicates(df: DataFrame) -> DataFrame:
        return cleaning.first_copies(df, totals={"sightings": F.sum("sightings")})

    stored_fields = [
        field
        for field in StructType.fromDDL(_POSTINGS_SCHEMA)
        if field.name != "standardized_location"
    ]
    return MergedTable(
        spark, table, StructType(stored_fields), merge_duplicates, cleaning.ADVERT_KEY
    )


def _read_unmerged_batches(
    spark: SparkSession, inbox: str, table: MergedTable
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the ID ('<folder>@<bytes>') and raw postings of each unmerged batch in the inbox."""
    merged_sizes = dict(batch_id.rsplit("@", 1) for batch_id in table.batches())
    for name in storage.list_names(spark, inbox):
        batch_path = posixpath.join(inbox, name)
        size_bytes = storage.total_bytes(spark, batch_path)
        if name not in merged_sizes:
            yield f"{name}@{size_bytes}", read_table(
                spark, batch_path, schemas.RAW_POSTINGS
            )
        elif size_bytes != int(merged_sizes[name]):
            raise ValueError(
                f"{batch_path} had {merged_sizes[name]} bytes when it was merged and now has {size_bytes};"
                " move the files that came late to a new batch folder"
            )
