"""Cleaning jobs that turn a raw table or a directory of exports into processed postings."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens import schemas
from wagelens.distributed.lineage import materialize_as_table
from wagelens.operators import cleaning, summaries
from wagelens.plans.reports import report
from wagelens.sources import storage
from wagelens.sources.exports import RECORD_ORDER, scan_csv_exports
from wagelens.sources.outputs import VersionedOutput
from wagelens.sources.tables import column_names, read_table, write_table
from wagelens.sources.text_files import read_processed_csv, write_processed_csv
from wagelens.sources.wide_csv import write_wide_csv


def preprocess(spark: SparkSession, raw: str, output: str) -> DataFrame:
    """Deduplicate and standardize a table of raw postings. A rerun replaces the output."""
    return preprocess_rows(read_table(spark, raw, schemas.RAW_POSTINGS), output)


def preprocess_rows(raw_df: DataFrame, output: str) -> DataFrame:
    """Run ``preprocess`` on a DataFrame, which must have the raw postings columns."""
    observer = summaries.CleaningMetricsObserver(raw_df.sparkSession)
    deduped_df = materialize_as_table(
        observer.watch_first_copies(
            cleaning.first_copies(cleaning.conform_schema(raw_df))
        )
    )
    processed_df = _standardize(
        deduped_df, cleaning.LIST_ORDER, schemas.PROCESSED_POSTINGS
    )
    with VersionedOutput(raw_df.sparkSession, output).publish() as run_dir:
        saved_df = write_table(
            observer.watch_cleaned(processed_df), posixpath.join(run_dir, "postings")
        )
        _write_cleaning_reports(run_dir, observer, saved_df)
    return saved_df


def preprocess_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Clean a directory of CSV exports as a single dataset and write the result as CSV."""
    postings_df, rejected_df = scan_csv_exports(spark, folder)
    observer = summaries.CleaningMetricsObserver(spark)
    deduped_df = materialize_as_table(
        observer.watch_first_copies(cleaning.first_copies(postings_df, RECORD_ORDER))
    )
    processed_df = _standardize(deduped_df, RECORD_ORDER, schemas.PROCESSED_RECORDS)
    with VersionedOutput(spark, output).publish() as run_dir:
        rejected_df.write.parquet(posixpath.join(run_dir, "rejected_records"))
        saved_df = write_processed_csv(
            processed_df, posixpath.join(run_dir, "csv"), observer.watch_cleaned
        )
        _write_cleaning_reports(run_dir, observer, saved_df)
    return saved_df


def clean_records(records_df: DataFrame) -> DataFrame:
    """Clean scanned export records as ``preprocess_files`` does, without publishing the result."""
    deduped_df = materialize_as_table(cleaning.first_copies(records_df, RECORD_ORDER))
    return _standardize(deduped_df, RECORD_ORDER, schemas.PROCESSED_RECORDS)


def read_processed(spark: SparkSession, location: str) -> DataFrame:
    """Read processed postings from the current output of either cleaning job, or from a plain Parquet table."""
    run_dir = VersionedOutput(spark, location).current()
    table_path = posixpath.join(run_dir, "postings") if run_dir else location
    if run_dir is None or storage.exists(spark, table_path):
        return read_table(spark, table_path, schemas.PROCESSED_POSTINGS)
    records_df = materialize_as_table(
        read_processed_csv(
            spark, posixpath.join(run_dir, "csv"), schemas.PROCESSED_RECORDS
        )
    )
    with_ids_df = cleaning.with_posting_id(records_df, RECORD_ORDER)
    postings_df = with_ids_df.withColumn("collected_at", F.lit(None).cast("timestamp"))
    return postings_df.select(*column_names(schemas.PROCESSED_POSTINGS))


def export_wide(spark: SparkSession, processed: str, output: str) -> DataFrame:
    """Export the processed postings as CSV with a 0/1 indicator column per skill, for external tools."""
    with VersionedOutput(spark, output).publish() as run_dir:
        return write_wide_csv(read_processed(spark, processed), run_dir)


def _standardize(
    deduped_df: DataFrame, order_cols: Sequence[str], schema: str
) -> DataFrame:
    complete_df = deduped_df.filter(cleaning.IS_COMPLETE)
    with_location_df = cleaning.with_standard_location(
        complete_df, cleaning.frequent_locations(complete_df)
    )
    return cleaning.with_row_features(with_location_df, order_cols).select(
        *column_names(schema)
    )


def _write_cleaning_reports(
    run_dir: str, observer: summaries.CleaningMetricsObserver, saved_df: DataFrame
) -> None:
    report(
        saved_df.sparkSession,
        run_dir,
        cleaning_funnel=observer.funnel,
        dataset_profile=observer.profile,
        top_titles_and_locations=lambda: summaries.top_groups(saved_df),
    )
