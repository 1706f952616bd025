"""Shared helpers for loading and preparing query inputs."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.distributed.lineage import new_scratch_dir
from wagelens.operators import cleaning
from wagelens.schemas import PROCESSED_POSTINGS
from wagelens.sources.exports import unpack_exports
from wagelens.sources.tables import (
    column_names,
    input_path,
    read_input,
    repartition_small_scan,
)


def load_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw postings table."""
    return read_input(spark, data_dir, "raw_postings")


def load_conformed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw postings with column names and nulls conformed to the cleaning schema."""
    return cleaning.conform_schema(load_raw_postings(spark, data_dir))


def load_postings_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all conformed postings, including duplicates, and add row-level features."""
    return cleaning.with_row_features(load_conformed_postings(spark, data_dir))


def load_cleaned_postings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the given columns of the cleaned postings, defaulting to the full processed schema."""
    return cleaning.clean(
        load_raw_postings(spark, data_dir), columns or column_names(PROCESSED_POSTINGS)
    )


def write_processed_table(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned postings to a scratch directory and return its path for use as a job input."""
    path = new_scratch_dir(spark, "processed")
    load_cleaned_postings(spark, data_dir).write.parquet(path)
    return path


def prepare_export_folder(spark: SparkSession, data_dir: str, extension: str) -> str:
    """Unpack the archived exports with the given extension into a scratch directory and return its path."""
    export_dir = new_scratch_dir(spark, f"{extension}-exports")
    unpack_exports(
        repartition_small_scan(read_input(spark, data_dir, "export_files")),
        extension,
        export_dir,
    )
    return export_dir


def payload_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the stored HTML pages and API responses."""
    return input_path(data_dir, "html_pages"), input_path(data_dir, "api_responses")
