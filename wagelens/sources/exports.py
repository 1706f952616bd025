"""Unpack and read directories of posting files exported by earlier collection runs.

Each file has its own header, and record order matters. Files named ``export-<id>.<type>`` take their
``file_id`` from the name; if any name does not match, all files are numbered in path order instead.
"""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize
from wagelens.distributed.ordered import with_row_number
from wagelens.distributed.workers import register_pickle_by_value
from wagelens.functions.text import missing_to_null
from wagelens.schemas import CLEANING_COLUMN_RENAMES, POSTING_TEXT_COLUMNS
from wagelens.sources import storage
from wagelens.sources.list_files import ListScan, scan_csv, scan_json

register_pickle_by_value(__name__)

RECORD_ORDER = ("file_id", "record_no")

_FILE_ID_EXPR = r"try_cast(regexp_extract(path, r'/export-(-?\d+)\.\w+\z') AS bigint)"


class Scan(NamedTuple):
    """The parsed postings and the rejected records or files from a directory scan."""

    postings: DataFrame
    rejected: DataFrame


def unpack_exports(archive: DataFrame, extension: str, output_dir: str) -> None:
    """Write the archived files with ``extension`` to a new shared ``output_dir``, named by file ID."""
    spark = archive.sparkSession
    uri = storage.to_arrow_uri(spark, output_dir)
    storage.write_text(spark, posixpath.join(output_dir, "_UNPACKED"), "")
    files = archive.filter(F.col("file_name").endswith(f".{extension}"))
    named_files = files.select(
        F.format_string(f"export-%d.{extension}", "file_id").alias("name"), "content"
    )
    named_files.mapInArrow(partial(_write_files, uri), "name string").count()


def scan_csv_exports(spark: SparkSession, input_dir: str) -> Scan:
    """Read CSV files of any size using each file's own header, converting missing values to null.

    Records with more fields than the header are rejected; shorter records are padded with nulls.
    """
    postings, rejected = _with_file_ids(scan_csv(spark, input_dir))
    key_columns = "file_id", F.col("record_no").cast("int")
    fields = (
        missing_to_null(F.col(name)).alias(CLEANING_COLUMN_RENAMES.get(name, name))
        for name in POSTING_TEXT_COLUMNS
    )
    return Scan(
        postings.select(*key_columns, *fields),
        rejected.select(*key_columns, "header_cells", "cells"),
    )


def scan_json_exports(spark: SparkSession, input_dir: str) -> Scan:
    """Read files of any size that each contain one JSON array of postings; reject other files entirely."""
    postings, rejected = _with_file_ids(scan_json(spark, input_dir))
    records = postings.select(
        "file_id", F.col("record_no").cast("int"), *POSTING_TEXT_COLUMNS
    )
    return Scan(records, rejected.select("file_id", "path"))


def _with_file_ids(scan: ListScan) -> Scan:
    file_ids = scan.files.withColumn("file_id", F.expr(_FILE_ID_EXPR))
    if not file_ids.filter("file_id IS NULL").isEmpty():
        file_ids = with_row_number(scan.files, [], ["path"], "file_id")
    file_ids = materialize(file_ids)
    return Scan(
        *(
            lookup_join(df, file_ids, ["path"], "inner")
            for df in (scan.postings, scan.rejected)
        )
    )


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and rename it when complete, so task retries are safe."""
    file_system, output_dir = FileSystem.from_uri(uri)
    for batch in batches:
        for name, content in zip(batch["name"].to_pylist(), batch["content"]):
            temp_path = posixpath.join(output_dir, f".{uuid.uuid4().hex}")
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer() or b"")
            file_system.move(temp_path, posixpath.join(output_dir, name))
        yield batch.select(["name"])
