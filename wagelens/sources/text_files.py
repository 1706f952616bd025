"""CSV and JSON readers and writers that round-trip text without corrupting it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from wagelens.functions.skills import (
    format_bracketed_skills,
    decode_skills,
    format_delimited_skills,
)
from wagelens.sources import storage
from wagelens.sources.tables import create_local_dataframe

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Multiline CSV files are not splittable, so cap their size to bound the work of each read task.
MAX_RECORDS_PER_FILE = 50_000

# Standard CSV. Spark's defaults escape with backslashes and rewrite line breaks inside cells.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}

MetricsObserver = Callable[[DataFrame], DataFrame]


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a standard CSV writer that includes a header and preserves whitespace."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return rows.write.format("csv").options(
        **_CSV_OPTIONS,
        **whitespace_options,
        emptyValue="",
        timestampFormat=TIMESTAMP_FORMAT,
    )


def write_csv(
    rows: DataFrame, folder: str, watch: MetricsObserver = lambda rows: rows
) -> DataFrame:
    """Write CSV files with headers and read them back. Nothing is written for empty input.

    Empty strings are read back as null; all other values round-trip exactly. ``watch`` may attach an
    observation, which collects metrics for the write only, not for the ``isEmpty`` check.
    """
    if not rows.isEmpty():
        csv_writer(watch(rows)).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).save(
            folder
        )
    return read_csv(rows.sparkSession, folder, rows.schema)


def read_csv(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """Read CSV files matching the schema, or return an empty DataFrame if the directory does not exist."""
    if not storage.exists(spark, folder):
        return create_local_dataframe(spark, [], schema)
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        folder, schema
    )


def write_json(rows: DataFrame, folder: str) -> DataFrame:
    """Write JSON Lines files and read them back. Nothing is written for empty input."""
    if not rows.isEmpty():
        rows.write.json(
            folder, ignoreNullFields=False, timestampFormat=TIMESTAMP_FORMAT
        )
    return read_json(rows.sparkSession, folder, rows.schema)


def read_json(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """Read JSON Lines files, or return an empty DataFrame if the directory does not exist."""
    if not storage.exists(spark, folder):
        return create_local_dataframe(spark, [], schema)
    return spark.read.json(folder, schema, mode="FAILFAST")


def write_collected_csv(postings_df: DataFrame, folder: str) -> DataFrame:
    """Write postings with skills serialized as ``a, b`` and read them back with skills as a string."""
    return write_csv(
        postings_df.withColumn(
            "skills", format_delimited_skills(postings_df["skills"])
        ),
        folder,
    )


def write_processed_csv(
    postings_df: DataFrame, folder: str, watch: MetricsObserver = lambda rows: rows
) -> DataFrame:
    """Write postings with skills serialized as ``['a', 'b']`` and read them back with skills as an array."""
    return _decode_skills_column(
        write_csv(
            postings_df.withColumn(
                "skills", format_bracketed_skills(postings_df["skills"])
            ),
            folder,
            watch,
        )
    )


def read_processed_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the output of ``write_processed_csv``, given the schema of the original postings."""
    return _decode_skills_column(
        read_csv(spark, folder, schema.replace("skills array<string>", "skills string"))
    )


def _decode_skills_column(df: DataFrame) -> DataFrame:
    return df.withColumn("skills", decode_skills(df["skills"]))
