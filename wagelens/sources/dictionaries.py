"""I/O for skill dictionaries stored as CSV files, plain-text lists or tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.schemas import SKILL_TERMS
from wagelens.sources.outputs import resolve_input_path
from wagelens.sources.tables import read_table
from wagelens.sources.text_files import csv_writer


def read_dictionary(spark: SparkSession, location: str) -> DataFrame:
    """Read skill terms from a '.csv' or '.txt' file, the import job's output, or a Parquet table."""
    if location.lower().endswith((".csv", ".txt")):
        return read_dictionary_file(spark, location)
    return read_table(spark, resolve_input_path(spark, location, "terms"), SKILL_TERMS)


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct ``term`` and ``term_group`` pairs from a '.csv' file with a header, or from a text file.

    Any non-CSV file is read as one term per line. Terms are lowercased but otherwise unchanged, and
    empty terms are dropped. The group is optional.
    Line endings may be LF or CRLF, and a byte-order mark and blank lines are skipped.
    """
    if path.lower().endswith(".csv"):
        raw_df = spark.read.csv(
            path, header=True, multiLine=True, escape='"', nullValue="\0\0"
        )
        raw_df = raw_df.toDF(
            *(name.removeprefix("\ufeff").strip('"') for name in raw_df.columns)
        )
        if "term" not in raw_df.columns:
            raise ValueError(
                f"{path} has no column 'term'; its header is {raw_df.columns}"
            )
    else:
        raw_df = spark.read.text(path).toDF("term")
    group = F.col("term_group") if "term_group" in raw_df.columns else F.lit(None)
    terms = raw_df.select(
        F.lower("term").alias("term"), F.coalesce(group, F.lit("")).alias("term_group")
    )
    return terms.filter("term != ''").distinct()


def write_dictionary_files(terms: DataFrame, output_dir: str) -> tuple[str, str]:
    """Export a dictionary for editing as CSV and plain text, skipping multiline terms; return both paths."""
    csv_path, text_path = (
        posixpath.join(output_dir, name) for name in ("terms.csv", "terms.txt")
    )
    single_line_terms = terms.filter(~F.col("term").rlike(r"[\r\n]"))
    csv_writer(single_line_terms).save(csv_path)
    single_line_terms.select("term").write.text(text_path)
    return csv_path, text_path
