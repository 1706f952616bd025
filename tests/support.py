"""Test helpers for comparing results and building small input DataFrames."""

import csv
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wagelens import schemas
from wagelens.models.trees import TreeSettings
from wagelens.sources.tables import column_names, create_local_dataframe

Rows = DataFrame | pa.Table | list[dict]

# For tests that don't depend on model accuracy; accuracy is tested with the default settings.
FEW_TREES = TreeSettings(trees=4, forest_depth=5)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table_name in schemas.INPUT_TABLES:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_csv_records(directory: str | Path) -> list[dict]:
    """Read a directory of CSV part files with headers, in filename order, without using Spark."""
    records = []
    for part_path in sorted(Path(directory).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def as_dicts(rows: Rows) -> list[dict]:
    """Convert a result to a list of dicts, with timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def as_tuples(rows: Rows) -> list[tuple]:
    """Convert a result to a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in as_dicts(rows)), key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = as_dicts(actual)
    expected = as_dicts(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])} != {list(expected[0])}"
    for actual_row, expected_row in zip(as_tuples(actual), as_tuples(expected)):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_rows_match(actual: DataFrame, expected: list[dict]) -> None:
    """Like ``assert_same_rows``, but ignore extra columns in the expected rows."""
    assert expected
    columns = actual.columns
    assert_same_rows(
        actual, [{name: row[name] for name in columns} for row in expected]
    )


def table(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling omitted columns with null."""
    columns = column_names(schema)
    return create_local_dataframe(
        spark, ([row.get(name) for name in columns] for row in rows), schema
    )


def raw_postings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create raw postings from valid, distinct defaults that each row can override."""
    defaults = {"source": "board", "title": "Developer", "company": "Acme"}
    postings = (
        {"posting_id": n, "summary": f"Advert {n}", **defaults, **row}
        for n, row in enumerate(rows, 1)
    )
    return table(spark, schemas.RAW_POSTINGS, postings)


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, value if value is not None else 0)
        for value in floats_last
    ]
