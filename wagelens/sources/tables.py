"""Read and write Parquet tables with explicit schemas."""

import posixpath
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagelens.schemas import INPUT_TABLES


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).fieldNames()


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, failing on missing columns that Spark would fill with nulls."""
    actual_columns = spark.read.parquet(path).columns
    missing_columns = [
        name for name in column_names(schema) if name not in actual_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{path} lacks the needed columns: {', '.join(missing_columns)}"
        )
    return spark.read.schema(schema).parquet(path)


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in the data directory."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return read_table(spark, input_path(data_dir, table_name), INPUT_TABLES[table_name])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame from local rows. Reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few files to use every core, ahead of expensive per-row work.

    A scan with more partitions than cores is returned unchanged, so large inputs are never shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism)
    return df
