"""Read Parquet directories as streams and replay existing tables as streaming sources."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.distributed.lineage import new_scratch_dir

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default Spark ignores files over a week older than the newest one, which could drop late-arriving files.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def write_batches(df: DataFrame, batch_col: Column) -> str:
    """Write the rows unchanged to a staging directory partitioned by ``batch_col`` and return its path."""
    staging_dir = new_scratch_dir(df.sparkSession, "inbox")
    df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(staging_dir)
    return staging_dir


def replay_as_stream(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a table as a stream of unordered micro-batches to backfill a streaming job."""
    spark = df.sparkSession
    staging_dir = write_batches(
        df, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_batches))
    )
    num_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    return read_parquet_stream(
        spark, staging_dir, df.schema, math.ceil(num_files / num_batches)
    )
