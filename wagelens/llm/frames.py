"""DataFrame helpers for cleaning, deduplicating and sharding operator inputs."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.arrays import release_memory

MAX_SHARD_TASKS = 50_000


def deduplicate_by_id(rows: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop rows with a null ``id_col`` and keep the row with the greatest ``content_col`` for each id.

    The duplicate check reads only the id column, so full rows are shuffled only if duplicates exist.
    """
    rows = rows.filter(F.col(id_col).isNotNull())
    if rows.groupBy(id_col).agg(F.count("*").alias("n")).filter("n > 1").isEmpty():
        return rows
    row_structs = rows.select(id_col, F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row")[content_col], F.to_json("row"))
    return (
        row_structs.groupBy(id_col)
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def get_document_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``doc_id`` (see ``deduplicate_by_id``) with ``text`` and ``extra_cols`` as strings.

    Null text becomes an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    text_expr = "make_valid_utf8(coalesce(text, '')) AS text"
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        text_expr,
        *(f"string({name}) AS {name}" for name in extra_cols),
    )
    return deduplicate_by_id(texts, "doc_id", "text")


def get_document_ids(documents: DataFrame) -> DataFrame:
    """Return the same ids as ``get_document_texts`` without reading the text column."""
    return documents.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return an unused temporary column name by appending underscores to ``name``, which must be lowercase."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def shard_count(spark: SparkSession, total_items: int, items_per_shard: int) -> int:
    """Return the number of shards needed to average ``items_per_shard`` items, with at least one shard per core."""
    return max(
        math.ceil(total_items / items_per_shard), spark.sparkContext.defaultParallelism
    )


def map_shards(
    rows: DataFrame, shards: int, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``map_groups`` per ``shard``, distributing shards evenly across tasks that process them sequentially."""
    return map_groups(
        rows.repartitionById(min(shards, MAX_SHARD_TASKS), "shard").groupBy("shard"),
        work,
        schema,
    )


def map_groups(
    groups: GroupedData, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a function to each group, which must be of bounded size."""

    def process_group(group: pa.Table) -> pa.Table:
        result = work(group)
        release_memory()
        return result

    return groups.applyInArrow(process_group, schema)
