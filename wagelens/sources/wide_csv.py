"""Export the processed table as wide CSV, with a 0/1 column for every skill feature."""

import posixpath
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wagelens.functions.skills import SKILL_FEATURES, format_bracketed_skills
from wagelens.sources import storage
from wagelens.sources.tables import create_local_dataframe
from wagelens.sources.text_files import TIMESTAMP_FORMAT, csv_writer, write_csv

MAX_COLUMNS = 1_000_000
MAX_UNCOMPRESSED_BYTES = 256 << 20

_CHARS_REQUIRING_QUOTES = '",\r\n'
# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def write_wide_csv(
    cleaned_df: DataFrame,
    output_dir: str,
    max_columns: int = MAX_COLUMNS,
    plain_bytes: int = MAX_UNCOMPRESSED_BYTES,
) -> DataFrame:
    """Write materialized postings to ``postings``, and each skill flag's column number and count to ``index``.

    Returns the index. Every file has the same header listing all columns. The column names are collected
    to the driver, so more than ``max_columns`` flags raises ``ValueError`` before anything is written.
    The flags are sparse; if their size exceeds ``plain_bytes``, the files are compressed as '.csv.gz'.
    """
    counts_df = (
        cleaned_df.selectExpr(f"explode({SKILL_FEATURES}) AS feature")
        .groupBy("feature")
        .count()
    )
    feature_counts = dict(sorted(counts_df.take(max_columns + 1)))
    if len(feature_counts) > max_columns:
        raise ValueError(
            f"more than {max_columns} skills cannot be columns; export the skill flags as rows"
        )

    base_columns = [
        _format_cell(field).alias(field.name) for field in cleaned_df.schema
    ]
    path = posixpath.join(output_dir, "postings")
    if feature_counts:
        encoded_df = cleaned_df.select(
            F.array(*base_columns).alias("cells"),
            _zero_run_lengths(cleaned_df.sparkSession, [*feature_counts]).alias("gaps"),
        )
        _write_lines(
            encoded_df,
            [*cleaned_df.columns, *feature_counts],
            path,
            2 * len(feature_counts) * cleaned_df.count() > plain_bytes,
        )
    else:
        csv_writer(cleaned_df.select(*base_columns)).save(path)

    index_rows = (
        (feature, column_no, feature_counts[feature])
        for column_no, feature in enumerate(feature_counts, len(base_columns) + 1)
    )
    index_df = create_local_dataframe(
        cleaned_df.sparkSession,
        index_rows,
        "feature string, column_no int, postings bigint",
    )
    return write_csv(index_df, posixpath.join(output_dir, "index"))


def _write_lines(
    df: DataFrame, column_names: list[str], output_dir: str, compress: bool
) -> None:
    """Write ``cells`` and ``gaps`` as text lines, since Spark's CSV writer would process each zero separately."""
    spark = df.sparkSession
    header = ",".join(map(_quote_column_name, column_names))
    # Each task writes one file, so prepend the header to the first row of each partition.
    header_prefix = F.when(
        F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0, header + "\n"
    ).otherwise("")
    flags = F.expr("array_join(transform(gaps, zeros -> repeat(',0', zeros)), ',1')")
    lines_df = df.select(
        F.concat(
            header_prefix, F.array_join(F.transform("cells", _quote_cell), ","), flags
        )
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(
        output_dir, compression="gzip" if compress else "none"
    )
    for filename in storage.list_names(spark, output_dir):
        storage.rename(
            spark,
            posixpath.join(output_dir, filename),
            posixpath.join(output_dir, filename.replace(".txt", ".csv")),
        )


def _zero_run_lengths(spark: SparkSession, features: list[str]) -> Column:
    """Count the zeros before, between and after a posting's set flags. Cost scales with the set flags only."""
    broadcast_index = spark.sparkContext.broadcast(
        {name: index for index, name in enumerate(features)}
    )
    num_features = len(features)

    def count_zeros(feature_lists: pa.Array) -> pa.Array:
        active_indices = (
            sorted({broadcast_index.value[name] for name in names})
            for names in feature_lists.to_pylist()
        )
        return pa.array(
            [
                [b - a - 1 for a, b in pairwise([-1, *indices, num_features])]
                for indices in active_indices
            ],
            pa.list_(pa.int32()),
        )

    return F.arrow_udf(count_zeros, "array<int>")(
        F.transform(F.expr(SKILL_FEATURES), F.make_valid_utf8)
    )


def _quote_column_name(name: str) -> str:
    return (
        '"' + name.replace('"', '""') + '"'
        if set(name) & set(_CHARS_REQUIRING_QUOTES)
        else name
    )


def _quote_cell(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike(f"[{_CHARS_REQUIRING_QUOTES}]"), quoted).otherwise(cell)


def _format_cell(field: StructField) -> Column:
    """Format a column as CSV cell text, replacing null with an empty string."""
    if field.name == "skills":
        text = format_bracketed_skills(F.col("skills"))
    elif field.dataType.typeName() == "timestamp":
        text = F.date_format(field.name, TIMESTAMP_FORMAT)
    else:
        text = F.col(field.name).cast("string")
    return F.coalesce(text, F.lit(""))
