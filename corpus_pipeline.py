"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns, regardless of their names, and all return an empty DataFrame for empty
input. Texts are never truncated. Every stage drops rows with a null ``doc_id`` and deduplicates on
``doc_id``, keeping the row whose text sorts last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.lineage import (
    get_application_dir,
    materialize_and_release_shuffles,
)
from wagelens.llm import tokenizer
from wagelens.llm.decontamination import drop_contaminated
from wagelens.llm.frames import unique_column_name
from wagelens.llm.jaccard_join import drop_near_duplicates
from wagelens.llm.piece_model import PieceModel
from wagelens.llm.quality import drop_low_quality
from wagelens.llm.queries import read_corpus_table, read_documents
from wagelens.llm.secret_scan import redact_secrets
from wagelens.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers in their language and source.

    Documents exactly at a threshold are kept.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    The similarity threshold of 0.75 is inclusive. Documents with null text or no words are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``; null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and adjust ``n_chars``, returning one row per document."""
    original_length_col = unique_column_name(docs, "length_before")
    redacted = redact_secrets(docs.withColumn(original_length_col, F.length("text")))
    length_delta = F.coalesce(F.length("text") - F.col(original_length_col), F.lit(0))
    return redacted.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``n_tokens`` and ``token_ids`` per ``doc_id``; null or empty text yields no tokens."""
    encoded = tokenizer.encode(docs, PieceModel.load())
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the tokens, as Parquet"
    )
    options = parser.parse_args()
    session = build_session()
    run(session, options.data).write.parquet(options.output)
    print(
        f"Intermediate tables, some with unredacted text, are left in {get_application_dir(session)}"
    )
