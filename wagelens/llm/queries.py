"""Predefined ``(spark, data_dir)`` queries that apply each operator to a full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.lineage import new_scratch_dir
from wagelens.llm import chunked_bpe, tokenizer, url_filter, warc
from wagelens.llm.byte_bpe import ByteBpe
from wagelens.llm.decontamination import flag_contaminated
from wagelens.llm.jaccard_join import jaccard_components
from wagelens.llm.license_templates import KEY_PHRASES
from wagelens.llm.licenses import scan_licenses
from wagelens.llm.piece_model import PieceModel
from wagelens.llm.quality import evaluate_quality
from wagelens.llm.secret_scan import CORE_DETECTORS, scan_secrets
from wagelens.llm.suffix_dedup import remove_duplicate_passages
from wagelens.sources.tables import (
    input_path,
    create_local_dataframe,
    repartition_small_scan,
)

# Crawl policy for ``url_verdicts``, as (host, path, verdict) tuples.
CRAWL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few files to use all cores."""
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_components(read_documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the similarity score of its best-matching notice.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover key phrase matches only.
    """
    phrase_matches = F.filter(
        "notices", lambda notice: notice["template"] < len(KEY_PHRASES)
    )

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("bigint").alias("n_base"),
        F.array_min(phrase_matches["first_word"]).alias("first_word"),
        F.array_max(phrase_matches["first_word"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    encoded = tokenizer.encode(
        read_documents(spark, data_dir), PieceModel.load(), verify=True
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids", "round_trip"
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's feature counts, quality filter result, and outlier metrics within its group."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as 'kind:start:end' spans, with counts and a digest of core detector findings."""

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    core_findings = F.filter(
        "findings", lambda finding: finding["detector"] < len(CORE_DETECTORS)
    )
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in CORE_DETECTORS),
        F.sha2(format_spans(core_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``CRAWL_RULES`` to each page's URL and return the allow/block verdict and matching rule."""
    rules = create_local_dataframe(spark, CRAWL_RULES, url_filter.RULES_SCHEMA)
    return url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents; return removal counts and a digest of the remainder."""
    return remove_duplicate_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of an item's words."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = new_scratch_dir(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and decoded text."""
    vocabulary = ByteBpe.load()
    return chunked_bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(chunked_bpe.decode("token_ids", vocabulary), 256).alias(
            "decoded_sha256"
        ),
        "n_chunks",
        "n_shared",
    )
