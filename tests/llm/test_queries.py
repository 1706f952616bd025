"""SQL parity and empty-input tests for the built-in queries, and end-to-end pipeline tests."""

import inspect
import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
    make_dirty_input,
)
from tests.support import assert_same_rows
from wagelens.llm import queries, queries_sql, tokenizer
from wagelens.llm.piece_model import PieceModel
from wagelens.sources.tables import create_local_dataframe

TABLES = ("documents", "benchmark", "pages")
QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{Path(medium_data, name)}.parquet'"
        )
    assert_same_rows(query(spark, medium_data), connection.sql(sql).to_arrow_table())


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_input(spark, small_data, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(Path(small_data, f"{name}.parquet")).empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [generate_text(rng, 150) for _ in range(20)]
    benchmark_text = generate_text(rng, 25)
    # This is a dummy password for testing.
    secret_text = (
        f"{generate_text(rng, 80)} password=made-up-secret {generate_text(rng, 80)}"
    )
    contaminated_text, low_quality_text = (
        f"{generate_text(rng, 99)} {apply_random_edits(rng, benchmark_text, 3)}",
        clean_texts[2].replace(" ", "## "),
    )
    texts_to_drop = [
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        contaminated_text,
        low_quality_text,
    ]
    make_dirty_input(
        make_documents(
            spark, [*clean_texts, secret_text, *texts_to_drop, *EDGE_CASE_TEXTS]
        )
    ).write.parquet(str(tmp_path / "documents.parquet"))
    create_local_dataframe(
        spark, [(1, benchmark_text)], BENCHMARK_SCHEMA
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    rows_by_id = collect_by_id(
        tokens_df.select(
            "doc_id", tokenizer.decode("token_ids", PieceModel.load()).alias("text")
        )
    )
    expected = [*clean_texts, secret_text.replace("made-up-secret", "[REDACTED]")]
    assert {doc_id: row["text"] for doc_id, row in rows_by_id.items()} == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_for_empty_input(spark, small_data, name, stage):
    input_df = make_dirty_input(make_documents(spark, []))
    result_df = stage(spark, input_df, small_data)
    assert (result_df.dtypes, result_df.collect()) == (input_df.dtypes, [])


def test_pipeline_returns_no_rows_for_empty_input(spark, small_data, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(Path(small_data, f"{name}.parquet")).empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_texts_and_conflicting_duplicate_ids(
    spark, tmp_path, name, stage
):
    rng = random.Random(13)
    benchmark_text = f"a {generate_text(rng, 30)}"
    clean_text = f"z {generate_text(rng, 150)}"
    create_local_dataframe(
        spark, [(1, benchmark_text)], BENCHMARK_SCHEMA
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    texts_by_id = dict(enumerate([clean_text, *EDGE_CASE_TEXTS]))
    input_df = make_dirty_input(
        make_documents(spark, texts_by_id.values()).union(
            make_documents(spark, [benchmark_text])
        )
    )
    result_df = stage(spark, input_df, str(tmp_path))
    if name == "sentencepiece":
        result_df = result_df.withColumn(
            "text", tokenizer.decode("token_ids", PieceModel.load())
        )
    expected_by_stage = {
        "quality_rules": {0: clean_text},
        "near_duplicates": {
            doc_id: text for doc_id, text in texts_by_id.items() if text != "ONE"
        },
        "sentencepiece": {doc_id: text or "" for doc_id, text in texts_by_id.items()},
    }
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(result_df).items()
    } == expected_by_stage.get(name, texts_by_id)


def test_redaction_updates_n_chars_and_preserves_clashing_column(spark):
    # This is a dummy password for testing.
    input_df = make_documents(spark, ["password=made-up-secret-value"]).selectExpr(
        "*", "'mine' AS length_before"
    )
    [row] = corpus_pipeline.redact(spark, input_df, "").collect()
    assert (row.text, row.n_chars, row.length_before) == (
        "password=[REDACTED]",
        19,
        "mine",
    )
