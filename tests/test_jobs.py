"""End-to-end job tests: reruns, restarts, optional inputs and the CLI."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import FEW_TREES, as_tuples, assert_same_rows, raw_postings
from wagelens import cli, schemas
from wagelens.operators import cleaning, summaries
from wagelens.plans import charts, collect, end_to_end, preprocess
from wagelens.queries.inputs import load_conformed_postings, payload_paths
from wagelens.queries.rules_sql import build_cleaning_ctes
from wagelens.sources.outputs import VersionedOutput
from wagelens.sources.tables import column_names, input_path

MARKET_TABLES = {
    "salary_boxes",
    "salary_outliers",
    "trend_points",
    "trend_lines",
    "trend_bands",
    "top_skills",
    "skill_heatmap",
}
MODEL_TABLES = {"predictions", "prediction_metrics", "top_features"}


def test_cli_rerun_replaces_output(spark, tmp_path, monkeypatch, caplog):
    first_path, second_path, output_path = (
        str(tmp_path / name) for name in ("first", "second", "output")
    )
    raw_postings(spark, [{"posting_id": 99}]).write.parquet(first_path)
    rows = [
        {"summary": None},
        {"summary": "N/A", "salary": "$9"},
        {"company": "nan"},
        {"salary": "$5"},
    ]
    raw_postings(spark, rows).write.parquet(second_path)
    preprocess.preprocess(spark, first_path, output_path)

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with caplog.at_level("INFO", "wagelens"):
        cli.main(["preprocess", "--raw", second_path, "--output", output_path])

    saved_df = spark.read.parquet(
        f"{VersionedOutput(spark, output_path).current()}/postings"
    )
    assert as_tuples(saved_df.select("posting_id", "salary_avg")) == [
        (1, None),
        (4, 5.0),
    ]
    assert "synthetic" in saved_df.schema["company_size"].metadata["comment"]
    assert (
        "{'loaded': 4, 'deduplicated': 3, 'complete': 2, 'salaried': 1, 'too_few': True}"
        in caplog.text
    )


def test_funnel_and_profile_require_no_extra_scan(spark, small_data, tmp_path):
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_rows(sightings: pa.Array) -> pa.Array:
        scanned_rows.add(len(sightings))
        return sightings

    deduped_df = cleaning.first_copies(load_conformed_postings(spark, small_data))
    observer = summaries.CleaningMetricsObserver(spark)
    observed_df = observer.watch_first_copies(
        deduped_df.withColumn(
            "sightings", F.arrow_udf(count_rows, "bigint")("sightings")
        )
    )
    observer.watch_cleaned(
        cleaning.with_row_features(observed_df.filter(cleaning.IS_COMPLETE))
    ).write.parquet(f"{tmp_path}/t")
    assert_same_rows(observer.funnel(), summaries.cleaning_funnel(deduped_df))
    assert_same_rows(
        observer.profile(),
        summaries.dataset_profile(spark.read.parquet(f"{tmp_path}/t")),
    )
    assert (
        scanned_rows.value == deduped_df.count() and not observer.profile().inputFiles()
    )


def test_missing_column_is_named_in_error(spark, tmp_path):
    raw_postings(spark, [{}]).drop("company").write.parquet(str(tmp_path / "raw"))
    with pytest.raises(ValueError, match="lacks the needed columns: company"):
        preprocess.preprocess(spark, str(tmp_path / "raw"), str(tmp_path / "output"))


def test_cli_options_match_job_parameters():
    parser = cli.build_parser()
    options = parser.parse_args(
        "run-all --pages p --responses r --terms t --workspace w --no-training".split()
    )
    assert vars(options) == {
        "job": "run-all",
        "pages": "p",
        "responses": "r",
        "terms": "t",
        "workspace": "w",
        "training": False,
    }
    with pytest.raises(SystemExit):
        parser.parse_args(["train", "--processed", "p"])


def test_chart_tables_include_saved_models(spark, processed, saved_models, tmp_path):
    tables = charts.chart_tables(spark, processed, str(tmp_path), saved_models)
    assert set(tables) == MARKET_TABLES | MODEL_TABLES
    assert {row.dimension for row in tables["salary_boxes"].collect()} == set(
        charts.BOX_DIMENSIONS
    )
    assert tables["top_features"].count() == 30
    assert (
        sum(row.postings for row in tables["prediction_metrics"].collect())
        == tables["predictions"].count()
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, small_data, tmp_path, monkeypatch
):
    def run_pipeline(**options):
        terms_path = input_path(small_data, "skill_terms")
        return end_to_end.run_all(
            spark,
            *payload_paths(small_data),
            terms_path,
            str(tmp_path),
            settings=FEW_TREES,
            **options,
        )

    def interrupt(*_, **__):
        raise InterruptedError

    def list_outputs(stage: str) -> set[str]:
        return {
            path.name
            for path in Path(
                VersionedOutput(spark, str(tmp_path / stage)).current()
            ).iterdir()
        }

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(preprocess, "report", interrupt)
        run_pipeline()
    assert list(tmp_path.glob("processed/*/postings/*.parquet"))

    monkeypatch.setattr(collect, "ingest", interrupt)
    without_models_df = run_pipeline(training=False)
    assert list_outputs("charts_without_models") == MARKET_TABLES
    with_models_df = run_pipeline()
    assert list_outputs("charts") == MARKET_TABLES | MODEL_TABLES
    assert len(VersionedOutput(spark, str(tmp_path / "processed")).published()) == 1

    postings = [
        {**row, "skills": repr(row["skills"])}
        for row in brute_force.ingest_postings(small_data)
    ]
    connection = duckdb.connect()
    columns = {
        name: [row.get(name) for row in postings]
        for name in column_names(schemas.RAW_POSTINGS)
    }
    connection.register("raw_postings", pa.table(columns))
    expected = connection.sql(f"""WITH {build_cleaning_ctes()}
        SELECT standardized_title, count(*) AS postings, count(salary_avg) AS salaried,
            median(salary_avg) AS median_salary, avg(experience_years) AS mean_experience,
            avg(skills_count) AS mean_skills
        FROM cleaned GROUP BY 1""").to_arrow_table()
    assert_same_rows(without_models_df, expected)
    assert_same_rows(with_models_df, expected)
