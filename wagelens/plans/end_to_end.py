"""Resumable end-to-end pipeline: collection, cleaning, training and chart tables."""

import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.skills import format_bracketed_skills
from wagelens.models.trees import TreeSettings
from wagelens.operators.pay import pay_by_title
from wagelens.plans import charts, collect, modelling, preprocess
from wagelens.sources.outputs import VersionedOutput

log = logging.getLogger(__name__)


def run_all(
    spark: SparkSession,
    pages: str,
    responses: str,
    terms: str,
    workspace: str,
    training: bool = True,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Run all stages not yet completed in the workspace, and return salaries by job title.

    A stage is complete only once it has published its output, so repeating the call resumes
    from the interrupted stage. Use a new workspace for new input.
    """

    def run_stage(name: str, job: Callable[[str], object]) -> str:
        output = posixpath.join(workspace, name)
        if VersionedOutput(spark, output).current():
            log.info("skipping %s, which is finished", name)
        else:
            job(output)
        return output

    collected_path = run_stage(
        "collected", lambda out: collect.ingest(spark, pages, responses, terms, out)
    )
    processed_path = run_stage(
        "processed",
        lambda out: preprocess.preprocess_rows(
            _read_ingested_as_raw(spark, collected_path), out
        ),
    )
    if training:
        models_path = run_stage(
            "models",
            lambda out: modelling.train(spark, processed_path, out, settings=settings),
        )
        run_stage(
            "charts",
            lambda out: charts.chart_tables(spark, processed_path, out, models_path),
        )
    else:
        run_stage(
            "charts_without_models",
            lambda out: charts.chart_tables(spark, processed_path, out),
        )
    return pay_by_title(preprocess.read_processed(spark, processed_path))


def _read_ingested_as_raw(spark: SparkSession, collected_path: str) -> DataFrame:
    return collect.read_ingested(spark, collected_path).withColumn(
        "skills", format_bracketed_skills(F.col("skills"))
    )
