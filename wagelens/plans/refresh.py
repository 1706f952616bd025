"""Retraining job that updates the serving salary model one calendar month at a time.

A model directory holds one candidate per month under ``versions`` and one row per month in ``decisions``.
A decision is recorded only after its candidate is published, and only a recorded decision promotes
a version, so an interruption at any point leaves the previous model serving.
"""

import logging
import posixpath
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize_as_table
from wagelens.distributed.workers import map_concurrently
from wagelens.functions.dates import utc_month
from wagelens.models.evaluation import holdout_metrics
from wagelens.models.features import MODEL_COLUMNS
from wagelens.models.store import ModelStore
from wagelens.models.trees import BOOSTING, SalaryModel, TreeSettings, fit_models
from wagelens.operators.cleaning import frequent_locations, filter_salaried
from wagelens.plans.preprocess import read_processed
from wagelens.sources.merged_table import MergedTable
from wagelens.sources.outputs import VersionedOutput, resolve_input_path
from wagelens.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

_DECISIONS_SCHEMA = """
    month_start date, n_train bigint, n_test bigint, baseline_mae double, candidate_mae double,
    serving_mae double, promoted boolean, serving_version date
"""


def refresh(
    spark: SparkSession,
    processed: str,
    models: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a candidate for each pending month and promote it if its MAE is lower than the serving model's.

    Each candidate is trained on all earlier months. Both models are evaluated on the candidate's
    month, which neither was trained on. Returns the full history of promotion decisions.
    """
    cleaned_df = read_processed(spark, processed)
    dated_df = filter_salaried(cleaned_df).filter("collected_at IS NOT NULL")
    postings_df = dated_df.select(
        *MODEL_COLUMNS, utc_month(F.col("collected_at")).alias("month")
    )
    decisions = _decisions_table(spark, models)
    last_decided_month, serving_version = (
        decisions.read().agg(F.max("month_start"), F.max("serving_version")).first()
    )
    months = sorted(
        row.month for row in postings_df.select("month").distinct().collect()
    )[1:]
    pending_months = [
        month
        for month in months
        if last_decided_month is None or month > last_decided_month
    ]
    if not pending_months:
        return decisions.read()
    frequent_locations_df = materialize_as_table(frequent_locations(cleaned_df))

    def split_at_month(month: date) -> DataFrame:
        subset_col = F.when(F.col("month") < month, "train").when(
            F.col("month") == month, "test"
        )
        return postings_df.withColumn("subset", subset_col)

    def train_and_save_candidate(month: date) -> None:
        output = VersionedOutput(spark, _model_version_path(models, month))
        inputs_df = split_at_month(month)
        if output.current() is None:
            [model] = fit_models(
                inputs_df.filter("subset = 'train'"), [BOOSTING], settings
            )
            with output.publish() as run_dir:
                store = ModelStore(spark, run_dir)
                store.save(model)
                store.save_frequent_locations(frequent_locations_df)
                holdout_metrics([model], inputs_df).write.parquet(
                    posixpath.join(run_dir, "errors")
                )

    @lru_cache(maxsize=1)
    def load_models(version: date) -> list[SalaryModel]:
        return ModelStore(spark, _model_version_path(models, version)).models()

    def evaluate_version(version: date, month: date) -> Row:
        return holdout_metrics(load_models(version), split_at_month(month)).first()

    # Candidates are independent of each other, so pending months are trained concurrently.
    map_concurrently(spark, train_and_save_candidate, pending_months)
    for month in pending_months:
        candidate_metrics = spark.read.parquet(
            resolve_input_path(spark, _model_version_path(models, month), "errors")
        ).first()
        serving_mae = (
            evaluate_version(serving_version, month).mae if serving_version else None
        )
        promoted = serving_mae is None or serving_mae > candidate_metrics.mae
        serving_version = month if promoted else serving_version
        metrics = (
            candidate_metrics.n_train,
            candidate_metrics.n_test,
            candidate_metrics.baseline_mae,
            candidate_metrics.mae,
            serving_mae,
        )
        decisions.merge(
            month.isoformat(),
            create_local_dataframe(
                spark, [(month, *metrics, promoted, serving_version)], _DECISIONS_SCHEMA
            ),
        )
        log.info("%s: serving the model of %s", month, serving_version)
    return decisions.read()


def get_serving_model_path(spark: SparkSession, models: str) -> str | None:
    """Return the serving version's path for the scoring jobs, or None if no version has been promoted."""
    [version] = (
        _decisions_table(spark, models).read().agg(F.max("serving_version")).first()
    )
    return version and _model_version_path(models, version)


def _decisions_table(spark: SparkSession, models: str) -> MergedTable:
    return MergedTable(spark, posixpath.join(models, "decisions"), _DECISIONS_SCHEMA)


def _model_version_path(models: str, month: date) -> str:
    return posixpath.join(models, "versions", month.isoformat())
