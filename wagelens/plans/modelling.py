"""Modelling jobs: train salary models, run batch scoring and explain predictions."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize
from wagelens.distributed.workers import map_concurrently, run_concurrently
from wagelens.functions.titles import FIELDS, field_slug, job_field
from wagelens.models import attribution, evaluation, importance, ranges, tuning
from wagelens.models.features import (
    LABEL,
    MODEL_COLUMNS,
    select_model_inputs,
    with_train_test_split,
)
from wagelens.models.store import ModelStore
from wagelens.models.trees import (
    BOOSTING,
    FOREST,
    MODEL_NAMES,
    TreeSettings,
    fit_models,
)
from wagelens.operators.cleaning import frequent_locations
from wagelens.operators.demand import SkillDemand
from wagelens.operators.summaries import MIN_SALARIED_POSTINGS
from wagelens.plans.preprocess import clean_records, read_processed
from wagelens.plans.reports import report
from wagelens.sources import storage
from wagelens.sources.exports import RECORD_ORDER, scan_csv_exports
from wagelens.sources.outputs import VersionedOutput
from wagelens.sources.tables import column_names, create_local_dataframe, write_table

log = logging.getLogger(__name__)

REPORTED_FEATURES = 10
REPORT_FILE = "skill_report.md"
SCORED_RECORDS_SCHEMA = """
    file_id bigint, record_no int, standardized_title string, standardized_location string, salary_avg double,
    unknown_skills int, prediction double
"""

_TUNING_TRIALS_SCHEMA = "max_depth int, trees int, nodes bigint, validation_rmse double, seconds double, chosen boolean"
_PREDICTION_INTERVALS_SCHEMA = "posting_id bigint, subset string, salary_avg double, range_low double, range_high double"


def train(
    spark: SparkSession,
    processed: str,
    models: str,
    names: Sequence[str] = MODEL_NAMES,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit the salary models, save them with their feature importances, and return holdout metrics."""
    cleaned_df = read_processed(spark, processed)
    inputs_df = select_model_inputs(cleaned_df)
    if (
        salaried_count := inputs_df.limit(MIN_SALARIED_POSTINGS).count()
    ) < MIN_SALARIED_POSTINGS:
        log.warning(
            "only %d postings have a salary; the models will be unreliable",
            salaried_count,
        )
    with VersionedOutput(spark, models).publish() as run_dir:
        store = ModelStore(spark, run_dir)
        metrics_df, _ = run_concurrently(
            spark,
            lambda: _fit_and_save(inputs_df, cleaned_df, store, names, settings),
            lambda: store.save_frequent_locations(frequent_locations(cleaned_df)),
        )
        reports = report(
            spark,
            run_dir,
            metrics=lambda: metrics_df,
            top_features=lambda: importance.top_features(
                store.importances(), REPORTED_FEATURES
            ),
        )
    return reports["metrics"]


def tune_forest(
    spark: SparkSession,
    processed: str,
    models: str,
    settings: TreeSettings = tuning.DEEP_FOREST,
) -> DataFrame:
    """Tune the random forest's max depth on the training set only, then fit, evaluate and save the model.

    Returns the validation error and cost of each depth, with test metrics on the ``chosen`` row. If the
    trial training, validation or test set is empty, returns no rows and publishes nothing.
    """
    cleaned_df = read_processed(spark, processed)
    inputs_df = select_model_inputs(cleaned_df)
    train_df, test_df = (
        inputs_df.filter(F.col("subset") == subset) for subset in ("train", "test")
    )
    trials = (
        [] if test_df.isEmpty() else tuning.tune_depth(train_df, cleaned_df, settings)
    )

    def build_tuning_report(metrics: dict) -> DataFrame:
        trials_df = create_local_dataframe(
            spark,
            [(*trial, trial is trials[0]) for trial in trials],
            _TUNING_TRIALS_SCHEMA,
        )
        test_metric_cols = {
            f"test_{name}": F.when(F.col("chosen"), metrics.get(name)).cast("double")
            for name in ("mae", "r2")
        }
        salaried_count_col = (
            F.lit(metrics.get("n_salaried")).cast("bigint").alias("n_salaried")
        )
        return trials_df.select(
            "max_depth", salaried_count_col, *trials_df.columns[1:]
        ).withColumns(test_metric_cols)

    if not trials:
        return build_tuning_report({})
    with VersionedOutput(spark, models).publish() as run_dir:
        store = ModelStore(spark, run_dir)
        best_settings = replace(settings, forest_depth=trials[0].max_depth)
        metrics_df = report(
            spark,
            run_dir,
            metrics=lambda: _fit_and_save(
                inputs_df, cleaned_df, store, [FOREST], best_settings
            ),
        )["metrics"]
        store.save_frequent_locations(frequent_locations(cleaned_df))
        return report(
            spark,
            run_dir,
            depths=lambda: build_tuning_report(metrics_df.first().asDict()),
        )["depths"]


def train_per_field(
    spark: SparkSession,
    processed: str,
    models: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit and save a random forest per job field, and rank the field's top skills by its feature importances."""
    cleaned_df = read_processed(spark, processed)
    inputs_df = select_model_inputs(cleaned_df).withColumn(
        "field", job_field(F.col("standardized_title"))
    )
    field_counts = dict.fromkeys(FIELDS, 0) | dict(
        inputs_df.filter("field IS NOT NULL").groupBy("field").count().collect()
    )
    skipped_fields = {
        field: count
        for field, count in field_counts.items()
        if count < MIN_SALARIED_POSTINGS
    }
    for field, count in skipped_fields.items():
        log.warning("no model for %s: only %d postings have a salary", field, count)

    with VersionedOutput(spark, models).publish() as run_dir:
        stores = {
            f: ModelStore(spark, posixpath.join(run_dir, field_slug(f))) for f in FIELDS
        }

        def fit_field_model(field: str) -> tuple[str, int, float | None]:
            field_df = inputs_df.filter(F.col("field") == field)
            metrics = _fit_and_save(
                field_df, cleaned_df, stores[field], [FOREST], settings
            ).first()
            return field, field_counts[field], metrics.r2 if metrics else None

        fit_results = map_concurrently(
            spark,
            fit_field_model,
            [field for field in FIELDS if field not in skipped_fields],
        )
        fitted_fields_df = report(
            spark,
            run_dir,
            fitted_fields=lambda: create_local_dataframe(
                spark, fit_results, "field string, n_salaried bigint, r2 double"
            ),
            skipped_fields=lambda: create_local_dataframe(
                spark, skipped_fields.items(), "field string, n_salaried bigint"
            ),
        )["fitted_fields"]
        importance_dfs = (
            store.importances().withColumn("field", F.lit(f))
            for f, store in stores.items()
        )
        top_skills_df = (
            SkillDemand(cleaned_df)
            .field_top_skills()
            .join(F.broadcast(fitted_fields_df), "field")
        )
        ranking_df = importance.rank_by_importance(
            top_skills_df, reduce(DataFrame.unionByName, importance_dfs)
        )
        return write_table(ranking_df, posixpath.join(run_dir, "skill_ranking"))


def explain(
    spark: SparkSession,
    processed: str,
    models: str,
    output: str,
    field: str | None = None,
) -> DataFrame:
    """Rank each job field's most frequent skills by feature importance and write the Markdown report."""
    top_skills_df, importances_df = run_concurrently(
        spark,
        lambda: SkillDemand(read_processed(spark, processed)).field_top_skills(
            field=field
        ),
        lambda: importance.skill_importances(ModelStore(spark, models).importances()),
    )
    with VersionedOutput(spark, output).publish() as run_dir:
        ranking_df = importance.rank_by_importance(top_skills_df, importances_df)
        saved_df = write_table(ranking_df, posixpath.join(run_dir, "skill_ranking"))
        markdown = importance.render_report_markdown(
            importance.build_report_lines(saved_df).collect()
        )
        storage.write_text(spark, posixpath.join(run_dir, REPORT_FILE), markdown)
    return saved_df


def score(
    spark: SparkSession, processed: str, models: str, output: str, name: str = BOOSTING
) -> DataFrame:
    """Predict salaries for postings without one, using only a saved model."""
    unlabeled_df = (
        read_processed(spark, processed)
        .filter("salary_avg IS NULL")
        .select(*MODEL_COLUMNS)
    )
    scored_df = evaluation.predict_per_model(
        ModelStore(spark, models).models([name]), unlabeled_df
    )
    predictions_df = scored_df.select(
        "posting_id", "standardized_title", "standardized_location", "prediction"
    )
    with VersionedOutput(spark, output).publish() as run_dir:
        return write_table(predictions_df, posixpath.join(run_dir, "estimates"))


def score_exports(
    spark: SparkSession, pipeline: str, folder: str, output: str
) -> DataFrame:
    """Clean the postings in a directory of CSV exports and predict their salaries with a saved pipeline.

    ``pipeline`` is the path to a model's ``pipeline`` directory saved during training, or a copy of it.
    ``unknown_skills`` counts a posting's out-of-vocabulary skills.
    """
    model = PipelineModel.read().session(spark).load(pipeline)
    postings_df, rejected_df = scan_csv_exports(spark, folder)
    scored_df = model.transform(
        clean_records(postings_df), {model.stages[0].keyCols: list(RECORD_ORDER)}
    )
    with VersionedOutput(spark, output).publish() as run_dir:
        rejected_df.write.parquet(posixpath.join(run_dir, "rejected_records"))
        return write_table(
            scored_df.select(*column_names(SCORED_RECORDS_SCHEMA)),
            posixpath.join(run_dir, "estimates"),
        )


def estimate_ranges(
    spark: SparkSession,
    processed: str,
    output: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Compute an 80% salary prediction interval for every posting and report coverage on the test set."""
    cleaned_df = read_processed(spark, processed)
    subset_col = F.when(F.isnull(LABEL), "unsalaried").otherwise(F.col("subset"))
    postings_df = with_train_test_split(cleaned_df.select(*MODEL_COLUMNS)).withColumn(
        "subset", subset_col
    )
    model = ranges.RangeModel.fit(
        postings_df.filter("subset = 'train'"), cleaned_df, settings=settings
    )
    intervals_df = (
        model.predict(postings_df).select(*column_names(_PREDICTION_INTERVALS_SCHEMA))
        if model
        else create_local_dataframe(spark, [], _PREDICTION_INTERVALS_SCHEMA)
    )
    with VersionedOutput(spark, output).publish() as run_dir:
        saved_df = write_table(intervals_df, posixpath.join(run_dir, "ranges"))
        report(
            spark,
            run_dir,
            test_coverage=lambda: ranges.evaluate_intervals(
                saved_df.filter("subset = 'test'")
            ),
        )
    return saved_df


def explain_estimates(
    spark: SparkSession, processed: str, models: str, output: str
) -> DataFrame:
    """Decompose the saved gradient-boosted model's predictions into per-feature contributions in dollars."""
    postings_df = read_processed(spark, processed).select(*MODEL_COLUMNS)
    if saved_models := ModelStore(spark, models).models([BOOSTING]):
        attributions_df = attribution.explain_predictions(saved_models[0], postings_df)
    else:
        attributions_df = postings_df.limit(0).withColumns(
            dict.fromkeys(attribution.EXPLANATION_COLUMNS, F.lit(0.0))
        )
    with VersionedOutput(spark, output).publish() as run_dir:
        return write_table(
            attributions_df.select("posting_id", *attribution.EXPLANATION_COLUMNS),
            posixpath.join(run_dir, "estimates"),
        )


def compare(spark: SparkSession, processed: str, models: str, output: str) -> DataFrame:
    """Write actual and predicted salaries for each available model and return the error metrics."""
    predictions_df = evaluation.actual_and_predicted(
        ModelStore(spark, models).models(), read_processed(spark, processed)
    )
    with VersionedOutput(spark, output).publish() as run_dir:
        saved_df = write_table(predictions_df, posixpath.join(run_dir, "predictions"))
        return report(
            spark, run_dir, metrics=lambda: evaluation.overall_metrics(saved_df)
        )["metrics"]


def _fit_and_save(
    inputs_df: DataFrame,
    cleaned_df: DataFrame,
    store: ModelStore,
    names: Sequence[str],
    settings: TreeSettings,
) -> DataFrame:
    models = fit_models(
        inputs_df.filter("subset = 'train'"), names, settings, cleaned_df
    )
    evaluate = partial(materialize, evaluation.holdout_metrics(models, inputs_df))
    metrics_df, *_ = run_concurrently(
        inputs_df.sparkSession,
        evaluate,
        *(partial(store.save, model) for model in models),
    )
    return metrics_df
