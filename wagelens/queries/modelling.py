"""Queries for feature engineering, model training and explainability. Each fits the models it needs."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wagelens.distributed.lineage import (
    materialize,
    materialize_as_table,
    new_scratch_dir,
)
from wagelens.models import clusters, evaluation, features, importance
from wagelens.models.lasso import fit_lasso
from wagelens.models.store import ModelStore
from wagelens.models.trees import BOOSTING, FOREST, MODEL_NAMES, fit_models
from wagelens.operators.cleaning import filter_salaried
from wagelens.plans import charts, modelling
from wagelens.plans.refresh import refresh
from wagelens.plans.reports import report
from wagelens.queries.inputs import (
    load_cleaned_postings,
    prepare_export_folder,
    write_processed_table,
)
from wagelens.sources import storage
from wagelens.sources.tables import create_local_dataframe, write_table


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, model inputs and train/test assignment of each salaried posting."""
    return features.select_model_inputs(
        load_cleaned_postings(spark, data_dir, *features.MODEL_COLUMNS)
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the salaried postings."""
    postings = filter_salaried(
        load_cleaned_postings(spark, data_dir, "posting_id", "salary_avg")
    )
    return features.with_train_test_split(postings).drop("salary_avg")


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise inputs for all postings, using statistics from salaried postings only."""
    columns = ("posting_id", "salary_avg", "location", "stated_years", "skills_count")
    return features.impute_and_scale(load_cleaned_postings(spark, data_dir, *columns))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse feature vector for each posting and save the feature names in index order."""
    postings = materialize(
        load_cleaned_postings(spark, data_dir, *features.MODEL_COLUMNS)
    )
    labelled = filter_salaried(postings)
    feature_index = write_table(
        features.slot_table(labelled, postings).orderBy("slot"),
        new_scratch_dir(spark, "slots"),
    )
    vectors = features.build_feature_vectors(
        postings, feature_index, features.learn_scales(labelled)
    )
    return vectors.limit(0) if labelled.isEmpty() else vectors


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name for each index of the feature vectors."""
    postings = load_cleaned_postings(
        spark, data_dir, "salary_avg", *features.CATEGORICAL_COLUMNS, "skills"
    )
    return features.slot_table(filter_salaried(postings), postings)


def baseline_salary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for three group-mean baselines that a trained model should outperform."""
    columns = ("standardized_title", "standardized_location", "salary_avg")
    return evaluation.baseline_metrics(load_cleaned_postings(spark, data_dir, *columns))


def train_salary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return both models' error metrics on the test set."""
    return modelling.train(
        spark, write_processed_table(spark, data_dir), new_scratch_dir(spark, "models")
    )


def random_forest_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest prediction for each salaried posting."""
    return _predicted_salaries(spark, data_dir, FOREST)


def gradient_boosting_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gradient boosting prediction for each salaried posting."""
    return _predicted_salaries(spark, data_dir, BOOSTING)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and rank both models' features using the saved importance tables."""
    _, models_dir = run_training_job(spark, data_dir)
    return importance.rank_features(ModelStore(spark, models_dir).importances())


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the reloaded models on all salaried postings, using the saved predicted/actual pairs."""
    processed_path, models_dir = run_training_job(spark, data_dir)
    return modelling.compare(
        spark, processed_path, models_dir, new_scratch_dir(spark, "predictions")
    )


def score_unsalaried_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the postings that have no salary with the saved gradient boosting model."""
    processed_path, models_dir = run_training_job(spark, data_dir, [BOOSTING])
    return modelling.score(
        spark, processed_path, models_dir, new_scratch_dir(spark, "estimates")
    )


def portable_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the postings in the CSV exports with the saved gradient boosting pipeline."""
    _, models_dir = run_training_job(spark, data_dir, [BOOSTING])
    pipeline_path = ModelStore(spark, models_dir).pipeline_path(BOOSTING)
    if not storage.exists(spark, pipeline_path):
        return create_local_dataframe(spark, [], modelling.SCORED_RECORDS_SCHEMA)
    export_dir = prepare_export_folder(spark, data_dir, "csv")
    return modelling.score_exports(
        spark, pipeline_path, export_dir, new_scratch_dir(spark, "estimates")
    )


def tune_forest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's error and size at four depths, with test metrics for the selected, saved model."""
    processed_path = write_processed_table(spark, data_dir)
    models_dir = new_scratch_dir(spark, "tuned-forest")
    return modelling.tune_forest(spark, processed_path, models_dir).drop("seconds")


def salary_prediction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80% salary prediction interval for each cleaned posting."""
    return modelling.estimate_ranges(
        spark, write_processed_table(spark, data_dir), new_scratch_dir(spark, "ranges")
    )


def explain_salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each cleaned posting's prediction, in dollars, to title, location, size, experience and skills."""
    processed_path, models_dir = run_training_job(spark, data_dir, [BOOSTING])
    return modelling.explain_estimates(
        spark, processed_path, models_dir, new_scratch_dir(spark, "explanations")
    )


def skill_importance_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the explanation job to rank each field's 20 most frequent skills by feature importance."""
    processed_path, models_dir = run_training_job(spark, data_dir, [FOREST])
    return modelling.explain(
        spark, processed_path, models_dir, new_scratch_dir(spark, "skill-report")
    )


def skill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the Markdown report written by the explanation job."""
    return importance.build_report_lines(skill_importance_by_field(spark, data_dir))


def market_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart job's headline metrics. Models saved in ``<data_dir>/models`` are also charted."""
    processed_path = write_processed_table(spark, data_dir)
    output_dir = new_scratch_dir(spark, "charts")
    tables = charts.chart_tables(
        spark, processed_path, output_dir, posixpath.join(data_dir, "models")
    )
    return charts.compute_headline_metrics(tables)


def cross_validate_salary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return both models' error metrics per fold."""
    return evaluation.cross_validate(
        load_cleaned_postings(spark, data_dir, *features.MODEL_COLUMNS)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the gradient boosting model's test error when each input is permuted."""
    inputs = materialize_as_table(model_inputs(spark, data_dir))
    models = fit_models(inputs.filter("subset = 'train'"), [BOOSTING])
    return evaluation.permutation_importance(
        models, inputs.filter("subset = 'test'")
    ).drop("model")


def field_salary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each field's most frequent skills using a random forest trained on that field only."""
    processed_path = write_processed_table(spark, data_dir)
    models_dir = new_scratch_dir(spark, "field-models")
    ranking = modelling.train_per_field(spark, processed_path, models_dir)
    return ranking.select(
        "field", "feature", "n_salaried", "importance", "importance_rank", "r2"
    )


def refresh_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the retrained and serving models' errors each month and report which is served next."""
    return refresh(
        spark,
        write_processed_table(spark, data_dir),
        new_scratch_dir(spark, "model-versions"),
    )


def lasso_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso coefficient, in dollars, of each title, location and skill."""
    return fit_lasso(load_cleaned_postings(spark, data_dir, *features.MODEL_COLUMNS))


def skill_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings by required skills and report each cluster's size and skills."""
    clustered = clusters.cluster_postings(
        load_cleaned_postings(
            spark, data_dir, "posting_id", "standardized_title", "skills"
        )
    )
    report(
        spark,
        new_scratch_dir(spark, "clusters"),
        clusters=lambda: clusters.describe_clusters(clustered),
    )
    return clustered.drop("skills")


def run_training_job(
    spark: SparkSession, data_dir: str, names: Sequence[str] = MODEL_NAMES
) -> tuple[str, str]:
    """Run the training job and return the processed table path and the models directory."""
    processed_path = write_processed_table(spark, data_dir)
    models_dir = new_scratch_dir(spark, "models")
    modelling.train(spark, processed_path, models_dir, names)
    return processed_path, models_dir


def _predicted_salaries(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    inputs = materialize_as_table(model_inputs(spark, data_dir))
    models = fit_models(inputs.filter("subset = 'train'"), [name])
    return evaluation.predict_per_model(models, inputs).select(
        "posting_id", "subset", "salary_avg", "prediction"
    )
