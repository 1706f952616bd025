"""Tests for feature preparation, the salary models and their downstream outputs."""

import logging
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    FEW_TREES,
    as_dicts,
    as_tuples,
    assert_same_rows,
    read_csv_records,
)
from wagelens.models import clusters, evaluation, features, importance
from wagelens.models.lasso import INTERCEPT, PENALTY, fit_lasso
from wagelens.models.store import ModelStore
from wagelens.models.trees import (
    BOOSTING,
    FOREST,
    MODEL_NAMES,
    TreeSettings,
    fit_models,
)
from wagelens.plans import modelling
from wagelens.plans.preprocess import read_processed
from wagelens.queries import modelling as queries
from wagelens.queries.inputs import write_processed_table
from wagelens.sources.outputs import VersionedOutput
from wagelens.sources.tables import create_local_dataframe


@pytest.fixture(scope="module")
def cleaned(spark, processed):
    return read_processed(spark, processed)


@pytest.fixture(scope="module")
def medium_locations(spark, medium_data, tmp_path_factory):
    """Return the path of the medium dataset's cleaned postings and the model directory for ``fully_trained``."""
    return write_processed_table(spark, medium_data), str(
        tmp_path_factory.mktemp("full")
    )


@pytest.fixture(scope="module")
def fully_trained(spark, medium_locations):
    """Run the training job with default settings and return its inputs, model store and metrics."""
    table_path, models_path = medium_locations
    metrics = as_dicts(modelling.train(spark, table_path, models_path))
    return (
        features.select_model_inputs(read_processed(spark, table_path)),
        ModelStore(spark, models_path),
        metrics,
    )


def flag_matrix(postings: pd.DataFrame) -> pd.DataFrame:
    flags = [
        {"skill_" + skill.replace(" ", "_"): 1.0 for skill in skills}
        for skills in postings["skills"]
    ]
    return pd.DataFrame(flags, index=postings.index).fillna(0.0)


def test_both_models_outperform_mean_baseline_on_test_set(fully_trained):
    inputs_df, _, metrics = fully_trained
    assert {row["model"] for row in metrics} == set(MODEL_NAMES)
    for row in metrics:
        assert row["n_salaried"] == row["n_train"] + row["n_test"] == inputs_df.count()
        assert row["n_test"] / row["n_salaried"] == pytest.approx(0.2, abs=0.02)
        assert row["r2"] > 0.35
        assert row["mae"] < 0.75 * row["baseline_mae"]


def test_importances_sum_to_one_and_favour_titles_over_noise(fully_trained):
    for _, rows in fully_trained[1].importances().toPandas().groupby("model"):
        importances = rows.set_index("feature")["importance"]
        assert (
            importances.index.is_unique
            and importances.min() == 0
            and importances.sum() == pytest.approx(1)
        )
        assert (
            importances.filter(like="standardized_title_").sum()
            > 10 * importances.filter(like="company_size_").sum()
        )


def test_both_models_are_fitted_on_all_features(spark, medium_locations, fully_trained):
    inputs_df, store, _ = fully_trained
    feature_index_df = features.slot_table(
        inputs_df.where("subset = 'train'"), read_processed(spark, medium_locations[0])
    )
    for model in store.models():
        assert_same_rows(model.encoder.slots, feature_index_df)
        assert (
            model.regressor.numFeatures
            == feature_index_df.count()
            == model.importances().count()
        )


def test_rare_high_salary_skill_has_high_importance(spark):
    postings_df = spark.range(5_000).selectExpr(
        "id AS posting_id",
        "if(id < 3, 400000D, 90000 + id % 7 * 1000) AS salary_avg",
        *(f"'any' AS {name}" for name in features.CATEGORICAL_COLUMNS),
        "int(id % 7) AS experience_years",
        "1 AS skills_count",
        "array(if(id < 3, 'rare', concat('usual', id % 11))) AS skills",
    )
    for model in fit_models(
        postings_df, settings=TreeSettings(trees=3, forest_depth=3)
    ):
        assert dict(model.importances().collect())["skill_rare"] > 0.1


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_model_fitted_on_training_set_scores_every_salaried_posting(
    spark, medium_data, fully_trained, name
):
    predictions = getattr(queries, f"{name}_salaries")(spark, medium_data).toPandas()
    merged = (
        fully_trained[0]
        .toPandas()
        .merge(predictions, "outer", ["posting_id", "subset", "salary_avg"])
    )
    train, test = (merged[merged["subset"] == subset] for subset in ("train", "test"))
    assert len(merged) == len(predictions) and np.isfinite(merged["prediction"]).all()
    assert (
        name == BOOSTING
        or merged["prediction"]
        .between(train["salary_avg"].min(), train["salary_avg"].max())
        .all()
    )
    grouped_by_inputs = merged.assign(skills=merged["skills"].map(tuple)).groupby(
        list(features.INPUT_COLUMNS)
    )
    assert grouped_by_inputs["prediction"].nunique().max() == 1
    assert (
        1
        - ((test["prediction"] - test["salary_avg"]) ** 2).mean()
        / test["salary_avg"].var(ddof=0)
        >= 0.25
    )


def test_comparison_metrics_match_written_predictions(
    spark, medium_locations, fully_trained, tmp_path
):
    metrics = as_dicts(modelling.compare(spark, *medium_locations, str(tmp_path)))
    predictions_by_model = pd.read_parquet(
        Path(VersionedOutput(spark, str(tmp_path)).current(), "predictions")
    ).groupby("model")
    assert len(metrics) == len(MODEL_NAMES)
    for row in metrics:
        actual, predicted = (
            predictions_by_model.get_group(row["model"])[name]
            for name in ("salary_avg", "prediction")
        )
        mse = ((predicted - actual) ** 2).mean()
        error_metrics = (
            (predicted - actual).abs().mean(),
            mse**0.5,
            1 - mse / actual.var(ddof=0),
        )
        expected = (
            "all",
            fully_trained[0].count(),
            actual.min(),
            actual.max(),
            *error_metrics,
        )
        assert tuple(row.values())[1:] == pytest.approx(expected)
        assert row["r2"] >= 0.25


def test_five_fold_cross_validation_meets_r2_threshold(spark, medium_data):
    folds = queries.cross_validate_salary_models(spark, medium_data).toPandas()
    assert len(folds) == 10 and (folds.groupby("model")["r2"].mean() >= 0.25).all()
    assert (
        (folds["n_test"] - folds["n_salaried"] / 5).abs()
        <= 2 * folds["n_salaried"] ** 0.5
    ).all()


def test_large_field_models_meet_r2_threshold(spark, medium_data):
    large_fields = (
        queries.field_salary_models(spark, medium_data)
        .where("n_salaried >= 1500")
        .toPandas()
    )
    assert len(large_fields) and (large_fields["r2"] >= 0.15).all()


def test_permutation_importance_is_high_for_titles_and_negligible_for_noise(
    fully_trained,
):
    inputs_df, store, metrics = fully_trained
    rows = as_dicts(
        evaluation.permutation_importance(
            store.models([BOOSTING]), inputs_df.where("subset = 'test'")
        )
    )
    [mae] = (row["mae"] for row in metrics if row["model"] == BOOSTING)
    relative_increase = {row["input_name"]: row["mae_increase"] / mae for row in rows}
    assert [row["base_mae"] for row in rows] == pytest.approx(
        [mae] * len(features.INPUT_COLUMNS)
    )
    assert relative_increase["standardized_title"] > 0.05
    assert abs(relative_increase["company_size"]) < 0.02


def test_scalers_use_exact_median_and_population_stddev(spark):
    df = create_local_dataframe(
        spark,
        [(v, 7, None) for v in (1, 2, 3, 10, None)],
        "a int, constant int, empty int",
    )
    scalers = features.learn_scales(df, df.columns)
    imputed = np.array([1, 2, 3, 10, 2.5])
    z_scores = df.selectExpr(
        *(scaler.standardized(name) for name, scaler in scalers.items())
    ).collect()
    expected = (imputed - imputed.mean()) / imputed.std()
    assert [tuple(row) for row in z_scores] == [
        (pytest.approx(z), 0, None) for z in expected
    ]


def test_encoding_fills_nulls_and_ignores_unknown_values(spark):
    scalers = dict.fromkeys(
        features.NUMERIC_COLUMNS,
        features.ScalerStats(median=5.0, mean=3.0, deviation=2.0),
    )
    feature_names = [
        *features.NUMERIC_COLUMNS,
        "company_size_missing",
        "skill_a_b",
        "standardized_title_T",
    ]
    encoder = features.Encoder.of(
        scalers,
        create_local_dataframe(
            spark, enumerate(feature_names), "slot int, feature string"
        ),
    )
    postings_df = create_local_dataframe(
        spark,
        [
            (1, "T", "L", "Small", 1, 3, ["a b", "a_b", "new"]),
            (2, "New", None, None, None, None, None),
        ],
        "posting_id bigint, standardized_title string, standardized_location string, company_size string,"
        " experience_years int, skills_count int, skills array<string>",
    )
    vectors = [
        row.features.toArray().tolist()
        for row in encoder.encode(postings_df).orderBy("posting_id").collect()
    ]
    assert vectors == [[-1, 0, 0, 1, 1], [1, 1, 1, 0, 0]]


def test_error_metrics(spark):
    rows = [("a", 100, 110), ("a", 200, 190), ("a", 300, 330), ("b", 5, 7)]
    predictions_df = create_local_dataframe(
        spark, rows, "model string, salary_avg double, prediction double"
    )
    varied_metrics, constant_metrics = as_tuples(
        evaluation.overall_metrics(predictions_df)
    )
    assert varied_metrics == pytest.approx(
        ("a", "all", 3, 100, 300, 50 / 3, (1100 / 3) ** 0.5, 0.945)
    )
    assert constant_metrics == ("b", "all", 1, 5, 5, 2, 2, None)


def test_saved_models_match_refit_on_training_set_only(spark, cleaned, saved_models):
    train_df = (
        features.select_model_inputs(cleaned).where("subset = 'train'").repartition(3)
    )
    refitted = fit_models(train_df, settings=FEW_TREES)
    loaded = ModelStore(spark, saved_models).models()
    assert_same_rows(
        evaluation.actual_and_predicted(loaded, cleaned),
        evaluation.actual_and_predicted(refitted, cleaned),
    )


def test_importance_files_are_sorted_by_rank(spark, saved_models):
    ranking_df = importance.rank_features(ModelStore(spark, saved_models).importances())
    ranked_rows = as_dicts(ranking_df.orderBy("importance_rank"))
    for name in MODEL_NAMES:
        importances_path = Path(
            VersionedOutput(spark, saved_models).current(), name, "importances"
        )
        written_features = [
            record["feature"] for record in read_csv_records(importances_path)
        ]
        assert written_features == [
            row["feature"] for row in ranked_rows if row["model"] == name
        ]


def test_every_posting_without_salary_is_scored(
    spark, cleaned, processed, saved_models, tmp_path
):
    predictions_df = modelling.score(
        spark, processed, saved_models, str(tmp_path / "out")
    )
    unsalaried_df = cleaned.where("salary_avg IS NULL").select("posting_id")
    assert_same_rows(
        predictions_df.where("prediction > 0").select("posting_id"), unsalaried_df
    )
    assert modelling.score(
        spark, processed, str(tmp_path / "no-models"), str(tmp_path / "out")
    ).isEmpty()


def test_training_without_salaries_warns_and_saves_no_model(
    spark, cleaned, tmp_path, caplog
):
    table_path = str(tmp_path / "table")
    models_path = str(tmp_path / "models")
    cleaned.where("salary_avg IS NULL").write.parquet(table_path)
    with caplog.at_level(logging.WARNING):
        assert modelling.train(spark, table_path, models_path).isEmpty()
    assert "only 0 postings" in caplog.text
    assert ModelStore(spark, models_path).models() == []
    ranking = as_dicts(
        modelling.explain(spark, table_path, models_path, str(tmp_path / "report"))
    )
    assert ranking and all(
        (row["importance"], row["importance_rank"]) == (0, row["freq_rank"])
        for row in ranking
    )


def test_report_falls_back_to_boosting_when_forest_is_missing(spark):
    frequencies = {"a": 0.5, "b": 0.0625, "c": 0.0}
    top_skills = [
        ("Data Science", f"skill_{skill}", skill.upper(), frequencies[skill], rank)
        for rank, skill in enumerate(frequencies, 1)
    ]
    candidates_df = create_local_dataframe(
        spark,
        top_skills,
        "field string, feature string, label string, frequency double, freq_rank int",
    )
    importances_df = create_local_dataframe(
        spark,
        [
            (FOREST, "skill_b", 0.5),
            (BOOSTING, "skill_c", 0.03125),
            (BOOSTING, "skills_count", 0.9),
        ],
        "model string, feature string, importance double",
    )
    assert as_tuples(importance.skill_importances(importances_df)) == [("skill_b", 0.5)]
    fallback_df = importance.skill_importances(
        importances_df.where(F.col("model") != FOREST)
    )
    lines_df = importance.build_report_lines(
        importance.rank_by_importance(candidates_df, fallback_df)
    )
    assert importance.render_report_markdown(lines_df.collect()).splitlines() == [
        "# Skill Importance Analysis by Job Field",
        "",
        "## Data Science",
        "",
        "### Most Common Skills",
        "1. A - Present in 50.0% of job postings",
        "2. B - Present in 6.2% of job postings",
        "3. C - Present in 0.0% of job postings",
        "",
        "### Most Important Skills for Salary",
        "1. C - Importance score: 0.0312",
        "2. A - Importance score: 0.0000",
        "3. B - Importance score: 0.0000",
    ]


def test_explain_writes_report_for_single_field(
    spark, processed, saved_models, tmp_path
):
    ranking = as_dicts(
        modelling.explain(
            spark, processed, saved_models, str(tmp_path), "Machine Learning"
        )
    )
    ranking.sort(key=lambda row: (-row["importance"], row["freq_rank"]))
    assert [row["importance_rank"] for row in ranking] == list(range(1, 21))
    assert ranking[0]["importance"] > 0
    report_text = Path(
        VersionedOutput(spark, str(tmp_path)).current(), modelling.REPORT_FILE
    ).read_text(encoding="utf-8")
    assert [line for line in report_text.splitlines() if line.startswith("## ")] == [
        "## Machine Learning"
    ]


def test_folds_cover_every_salaried_posting_once(cleaned):
    folds = evaluation.cross_validate(cleaned, settings=FEW_TREES, folds=3).toPandas()
    salaried_count = cleaned.where("salary_avg IS NOT NULL").count()
    assert folds.groupby("model")["n_test"].sum().to_dict() == dict.fromkeys(
        MODEL_NAMES, salaried_count
    )
    assert (folds["n_salaried"] == salaried_count).all() and (
        folds["mae"] <= folds["rmse"]
    ).all()
    assert folds["r2"].mean() > 0


def test_training_skips_fields_with_too_few_salaries(spark, cleaned, tmp_path):
    table_path = str(tmp_path / "table")
    models_path = str(tmp_path / "models")
    cleaned.where(
        "standardized_title NOT LIKE '%ML%' OR standardized_title LIKE 'Senior%'"
    ).write.parquet(table_path)
    ranking = modelling.train_per_field(
        spark, table_path, models_path, FEW_TREES
    ).toPandas()
    assert ranking.groupby("field").size().to_dict() == {
        "Data Science": 20,
        "Software Engineering": 20,
    }
    assert (
        ranking.groupby("field")["importance"]
        .sum()
        .between(0, 1, inclusive="right")
        .all()
    )
    run_path = VersionedOutput(spark, models_path).current()
    assert [
        row.field
        for row in spark.read.parquet(f"{run_path}/reports/skipped_fields").collect()
    ] == ["Machine Learning"]
    assert [
        model.name for model in ModelStore(spark, f"{run_path}/data_science").models()
    ] == [FOREST]


def test_lasso_converges_to_optimum_over_all_features(cleaned):
    coefficients = dict(fit_lasso(cleaned).collect())
    postings = cleaned.drop("collected_at").toPandas()
    salaried = postings.dropna(subset="salary_avg")
    numeric_features = salaried[list(features.NUMERIC_COLUMNS)]
    one_hot_features = pd.get_dummies(
        salaried[["standardized_title", "standardized_location"]], dtype=float
    )
    z_scores = (numeric_features - numeric_features.mean()) / numeric_features.std(
        ddof=0
    )
    design_matrix = pd.concat(
        [z_scores, one_hot_features, flag_matrix(postings).loc[salaried.index]], axis=1
    )
    assert set(coefficients) == {INTERCEPT, *design_matrix.columns}

    x = design_matrix.to_numpy()
    y = salaried["salary_avg"].to_numpy()
    weights = np.array([coefficients[name] for name in design_matrix])
    residuals = y - coefficients[INTERCEPT] - x @ weights
    objective = (residuals**2).mean() / 2 + PENALTY * np.abs(weights).sum()
    # Centre and rescale the residuals to a dual-feasible point, which gives a lower bound on the optimum.
    dual = residuals - residuals.mean()
    dual *= min(1, PENALTY / np.abs(x.T @ dual / len(y)).max())
    assert objective <= 1.001 * (dual * y - dual**2 / 2).mean()


@pytest.mark.parametrize("seeding_dimensions", [clusters.SEEDING_DIMENSIONS, 12])
def test_clustering_converges_over_all_skills(cleaned, seeding_dimensions):
    clustered_df = clusters.cluster_postings(
        cleaned.select("posting_id", "skills"), seeding_dimensions=seeding_dimensions
    )
    assignments = clustered_df.toPandas()
    assert len(assignments) == cleaned.where("skills_count > 0").count()
    flags = flag_matrix(assignments)
    centroids = flags.groupby(assignments["cluster_no"]).mean()
    assigned_distances = np.linalg.norm(
        flags.to_numpy() - centroids.loc[assignments["cluster_no"]].to_numpy(), axis=1
    )
    nearest_distances = np.min(
        [
            np.linalg.norm(flags.to_numpy() - centroid, axis=1)
            for centroid in centroids.to_numpy()
        ],
        axis=0,
    )
    assert assignments["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.99
    assert (assigned_distances**2).sum() < 0.93 * flags.var(ddof=0).sum() * len(flags)
    cluster_sizes = {
        row["cluster_no"]: row["postings"]
        for row in as_dicts(clusters.describe_clusters(clustered_df))
    }
    assert cluster_sizes == assignments["cluster_no"].value_counts().to_dict()


def test_each_profile_gets_own_cluster_when_fewer_profiles_than_clusters(spark):
    postings_df = create_local_dataframe(
        spark, [(["a b"],), (["a_b"],), (["c"],), ([],)], "skills array<string>"
    )
    space_row, underscore_row, other_row = as_tuples(
        clusters.cluster_postings(postings_df)
    )
    assert space_row[1] == underscore_row[1] != other_row[1]
    assert space_row[2] == other_row[2] == 0
