"""Tests that training and scoring never shuffle postings by feature slot. The postings are synthetic."""

import pytest

from tests.support import FEW_TREES, assert_same_rows
from tests.test_plans import get_operator_details, plan_nodes
from tests.test_tree_growing import postings
from wagelens.distributed import joins
from wagelens.models import evaluation, features
from wagelens.models.attribution import explain_predictions
from wagelens.models.ranges import RangeModel
from wagelens.models.trees import fit_models
from wagelens.models.vectors import build_feature_vector
from wagelens.plans import modelling
from wagelens.queries.inputs import load_raw_postings
from wagelens.streaming.postings import SalaryScoring


@pytest.fixture
def no_slot_join(monkeypatch):
    monkeypatch.setattr(
        features.Encoder,
        "encode",
        lambda *_: pytest.fail("every set slot of every row is shuffled"),
    )


def test_folds_are_fitted_without_encoding_vectors(spark, no_slot_join):
    df = postings(spark, 300, 11, 20)
    df = df.selectExpr(
        *df.columns[:-1],
        "if(posting_id = 0, NULL, array_append(skills, NULL)) AS skills",
    )
    for model in fit_models(df, settings=FEW_TREES):
        assert (
            model.importances()
            .filter("feature = 'standardized_location_town3'")
            .first()
            .importance
            > 0.1
        )


@pytest.fixture(scope="module")
def models(spark):
    return fit_models(postings(spark, 500, 11, 20), settings=FEW_TREES)


def test_pruned_and_full_feature_vectors_give_same_predictions(spark, models):
    df = postings(spark, 600, 17, 40)
    df = df.unionByName(spark.sql("SELECT -1L AS posting_id"), allowMissingColumns=True)
    for model in models:
        pruned_df, full_df = (
            model.predict(df, key_cols).select("posting_id", "prediction")
            for key_cols in ([], ["posting_id"])
        )
        assert_same_rows(pruned_df, full_df, tolerance=0)


def test_prediction_intervals_require_no_shuffle(spark, models, capsys):
    nodes = plan_nodes(
        RangeModel(models[1], [], [(-1.0, 1.0)]).predict(postings(spark, 10, 11, 20)),
        capsys,
    )
    assert not get_operator_details(nodes, "Exchange")


def test_permutation_importance_avoids_feature_index_join(spark, models, no_slot_join):
    importances = evaluation.permutation_importance(
        models[1:], postings(spark, 500, 11, 20)
    ).collect()
    assert (
        max(importances, key=lambda row: row.mae_increase).input_name
        == "standardized_location"
    )


def test_explanations_require_no_shuffle(spark, models, capsys):
    assert not get_operator_details(
        plan_nodes(explain_predictions(models[1], postings(spark, 10, 11, 20)), capsys),
        "Exchange",
    )


def test_skills_are_deduplicated_before_building_feature_names(spark, capsys):
    df = postings(spark, 10, 11, 20)
    nodes = plan_nodes(features.feature_names(df, df), capsys)
    naming_index = next(
        index for index, (_, details) in enumerate(nodes) if "replace(" in details
    )
    assert get_operator_details(nodes[:naming_index], "HashAggregate")


def test_saved_model_comparison_avoids_feature_index_join(
    spark, processed, saved_models, tmp_path, no_slot_join
):
    metrics = modelling.compare(spark, processed, saved_models, str(tmp_path)).collect()
    assert [row.postings for row in metrics] == [
        spark.read.parquet(processed).dropna(subset="salary_avg").count()
    ] * 2


def test_scoring_postings_without_salary_avoids_feature_index_join(
    spark, processed, saved_models, tmp_path, no_slot_join
):
    scored_df = modelling.score(spark, processed, saved_models, str(tmp_path)).filter(
        "prediction IS NOT NULL"
    )
    assert (
        scored_df.count()
        == spark.read.parquet(processed).filter("salary_avg IS NULL").count()
        > 0
    )


def test_micro_batch_scoring_avoids_feature_index_join(
    spark, small_data, saved_models, tmp_path, no_slot_join
):
    job = SalaryScoring(spark, str(tmp_path), saved_models)
    batch_df = job.transform(load_raw_postings(spark, small_data))
    job.store(batch_df, "0")
    assert job.read().filter("prediction IS NOT NULL").count() == batch_df.count() > 0


def test_single_pass_scoring_matches_per_model_scoring(spark, models, capsys):
    df = postings(spark, 200, 17, 40)
    single_pass_df = evaluation.predict_per_model(models, df)
    nodes = plan_nodes(single_pass_df, capsys)
    assert (
        len(get_operator_details(nodes, "Range"))
        == len(get_operator_details(nodes, "ArrowEvalPython"))
        == 1
    )
    assert_same_rows(
        single_pass_df,
        evaluation.predict_per_model(models, df, ["posting_id"]),
        tolerance=0,
    )


def test_micro_batches_reuse_location_lookup(
    any_spark, small_data, saved_models, tmp_path, monkeypatch
):
    job = SalaryScoring(any_spark, str(tmp_path), saved_models)
    monkeypatch.setattr(
        joins,
        "fits_broadcast",
        lambda _: pytest.fail("the locations are measured for every batch"),
    )
    incoming_df = job.transform(load_raw_postings(any_spark, small_data))
    for batch_id in range(2):
        job.store(
            incoming_df.filter(f"pmod(posting_id, 2) = {batch_id}"), str(batch_id)
        )
    assert (
        job.read().filter("prediction IS NOT NULL").count() == incoming_df.count() > 0
    )


def test_scoring_avoids_per_row_skill_naming_and_sets_each_slot_once(spark, capsys):
    skill_arrays_sql = "array('a b', 'a_b', 'a b', 'é 😀'), array('', NULL, 'a_b'), array(), NULL, array('unknown')"
    df = postings(spark, 20, 3, 5)
    df = df.selectExpr(
        *df.columns[:-1], f"array({skill_arrays_sql})[posting_id % 5] AS skills"
    )
    train_df = df.filter("posting_id % 5 < 4")
    encoder = features.Encoder.of(
        features.learn_scales(train_df), features.slot_table(train_df, train_df)
    )
    vectors_df = df.select(
        "posting_id", build_feature_vector(encoder, range(encoder.size))
    )
    assert not any(
        "lambdafunction" in details for _, details in plan_nodes(vectors_df, capsys)
    )
    assert dict(vectors_df.collect()) == dict(
        encoder.encode(df).select("posting_id", "features").collect()
    )
