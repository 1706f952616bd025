"""Tests for salary model pipeline persistence, tuning, prediction intervals and feature attribution."""

import json
import math
import shutil
import subprocess
import sys
from dataclasses import replace
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tests.support import FEW_TREES, as_dicts, as_tuples, assert_same_rows
from wagelens.models import attribution, features, tuning
from wagelens.models.preparation import FeaturePreparation
from wagelens.models.store import ModelStore
from wagelens.models.trees import BOOSTING, FOREST, fit_models
from wagelens.plans import modelling
from wagelens.plans.preprocess import read_processed
from wagelens.queries import modelling as queries
from wagelens.sources.outputs import resolve_input_path

SCORING_SCRIPT = """
import json, sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
scored = PipelineModel.load(sys.argv[1]).transform(spark.read.parquet(sys.argv[2]).drop("salary_avg"))
print(json.dumps(sorted(scored.select("posting_id", "prediction").collect())))
"""


@pytest.fixture(scope="module")
def cleaned(spark, processed):
    return read_processed(spark, processed)


@pytest.fixture(scope="module")
def other_test_salaries(cleaned, tmp_path_factory) -> str:
    """Write the cleaned postings with deliberately corrupted test-set salaries and return the path."""
    path = str(tmp_path_factory.mktemp("corrupted") / "postings")
    corrupted_salary = F.expr("if(subset = 'test', 9 * salary_avg, salary_avg)")
    features.with_train_test_split(cleaned).withColumn(
        "salary_avg", corrupted_salary
    ).write.parquet(path)
    return path


def test_saved_pipeline_gives_same_predictions_in_new_session(
    cleaned, processed, tmp_path
):
    [model] = fit_models(features.select_model_inputs(cleaned), [BOOSTING], FEW_TREES)
    model.pipeline.save(str(tmp_path / "pipeline"))
    command = [
        sys.executable,
        "-c",
        SCORING_SCRIPT,
        str(tmp_path / "pipeline"),
        processed,
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parent.parent,
        stdout=subprocess.PIPE,
        check=True,
        timeout=300,
    )
    expected = as_tuples(model.predict(cleaned).select("posting_id", "prediction"))
    assert list(map(tuple, json.loads(result.stdout.splitlines()[-1]))) == expected


def test_feature_preparation_runs_as_pipeline_stage_without_key_column(cleaned):
    inputs_df = features.select_model_inputs(cleaned).drop("posting_id")
    pipeline = Pipeline(stages=[FeaturePreparation(), FEW_TREES.estimator(FOREST)]).fit(
        inputs_df
    )
    duplicated_df = inputs_df.union(inputs_df).withColumn(
        "skills", F.array_append("skills", "never seen")
    )
    counts_df = (
        pipeline.transform(duplicated_df)
        .groupBy("unknown_skills")
        .agg(F.count("prediction"))
    )
    assert as_tuples(counts_df) == [(1, duplicated_df.count())]


def test_tuning_selects_and_saves_depth_without_test_leakage(
    spark, processed, other_test_salaries, tmp_path
):
    def tune(table_path: str, output_name: str) -> list[dict]:
        trials_df = modelling.tune_forest(
            spark,
            table_path,
            str(tmp_path / output_name),
            replace(tuning.DEEP_FOREST, trees=5),
        )
        return as_dicts(trials_df.drop("seconds", "test_mae").orderBy("max_depth"))

    trials = tune(processed, "models")
    assert [row["max_depth"] for row in trials] == [5, 10, 20, 30]
    assert sorted(row["trees"] for row in trials) == [8, 8, 24, 24]
    best = min(
        trials,
        key=lambda row: (-row["trees"], row["validation_rmse"], row["max_depth"]),
    )
    assert (
        [row for row in trials if row["chosen"]]
        == [row for row in trials if row["test_r2"] is not None]
        == [best]
    )
    [saved_model] = ModelStore(spark, str(tmp_path / "models")).models()
    assert (saved_model.regressor.getMaxDepth(), len(saved_model.regressor.trees)) == (
        best["max_depth"],
        5,
    )
    corrupted_trials = tune(other_test_salaries, "again")
    assert corrupted_trials != trials and [
        row | {"test_r2": 0} for row in corrupted_trials
    ] == [row | {"test_r2": 0} for row in trials]


def test_prediction_intervals_are_narrow_with_80_percent_test_coverage(
    spark, medium_data
):
    intervals = queries.salary_prediction_ranges(spark, medium_data).toPandas()
    test, train = (
        intervals[intervals["subset"] == subset] for subset in ("test", "train")
    )
    assert (
        intervals["range_low"] <= intervals["range_high"]
    ).all() and "unsalaried" in set(intervals["subset"])
    assert 0.05 <= (test["salary_avg"] < test["range_low"]).mean() <= 0.15
    assert 0.05 <= (test["salary_avg"] > test["range_high"]).mean() <= 0.15
    low, high = train["salary_avg"].quantile([0.1, 0.9])
    assert (test["range_high"] - test["range_low"]).mean() <= 0.8 * (high - low)


def test_held_out_salaries_do_not_leak_into_prediction_intervals(
    spark, processed, other_test_salaries, tmp_path
):
    def estimate_intervals(table_path: str, output_name: str):
        intervals_df = modelling.estimate_ranges(
            spark, table_path, str(tmp_path / output_name), FEW_TREES
        ).drop("salary_avg")
        return (
            intervals_df,
            spark.read.parquet(
                resolve_input_path(
                    spark, str(tmp_path / output_name), "reports/test_coverage"
                )
            ).first(),
        )

    (intervals_df, coverage), (corrupted_df, corrupted_coverage) = estimate_intervals(
        processed, "a"
    ), estimate_intervals(other_test_salaries, "b")
    assert_same_rows(intervals_df, corrupted_df)
    assert corrupted_coverage.inside < 0.2 < 0.6 < coverage.inside


def test_attributions_match_brute_force_shapley_values(spark, cleaned, saved_models):
    [model] = ModelStore(spark, saved_models).models([BOOSTING])
    nodes = attribution.read_nodes(spark, model.regressor)
    feature_names = dict(model.encoder.slots.collect())

    def expected_value(tree_id, node, vector, coalition):
        if node.leftChild < 0:
            return node.prediction
        left = nodes[tree_id, node.leftChild]
        right = nodes[tree_id, node.rightChild]
        slot = node.split.featureIndex
        goes_left = vector[slot] <= node.split.leftCategoriesOrThreshold[0]
        left_weight = goes_left if slot in coalition else left.rawCount / node.rawCount
        left_value, right_value = (
            expected_value(tree_id, child, vector, coalition) for child in (left, right)
        )
        return left_weight * left_value + (1 - left_weight) * right_value

    def compute_shapley_values(vector):
        contributions = dict.fromkeys(attribution.FEATURE_GROUPS, 0.0)
        for tree_id, weight in enumerate(model.regressor.treeWeights):
            slots = {
                node.split.featureIndex
                for (node_tree_id, _), node in nodes.items()
                if node_tree_id == tree_id and node.leftChild >= 0
            }
            subsets = (
                frozenset(combination)
                for size in range(len(slots) + 1)
                for combination in combinations(slots, size)
            )
            values = {
                subset: weight
                * expected_value(tree_id, nodes[tree_id, 0], vector, subset)
                for subset in subsets
            }
            for subset, slot in (
                (subset, slot) for subset in values for slot in slots - subset
            ):
                [group] = (
                    group
                    for group, prefix in attribution.FEATURE_GROUPS.items()
                    if feature_names[slot].startswith(prefix)
                )
                normalizer = len(slots) * math.comb(len(slots) - 1, len(subset))
                contributions[group] += (
                    values[subset | {slot}] - values[subset]
                ) / normalizer
        return contributions

    postings_df = cleaned.select(*features.MODEL_COLUMNS)
    explanations = {
        row["posting_id"]: row
        for row in as_dicts(attribution.explain_predictions(model, postings_df))
    }
    for posting in model.encoder.encode(postings_df).take(60):
        contributions = {
            name: explanations[posting.posting_id][name]
            for name in attribution.FEATURE_GROUPS
        }
        assert contributions == pytest.approx(
            compute_shapley_values(posting.features.toArray()), abs=1e-6
        )
    train_df = features.select_model_inputs(cleaned).where("subset = 'train'")
    [(mean_prediction,)] = model.predict(train_df).agg(F.avg("prediction")).collect()
    for row in explanations.values():
        assert row["base_value"] == pytest.approx(mean_prediction)
        assert row["base_value"] + sum(
            row[name] for name in attribution.FEATURE_GROUPS
        ) == pytest.approx(row["prediction"])
