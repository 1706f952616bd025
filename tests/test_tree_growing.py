"""Tests for tree training on sparse features, using synthetic postings."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from tests.support import assert_same_rows
from wagelens.models import attribution, growing, splits, trees, tuning
from wagelens.models.trees import BOOSTING, FOREST, TreeSettings, fit_models


def postings(spark, num_rows: int, num_towns: int, num_skills: int):
    return spark.range(num_rows).selectExpr(
        "id AS posting_id",
        f"9e4 + id % 7 * 3e3 + id % 5 * 4e3 + if(id % {num_towns} = 3, 3e5, 0) + hash(id) / 1e5 AS salary_avg",
        "concat('title', id % 5) AS standardized_title",
        f"concat('town', id % {num_towns}) AS standardized_location",
        "'Small' AS company_size",
        "int(id % 7) AS experience_years",
        "pmod(hash(id, 1), 4) AS skills_count",
        f"transform(sequence(0, 2), n -> concat('s', pmod(hash(id, n), {num_skills}))) AS skills",
    )


@pytest.mark.parametrize("collected_sums", [growing.COLLECTED_SUMS, 0])
def test_multi_block_boosting_matches_mllib(spark, monkeypatch, collected_sums):
    monkeypatch.setattr(trees, "MIN_BLOCK_ROWS", 7_000)
    monkeypatch.setattr(growing, "COLLECTED_SUMS", collected_sums)
    # In very small nodes, several features tie for the best split and floating-point rounding decides which MLlib picks.
    df = postings(spark, 20_000, 101, 20)
    settings = TreeSettings(trees=10)
    [model] = fit_models(df, [BOOSTING], settings)
    vectors = model.encoder.encode(df)
    mllib_model = settings.estimator(BOOSTING).fit(vectors)
    columns = ("posting_id", "prediction")
    assert_same_rows(
        model.predict(df).select(*columns),
        mllib_model.transform(vectors).select(*columns),
    )
    assert model.regressor.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray()
    )


def test_deep_forest_has_consistent_gains_and_respects_min_leaf_size(
    spark, monkeypatch
):
    monkeypatch.setattr(trees, "MIN_BLOCK_ROWS", 700)
    settings = TreeSettings(trees=3, forest_depth=14, min_leaf_rows=5)
    [model] = fit_models(postings(spark, 2_000, 101, 20), [FOREST], settings)
    nodes = attribution.read_nodes(spark, model.regressor)
    assert max(tree.depth for tree in model.regressor.trees) == 14
    assert len({nodes[tree_id, 0].prediction for tree_id in range(3)}) == 3
    assert min(node.rawCount for node in nodes.values()) == 5
    for (tree_id, _), node in nodes.items():
        if node.leftChild >= 0:
            children = nodes[tree_id, node.leftChild], nodes[tree_id, node.rightChild]
            weighted_child_impurity = (
                sum(child.impurity * child.rawCount for child in children)
                / node.rawCount
            )
            assert node.gain == pytest.approx(
                node.impurity - weighted_child_impurity, abs=0.01
            )


def test_high_dimensional_features_stay_sparse(spark, monkeypatch):
    for estimator in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(
            estimator,
            "_fit",
            lambda *_: pytest.fail("MLlib's fit makes every row dense"),
        )
    for model in fit_models(
        postings(spark, 35_000, 3_001, 10**7),
        settings=TreeSettings(trees=2, forest_depth=3),
    ):
        assert model.regressor.numFeatures > 100_000
        assert (
            model.importances()
            .filter("feature = 'standardized_location_town3'")
            .first()
            .importance
            > 0.1
        )


def test_only_smaller_child_is_aggregated_below_root():
    row_ids, bounds = np.arange(100), [0, 1]
    rows_by_feature = [row_ids[:10], row_ids[5:50], row_ids[::7]]
    target = 1_000.0 * (row_ids < 10) + 10 * np.isin(row_ids, rows_by_feature[1])
    feature_ids = np.repeat([1, 2, 3], [*map(len, rows_by_feature)])
    block = splits.make_block(
        0,
        target,
        np.zeros((1, 100), int),
        np.concatenate(rows_by_feature),
        feature_ids,
        np.arange(4),
    )
    tree = splits.init_tree(100, target.sum())
    parents = None
    aggregated_counts = []
    for _ in range(2):
        routed_block = (
            block,
            tree,
            splits.route_rows(
                block, tree, splits.make_split_mask_lookup(block, bounds)
            ),
            np.ones(100),
        )
        shared_stats = splits.compute_shared_stats(*routed_block)
        local_splits = splits.find_local_splits(*routed_block, 1)
        aggregated_counts.append(shared_stats[1][0])
        best_splits, parents = splits.choose_splits(
            tree, parents, [(shared_stats, local_splits)], bounds, 1
        )
        tree = splits.with_level(tree, best_splits)
    assert aggregated_counts == [100, 10]
    assert tree.column[:3].tolist() == [1, 2, 2]
    assert tree.weight[3:].tolist() == [50, 40, 5, 5]
    assert (tree.total / tree.weight)[3:].tolist() == [0, 10, 1_000, 1_010]


def test_boosting_level_processes_small_blocks_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(trees, "MIN_BLOCK_ROWS", 700)
    matrix = trees.TrainingSet.of(postings(spark, 2_000, 101, 20)).matrix
    tracker = spark.sparkContext.statusTracker()
    matrix.grow_stages(2, 3, 0.1)
    [stage_id] = tracker.getJobInfo(max(tracker.getJobIdsForGroup()) - 1).stageIds
    assert (matrix.blocks, tracker.getStageInfo(stage_id).numTasks) == (3, 1)


def test_deep_forest_is_identical_with_driver_or_executor_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(trees, "MIN_BLOCK_ROWS", 700)
    matrix = trees.TrainingSet.of(postings(spark, 2_000, 101, 20)).matrix
    forests = []
    # With the lower limit, split statistics are collected for the first levels only, then kept on the executors.
    for limit in (growing.COLLECTED_SUMS, 8 * matrix.blocks * len(matrix.shared)):
        monkeypatch.setattr(growing, "COLLECTED_SUMS", limit)
        forests.append(
            [
                (tree.column.tolist(), tree.total.tolist())
                for tree in matrix.grow_forest(3, 30, 5, 0, 1)
            ]
        )
    assert forests[0] == forests[1]


def test_trees_truncated_from_deeper_forest_match_training_from_scratch(
    spark, monkeypatch
):
    monkeypatch.setattr(trees, "MIN_BLOCK_ROWS", 700)
    matrix = trees.TrainingSet.of(postings(spark, 2_000, 101, 20)).matrix
    deep_forest = matrix.grow_forest(2, 30, 50, 0, 1)
    for depth in (3, 25):
        warm_started, from_scratch = (
            matrix.grow_forest(3, depth, 50, 0, 1, initial_trees)
            for initial_trees in (deep_forest, ())
        )
        for tree, expected in zip(warm_started, from_scratch, strict=True):
            for name in ("levels", "column", "left", "weight", "total"):
                assert np.array_equal(getattr(tree, name), getattr(expected, name))
            assert tree.squares == pytest.approx(expected.squares)


def test_depth_tuning_trains_each_tree_once(spark, monkeypatch):
    monkeypatch.setattr(
        growing, "with_level", with_level_spy := Mock(wraps=splits.with_level)
    )
    df = postings(spark, 500, 11, 20)
    trials = tuning.tune_depth(df, df, depths=(1, 2, 3, 4), trees_per_step=(2, 3))
    assert sorted((trial.max_depth, trial.trees) for trial in trials) == [
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert with_level_spy.call_count == 3 * 4


def test_stats_below_min_leaf_weight_are_pruned_within_blocks(spark, monkeypatch):
    monkeypatch.setattr(trees, "MIN_BLOCK_ROWS", 700)
    matrix = trees.TrainingSet.of(postings(spark, 2_000, 101, 20)).matrix
    forests = []
    emitted_counts = []
    for limit in (growing._LISTED_KEYS, 0):
        monkeypatch.setattr(growing, "_LISTED_KEYS", limit)
        monkeypatch.setattr(
            growing,
            "choose_splits",
            choose_splits_spy := Mock(wraps=splits.choose_splits),
        )
        forests.append(
            [
                (tree.column.tolist(), tree.total.tolist())
                for tree in matrix.grow_forest(2, 8, 50, 0, 1)
            ]
        )
        emitted_counts.append(
            sum(
                len(stats[0])
                for call in choose_splits_spy.call_args_list
                for stats, _ in call.args[2]
            )
        )
    assert forests[0] == forests[1]
    assert emitted_counts[0] < emitted_counts[1] * 0.75


@pytest.mark.parametrize("size", [1, 8, 1_003])
def test_bootstrap_weights_match_poisson_inverse_cdf_sampling(size):
    uniform_draws = np.random.default_rng([42, 7, 3]).integers(
        0, 1 << 16, size, np.uint16
    )
    cdf_thresholds = np.rint(
        (1 << 16) / np.e * np.cumsum(1 / np.cumprod([1, *range(1, 12)]))
    )
    weights = splits.sample_bootstrap_weights(
        splits.Block(number=3, target=np.zeros(size)), 42, 7
    )
    assert (
        weights.tolist() == cdf_thresholds.searchsorted(uniform_draws, "right").tolist()
    )
