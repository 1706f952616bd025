"""Tune the forest's depth by successive halving (Jamieson and Talwalkar, 2016).

Every depth is first evaluated with a few trees. The better half advances with more trees, so most of the work
goes to promising depths. Shallow trees are truncated from deep ones, so each tree is trained only once.
"""

import math
import time
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from wagelens.distributed.lineage import materialize
from wagelens.distributed.workers import map_concurrently
from wagelens.functions.hashing import deterministic_randint
from wagelens.models.ensembles import grow_forest
from wagelens.models.evaluation import error_metrics
from wagelens.models.features import LABEL
from wagelens.models.splits import Tree
from wagelens.models.trees import FOREST, TrainingSet, TreeSettings

DEPTHS = (5, 10, 20, 30)
TREES_PER_STEP = (8, 24)
VALIDATION_PERCENT = 20
# A fitted forest must fit on one machine, so cap its leaf count with a minimum fraction of rows per leaf.
DEEP_FOREST = TreeSettings(min_leaf_rows=5, min_leaf_share=1 / 2_000)


class Trial(NamedTuple):
    """A tuning result: forest size, validation error and ``seconds`` from the start of its step until it was fitted."""

    max_depth: int
    trees: int
    nodes: int
    validation_rmse: float
    seconds: float


def tune_depth(
    training: DataFrame,
    cleaned_postings: DataFrame,
    settings: TreeSettings = DEEP_FOREST,
    depths: Sequence[int] = DEPTHS,
    trees_per_step: Sequence[int] = TREES_PER_STEP,
) -> list[Trial]:
    """Return each depth's largest trial, best first, or an empty list if the training or validation split is empty.

    A fifth of ``training``, sampled by ID, is held out for validation. All trials share one matrix of the other rows.
    """
    is_validation = (
        deterministic_randint("validation", 100, "posting_id", seed=settings.seed)
        < VALIDATION_PERCENT
    )
    training_set = TrainingSet.of(training.filter(~is_validation), cleaned_postings)
    if training_set is None or training.filter(is_validation).isEmpty():
        return []
    validation = materialize(
        training_set.preparation.encoder.encode(training.filter(is_validation)).select(
            LABEL, "features"
        )
    )

    def run_trial(fitted_trees: list[Tree], start_time: float, depth: int) -> Trial:
        forest = training_set.fit(
            FOREST,
            replace(settings, trees=len(fitted_trees), forest_depth=depth),
            fitted_trees,
        ).regressor
        seconds = time.perf_counter() - start_time
        rmse = forest.transform(validation).agg(*error_metrics()).first().rmse
        # Round so that depths producing identical trees tie regardless of summation order.
        return Trial(
            depth, len(fitted_trees), forest.totalNumNodes, round(rmse, 4), seconds
        )

    trials: list[Trial] = []
    fitted_trees: list[Tree] = []
    for num_trees in trees_per_step:
        start_time, step_settings = time.perf_counter(), replace(
            settings, trees=num_trees, forest_depth=max(depths, default=0)
        )
        fitted_trees = grow_forest(
            step_settings.estimator(FOREST), training_set.matrix, fitted_trees
        )
        step_trials = map_concurrently(
            training.sparkSession, partial(run_trial, fitted_trees, start_time), depths
        )
        step_trials.sort(key=lambda trial: (trial.validation_rmse, trial.max_depth))
        trials = step_trials + trials[len(step_trials) :]
        depths = [
            trial.max_depth for trial in step_trials[: math.ceil(len(step_trials) / 2)]
        ]
    return trials
