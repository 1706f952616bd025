"""Tests that independent steps run concurrently, so their short stages do not leave cores idle."""

import threading

import pytest
from pyspark.ml import PipelineModel

from tests.support import FEW_TREES
from wagelens.models import features, importance, preparation, store, trees
from wagelens.plans import collect, modelling
from wagelens.queries.inputs import payload_paths
from wagelens.sources.tables import input_path


@pytest.fixture
def must_meet(monkeypatch):
    """Return a helper that patches functions, given as (owner, name) pairs, to wait on a shared barrier."""

    def patch(*targets: tuple[object, str]) -> None:
        barrier = threading.Barrier(len(targets), timeout=120)

        def with_barrier(func):
            def wrapper(*args, **kwargs):
                barrier.wait()
                return func(*args, **kwargs)

            return wrapper

        for owner, name in targets:
            monkeypatch.setattr(owner, name, with_barrier(getattr(owner, name)))

    return patch


def test_ingest_writes_files_and_reports_concurrently(
    spark, small_data, tmp_path, must_meet
):
    must_meet(
        (collect, "write_json"), (collect, "write_collected_csv"), (collect, "report")
    )
    saved_df = collect.ingest(
        spark,
        *payload_paths(small_data),
        input_path(small_data, "skill_terms"),
        str(tmp_path)
    )
    assert saved_df.count() == collect.read_ingested(spark, str(tmp_path)).count() > 0


def test_scalers_feature_index_and_blocks_are_computed_concurrently(
    spark, processed, must_meet
):
    must_meet(
        (preparation, "learn_scales"),
        (preparation, "slot_table"),
        (trees, "_with_block"),
    )
    inputs_df = features.select_model_inputs(spark.read.parquet(processed))
    training_set = trees.TrainingSet.of(inputs_df)
    assert training_set.matrix.size == inputs_df.count()
    assert training_set.preparation.encoder.scales == features.learn_scales(inputs_df)


def test_model_importances_and_locations_are_saved_concurrently(
    spark, processed, tmp_path, must_meet
):
    must_meet(
        (PipelineModel, "save"),
        (store, "write_csv"),
        (store.ModelStore, "save_frequent_locations"),
    )
    metrics_df = modelling.train(
        spark, processed, str(tmp_path), [trees.FOREST], FEW_TREES
    )
    model_store = store.ModelStore(spark, str(tmp_path))
    assert (
        [row.model for row in metrics_df.collect()]
        == [model.name for model in model_store.models()]
        == [trees.FOREST]
    )
    assert (
        not model_store.importances().isEmpty()
        and not model_store.frequent_locations().isEmpty()
    )


def test_explain_counts_skills_and_reads_importances_concurrently(
    spark, processed, saved_models, tmp_path, must_meet
):
    must_meet((modelling, "SkillDemand"), (importance, "skill_importances"))
    assert (
        not modelling.explain(spark, processed, saved_models, str(tmp_path))
        .filter("importance > 0")
        .isEmpty()
    )
