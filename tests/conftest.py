"""Spark session and data directory fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import FEW_TREES
from wagelens.distributed.joins import BROADCAST_SETTING
from wagelens.plans.modelling import train
from wagelens.queries.inputs import write_processed_table
from wagelens.session import build_session

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a large UTC offset, since no result may depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "1000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Create a session that simulates large tables by disabling broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request):
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_data), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def processed(spark, small_data) -> str:
    """Write the small dataset's cleaned postings and return their path."""
    return write_processed_table(spark, small_data)


@pytest.fixture(scope="session")
def saved_models(spark, processed, tmp_path_factory) -> str:
    """Train both models with few trees on the cleaned postings and return the model directory."""
    model_dir = str(tmp_path_factory.mktemp("models"))
    train(spark, processed, model_dir, settings=FEW_TREES)
    return model_dir
