"""Test the skew-safe primitives against brute force, with a hot key holding a third of the rows."""

import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import as_dicts, as_tuples, assert_same_rows
from wagelens.distributed import joins, lineage, ordered
from wagelens.distributed.components import connected_components
from wagelens.distributed.ordered import Running
from wagelens.distributed.pagerank import pagerank
from wagelens.distributed.quantiles import histogram, quantiles
from wagelens.sources.tables import create_local_dataframe

SCHEMA = "id int, key string, value int"


def make_skewed_rows(num_rows: int = 600) -> list[tuple]:
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + [f"k{n}" for n in range(30)]
    return [
        (n, rng.choice(keys), rng.choice([None, *range(25)])) for n in range(num_rows)
    ]


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark_at_scale, how):
    skewed_df = create_local_dataframe(spark_at_scale, make_skewed_rows(), SCHEMA)
    lookup_df = create_local_dataframe(
        spark_at_scale,
        [("hot", 1), (None, 2), ("k1", 3), ("unused", 4)],
        "key string, tag int",
    )
    assert_same_rows(
        joins.skew_join(skewed_df, lookup_df, ["key"], how, hot_keys=2),
        skewed_df.join(lookup_df, "key", how),
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark_at_scale):
    skewed_df = spark_at_scale.range(24_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark_at_scale.range(24_000).selectExpr("id AS key", "id AS tag")
    assert (
        largest_partition_share(
            lineage.materialize(joins.lookup_join(skewed_df, lookup_df, ["key"]))
        )
        < 0.15
    )


def test_broadcast_limit_counts_bytes_not_rows(spark):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_SETTING, "1000")
    assert joins.fits_broadcast(session.range(10).selectExpr("repeat('x', 10) AS text"))
    assert not joins.fits_broadcast(
        session.range(1).selectExpr("repeat('x', 1000) AS text")
    )


def test_running_aggregates(any_spark):
    rows = make_skewed_rows()
    aggregates = {
        f"{func}_{frame}": Running(func, "value", frame)
        for func in ("sum", "min", "max")
        for frame in ("before", "after", "group")
    }
    expected = []
    for row_id, key, value in rows:
        group_rows = [(n, v) for n, k, v in rows if k == key and v is not None]
        frames = {
            "before": [v for n, v in group_rows if n < row_id],
            "after": [v for n, v in group_rows if n > row_id],
            "group": [v for _, v in group_rows],
        }
        row = {"id": row_id, "key": key, "value": value}
        row |= {f"sum_{frame}": sum(values) for frame, values in frames.items()}
        row |= {
            f"{func.__name__}_{frame}": func(values, default=None)
            for func in (min, max)
            for frame, values in frames.items()
        }
        expected.append(row)
    assert_same_rows(
        ordered.with_running_aggregates(
            create_local_dataframe(any_spark, rows, SCHEMA),
            ["key"],
            ["id"],
            **aggregates,
        ),
        expected,
    )


def test_row_number_spreads_single_group_across_partitions(spark_at_scale):
    numbered_df = lineage.materialize(
        ordered.with_row_number(spark_at_scale.range(5_000), [], ["id"], "position")
    )
    assert numbered_df.filter("position != id + 1").isEmpty()
    assert largest_partition_share(numbered_df) < 0.2


def test_ranks_break_ties_by_code_point(any_spark):
    scores_df = create_local_dataframe(
        any_spark,
        [("\U0001f680", 1), ("\uff21", 1), ("a", 1), ("Z", 1), ("z", 2)],
        "name string, n int",
    )
    expected = {"z": 1, "Z": 2, "a": 3, "\uff21": 4, "\U0001f680": 5}
    assert {
        r["name"]: r["rank"]
        for r in as_dicts(ordered.with_rank(scores_df, [], "n", "name", "rank"))
    } == expected
    assert as_tuples(
        ordered.top_n_per_group(scores_df, [], "n", "name", "rank", 2)
    ) == [("Z", 1, 2), ("z", 2, 1)]


def test_quantiles_interpolate_linearly(any_spark):
    rows = [*make_skewed_rows(), (-1, "single", 5), (-2, "only nulls", None)]
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p90": 0.9,
        "greatest": 1.0,
    }
    values_by_key = defaultdict(list)
    for _, key, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    expected = [
        {
            "key": key,
            "size": len(values),
            **{
                name: float(np.quantile(values, p)) for name, p in probabilities.items()
            },
        }
        for key, values in values_by_key.items()
    ]
    histogram_df = histogram(
        create_local_dataframe(any_spark, rows, SCHEMA), ["key"], "value"
    )
    assert_same_rows(quantiles(histogram_df, ["key"], **probabilities), expected)


@pytest.mark.parametrize("remainder_edges", [0, 1_000])
def test_connected_components_on_chain_and_star_graphs(spark, remainder_edges):
    chain = random.Random(2).sample(range(1 << 40, (1 << 40) + 30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((0, n) for n in range(1, 40)),
        (-1, -2),
        (-2, -1),
        (-2, -2),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), remainder_edges
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == sorted(
        brute_force.find_components(edges), key=min
    )


def test_pagerank_converges_on_stars_chains_and_disconnected_components(spark):
    edges = [
        *((0, n, n) for n in range(1, 6)),
        *((n, n + 1, 1) for n in range(6, 14)),
        (15, 16, 1000),
    ]
    ranks_df = pagerank(
        create_local_dataframe(spark, edges, "a int, b int, weight long")
    )
    assert_same_rows(ranks_df, brute_force.pagerank(edges, 0.85), tolerance=1e-8)


def test_pagerank_without_broadcasting_ranks(spark_at_scale):
    edges = [(0, 1, 1), (1, 2, 5), (0, 2, 2), (2, 3, 1)]
    ranks_df = pagerank(
        create_local_dataframe(spark_at_scale, edges, "a int, b int, weight long"),
        damping=0.1,
        tolerance=1e-4,
    )
    assert_same_rows(ranks_df, brute_force.pagerank(edges, 0.1), tolerance=1e-4)


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(lineage.CHECKPOINT_DIR_SETTING)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in path
        for path in lineage.materialize_as_table(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_tiled_join_returns_each_pair_once(any_spark):
    left_df = any_spark.range(60).selectExpr("if(id < 40, 0, id % 9) AS key", "id AS a")
    right_df = any_spark.range(50).selectExpr(
        "if(id < 25, 0, id % 7) AS key", "id AS b"
    )
    joined_df = joins.tiled_join(left_df, right_df, ["key"], "a", "b", tile_rows=4)
    assert as_tuples(joined_df) == as_tuples(left_df.join(right_df, "key"))
