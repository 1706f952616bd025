"""Level-wise regression tree training over blocks of sparse rows (Panda et al., "PLANET", 2009).

MLlib's trainer densifies every row, so it costs O(rows * features), and the feature count grows with the rows.
Here each level is one Spark job over the nonzero entries: each block computes partial split statistics, these
are grouped by tree, and only the chosen splits return to the driver. There is no feature subsampling.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize, materialize_as_table
from wagelens.distributed.workers import (
    optimize_for_short_tasks,
    register_pickle_by_value,
    run_concurrently,
)
from wagelens.models.splits import (
    Block,
    SplitStats,
    Tree,
    filter_by_keys,
    make_split_mask_lookup,
    choose_splits,
    truncate_tree,
    route_rows,
    sample_bootstrap_weights,
    make_block,
    downcast_counts,
    find_local_splits,
    take_unchecked,
    compute_shared_stats,
    init_tree,
    with_level,
)

register_pickle_by_value(__name__)

MAX_BINS = 64
# A level with at most this many partial sums is aggregated on the driver to avoid a shuffle.
COLLECTED_SUMS = 1 << 20
# If a tree's next level has at most this many candidate keys, blocks receive the keys and filter their output by them.
_LISTED_KEYS = 1 << 14
# A single-block feature active in more than this fraction of all rows is treated as shared, which is cheaper per row.
_COMMON_SHARE = 1 / 500
# Cache each row's node assignments at these levels, and its residual at this interval of boosting stages.
_CACHE_AT_LEVELS = range(10, 30, 4)
_STAGE_CACHE_INTERVAL = 8
# One level of a single tree is cheap, so blocks are coalesced into tasks of up to roughly this many rows.
_STAGE_TASK_ROWS = 100_000
# Sentinel block id for the parent statistics carried over from a tree's previous level.
_PARENT_SUMS_KEY = -1
_UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class SparseMatrix:
    """A training matrix of ``size`` rows packed into blocks, with its numeric bin ``edges`` and ``shared`` columns."""

    packed: DataFrame
    size: int
    blocks: int
    edges: list[np.ndarray]
    shared: np.ndarray

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        flag_index: DataFrame,
        num_blocks: int,
        max_bins: int = MAX_BINS,
    ) -> "SparseMatrix":
        """Build a matrix from rows of ``block``, ``id``, ``target``, ``numbers`` and active binary feature ``names``.

        ``flag_index`` maps each ``name`` to a zero-based ``flag``. Each block receives only the entries its rows use.
        """
        rows = materialize_as_table(rows)
        value_counts = (
            rows.selectExpr("posexplode(numbers)").groupBy("pos", "col").count()
        )
        name_counts = (
            rows.select("block", F.explode("names").alias("name"))
            .groupBy("block", "name")
            .count()
        )
        block_flags, values = run_concurrently(
            rows.sparkSession,
            lambda: materialize(name_counts.join(flag_index, "name")),
            value_counts.collect,
        )
        counts = np.array(sorted(values))
        edges = [
            _edges(*counts[counts[:, 0] == pos, 1:].T, max_bins)
            for pos in np.unique(counts[:, 0])
        ]
        size = int(counts[counts[:, 0] == 0, 2].sum())
        flag_scopes = block_flags.groupBy("flag").agg(
            F.expr(f"count(*) > 1 OR sum(count) > {_COMMON_SHARE * size} AS shared")
        )
        num_bins = _bin_offsets(edges)[-1]
        shared = np.append(
            np.arange(num_bins),
            num_bins
            + np.sort(flag_scopes.filter("shared").toArrow()["flag"].to_numpy()),
        )
        partitioned = rows.unionByName(
            block_flags.drop("count"), allowMissingColumns=True
        ).repartitionById(num_blocks, "block")
        packed = partitioned.mapInArrow(
            partial(_pack_blocks, edges, shared), "block binary"
        )
        return cls(materialize(packed), size, num_blocks, edges, shared)

    @property
    def bounds(self) -> list[int]:
        return _bin_offsets(self.edges)

    def grow_forest(
        self,
        size: int,
        max_depth: int,
        min_leaf_rows: int,
        min_leaf_fraction: float,
        seed: int,
        warm_start: Sequence[Tree] = (),
    ) -> list[Tree]:
        """Train all trees together on bootstrap samples. A tree with an empty sample falls back to all rows.

        ``warm_start`` must have the same seed and minimum leaf size, and be at least as deep.
        Its trees are truncated rather than retrained.
        """
        bounds, warm_start = self.bounds, [
            truncate_tree(tree, max_depth) for tree in warm_start[:size]
        ]
        if len(warm_start) == size:
            return warm_start

        def compute_root_stats(block: Block) -> list:
            sample_weights = (
                sample_bootstrap_weights(block, seed if n < size else None, n)
                for n in range(size + 1)
            )
            return [
                (weights.sum(), (weights * block.target).sum())
                for weights in sample_weights
            ]

        def sum_leaf_squares(block: Block) -> np.ndarray:
            split_masks = make_split_mask_lookup(block, bounds)
            leaves = (
                route_rows(block, tree, split_masks, block.nodes.get(n))
                for n, tree in trees.items()
            )
            squares = (
                sample_bootstrap_weights(block, seeds[n], n) * block.target**2
                for n in trees
            )
            return np.concatenate(
                [
                    *map(
                        np.bincount,
                        leaves,
                        squares,
                        (len(tree.left) for tree in trees.values()),
                    )
                ]
            )

        with _Blocks(self, self.blocks) as blocks:
            *sample_stats, full_stats = blocks.add_up(compute_root_stats)
            seeds = [seed if stats[0] else None for stats in sample_stats]
            roots = [
                init_tree(*(stats if stats[0] else full_stats))
                for stats in sample_stats
            ]
            min_leaf_weights = [
                max(min_leaf_rows, min_leaf_fraction * root.weight[0]) for root in roots
            ]
            trees = active_trees = {n: roots[n] for n in range(len(warm_start), size)}
            for level in range(max_depth):
                if level in _CACHE_AT_LEVELS:
                    blocks.update(partial(_with_nodes, active_trees, bounds))
                updated_trees = blocks.deepen(active_trees, seeds, min_leaf_weights)
                trees = trees | updated_trees
                if not (
                    active_trees := {
                        n: tree
                        for n, tree in updated_trees.items()
                        if _has_open_nodes(tree)
                    }
                ):
                    break
            return warm_start + _with_sums_of_squares(
                list(trees.values()), blocks.add_up(sum_leaf_squares)
            )

    def grow_stages(
        self, size: int, max_depth: int, learning_rate: float
    ) -> list[Tree]:
        """Train boosted trees on successive residuals. The first has weight 1; the rest use ``learning_rate``."""
        bounds, stages = self.bounds, []

        def sum_leaf_squares(block: Block) -> np.ndarray:
            return np.concatenate(_with_residuals(pending, bounds, block).squares)

        blocks_per_task = max(_STAGE_TASK_ROWS * self.blocks // self.size, 1)
        with _Blocks(self, math.ceil(self.blocks / blocks_per_task)) as blocks:
            row_count, residual_sum = blocks.add_up(
                lambda block: (len(block.target), block.target.sum())
            )
            pending: list[tuple[Tree, float]] = []
            for stage in range(size):
                if len(pending) == _STAGE_CACHE_INTERVAL:
                    blocks.update(partial(_with_residuals, pending, bounds))
                    pending = []
                tree, stage_weight = init_tree(row_count, residual_sum), (
                    learning_rate if stage else 1.0
                )
                while len(tree.levels) - 2 < max_depth and _has_open_nodes(tree):
                    tree = blocks.deepen({0: tree}, [None], [1], pending)[0]
                stages.append(tree)
                # Leaves predict their rows' mean, so the residual sum shrinks by exactly the fraction stage_weight.
                pending, residual_sum = [
                    *pending,
                    (tree, stage_weight),
                ], residual_sum * (1 - stage_weight)
            return _with_sums_of_squares(stages, blocks.add_up(sum_leaf_squares))


class _Blocks:
    """A matrix's deserialized blocks, cached on the executors for the duration of one fit."""

    def __init__(self, matrix: SparseMatrix, num_partitions: int) -> None:
        self._matrix = matrix
        self._rdd = (
            matrix.packed.rdd.coalesce(num_partitions)
            .map(lambda row: pickle.loads(row.block))
            .persist(_UNCOMPRESSED)
        )
        self._level_sums = optimize_for_short_tasks(_level_sums)
        self._chosen: list | RDD = []
        self._wanted: dict[int, np.ndarray] = {}

    def __enter__(self) -> "_Blocks":
        return self

    def __exit__(self, *_) -> None:
        self._keep([])
        self._rdd.unpersist()

    def update(self, transform: Callable[[Block], Block]) -> None:
        previous, self._rdd = self._rdd, self._rdd.map(transform).persist(_UNCOMPRESSED)
        self._rdd.count()
        previous.unpersist()

    def add_up(self, compute_stats: Callable[[Block], Sequence]) -> np.ndarray:
        """Sum per-block statistics in block order, pre-aggregating in groups when there are many blocks."""
        group_size = int(self._matrix.blocks**0.5) + 16
        partials = self._rdd.map(
            lambda block: (block.number, np.array(compute_stats(block), float))
        )
        if self._matrix.blocks > group_size:
            partials = partials.groupBy(lambda pair: pair[0] // group_size).mapValues(
                _ordered_sum
            )
        return _ordered_sum(partials.collect())

    def deepen(
        self,
        trees: dict[int, Tree],
        seeds: Sequence[int | None],
        least: Sequence[float],
        pending: Sequence = (),
    ) -> dict[int, Tree]:
        """Add one level to each tree, fitted to the residuals after applying the ``pending`` stages."""
        matrix = self._matrix
        bounds = matrix.bounds
        select_splits = partial(_choose_tree_splits, trees, matrix.bounds, least)
        if all(len(tree.left) == 1 for tree in trees.values()):
            self._keep([])
            self._wanted = {}
        previous = self._chosen
        candidate_keys = self._wanted
        summarize = partial(_summarize_splits, least)
        partials = self._rdd.flatMap(
            partial(
                self._level_sums, trees, candidate_keys, seeds, least, pending, bounds
            )
        )
        node_counts = {
            n: (tree.levels[-1] - tree.levels[-2] + 1) // 2 for n, tree in trees.items()
        }
        max_shared_sums = sum(
            (
                len(candidate_keys[n])
                if n in candidate_keys
                else count * len(matrix.shared)
            )
            for n, count in node_counts.items()
        )
        if (
            isinstance(previous, list)
            and (max_shared_sums + 2 * sum(node_counts.values())) * matrix.blocks
            <= COLLECTED_SUMS
        ):
            collected = [*partials.collect(), *map(_to_parent_sums, previous)]
            self._keep(
                [
                    select_splits(
                        (n, [stats for tree_id, stats in collected if tree_id == n])
                    )
                    for n in trees
                ]
            )
            return self._with_levels(trees, [*map(summarize, self._chosen)])
        if previous:
            previous_rdd = (
                partials.context.parallelize(previous, 1)
                if isinstance(previous, list)
                else previous
            )
            partials = partials.union(
                previous_rdd.filter(lambda chosen: len(chosen[1][0])).map(
                    _to_parent_sums
                )
            )
        grouped = partials.groupByKey(min(len(seeds), matrix.blocks))
        level_splits = grouped.map(select_splits).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._with_levels(trees, level_splits.map(summarize).collect())
        finally:
            grouped.cleanShuffleDependencies()
            self._keep(level_splits)

    def _with_levels(
        self, trees: dict[int, Tree], summaries: Sequence[tuple]
    ) -> dict[int, Tree]:
        self._wanted = {n: keys for n, _, keys in summaries if keys is not None}
        return {n: with_level(trees[n], splits) for n, splits, _ in summaries}

    def _keep(self, chosen: list | RDD) -> None:
        """Retain a level's splits and statistics (on the driver or as an RDD) and release the previous level's."""
        previous, self._chosen = self._chosen, chosen
        if isinstance(previous, RDD):
            previous.unpersist()


def _level_sums(
    trees: dict[int, Tree],
    wanted: dict[int, np.ndarray],
    seeds: Sequence,
    least: Sequence,
    pending: Sequence,
    bounds: Sequence[int],
    block: Block,
) -> Iterator[tuple]:
    target = block.target
    split_masks = make_split_mask_lookup(block, bounds)
    for stage, stage_weight in pending:
        target = _compute_residuals(
            target, stage, stage_weight, route_rows(block, stage, split_masks)
        )
    block = Block(**vars(block) | {"target": target})
    for n, tree in trees.items():
        split_args = (
            block,
            tree,
            route_rows(block, tree, split_masks, block.nodes.get(n)),
            sample_bootstrap_weights(block, seeds[n], n),
        )
        yield n, (
            block.number,
            (
                filter_by_keys(compute_shared_stats(*split_args), wanted.get(n)),
                find_local_splits(*split_args, least[n]),
            ),
        )


def _choose_tree_splits(
    trees: dict[int, Tree],
    bounds: Sequence[int],
    least: Sequence[float],
    group: tuple[int, Iterable],
) -> tuple[int, SplitStats, SplitStats]:
    n, block_stats = group[0], dict(iter(group[1]))
    parent_stats = block_stats.pop(_PARENT_SUMS_KEY, None)
    # Sum in block order so that training is deterministic.
    return n, *choose_splits(
        trees[n],
        parent_stats,
        [block_stats[block_id] for block_id in sorted(block_stats)],
        bounds,
        least[n],
    )


def _summarize_splits(
    least: Sequence[float], chosen: tuple[int, SplitStats, SplitStats]
) -> tuple[int, SplitStats, np.ndarray | None]:
    """Return a tree's splits, plus its next level's candidate keys if the minimum leaf size leaves few enough."""
    n, splits, (keys, *_) = chosen
    return n, splits, keys if least[n] > 1 and len(keys) <= _LISTED_KEYS else None


def _to_parent_sums(chosen: tuple[int, SplitStats, SplitStats]) -> tuple:
    return chosen[0], (_PARENT_SUMS_KEY, chosen[2])


def _edges(values: np.ndarray, counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between sorted values as bin edges, selected by quantile if there are more values than bins."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    quantile_indices = np.cumsum(counts).searchsorted(
        np.arange(1, max_bins) * counts.sum() / max_bins
    )
    return np.unique(midpoints.take(quantile_indices, mode="clip"))


def _bin_offsets(edges: Sequence[np.ndarray]) -> list[int]:
    return list(
        accumulate((len(feature_edges) + 1 for feature_edges in edges), initial=0)
    )


def _pack_blocks(
    edges: Sequence[np.ndarray], shared: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (buffered := list(batches)):
        return
    table = pa.Table.from_batches(buffered)
    bounds = _bin_offsets(edges)
    for block_id in sorted(table["block"].unique().to_pylist()):
        block_table = table.filter(pc.equal(table["block"], block_id))
        flag_index, rows = block_table.filter(
            block_table["flag"].is_valid()
        ), block_table.filter(block_table["flag"].is_null()).sort_by("id")
        target, numerics, names = (
            rows[name].combine_chunks() for name in ("target", "numbers", "names")
        )
        values = numerics.flatten().to_numpy().reshape(len(rows), -1).T
        bins = np.array(
            [
                offset + feature_edges.searchsorted(column)
                for offset, feature_edges, column in zip(bounds, edges, values)
            ],
            np.int32,
        )
        flags = flag_index["flag"].take(
            pc.index_in(names.flatten(), flag_index["name"].combine_chunks())
        )
        row_indices = np.arange(len(rows)).repeat(names.value_lengths())[
            flags.is_valid().to_numpy()
        ]
        block = make_block(
            block_id,
            target.to_numpy(),
            bins,
            row_indices,
            bounds[-1] + flags.drop_null().to_numpy(),
            shared,
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _ordered_sum(figures: Sequence[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(values for _, values in sorted(figures, key=lambda pair: pair[0]))


def _has_open_nodes(tree: Tree) -> bool:
    return tree.levels[-1] > tree.levels[-2]


def _with_nodes(trees: dict[int, Tree], bounds: Sequence[int], block: Block) -> Block:
    split_masks = make_split_mask_lookup(block, bounds)
    node_assignments = {
        n: (
            len(tree.levels) - 2,
            downcast_counts(route_rows(block, tree, split_masks, block.nodes.get(n))),
        )
        for n, tree in trees.items()
    }
    return Block(**vars(block) | {"nodes": block.nodes | node_assignments})


def _with_residuals(
    stages: Sequence[tuple[Tree, float]], bounds: Sequence[int], block: Block
) -> Block:
    """Return the block with residuals as targets and each stage's per-leaf sums of squares appended to ``squares``."""
    target = block.target
    squares = list(getattr(block, "squares", []))
    split_masks = make_split_mask_lookup(block, bounds)
    for tree, stage_weight in stages:
        leaves = route_rows(block, tree, split_masks)
        squares.append(np.bincount(leaves, target**2, len(tree.left)))
        target = _compute_residuals(target, tree, stage_weight, leaves)
    return Block(**vars(block) | {"target": target, "squares": squares})


def _compute_residuals(
    target: np.ndarray, stage: Tree, stage_weight: float, leaves: np.ndarray
) -> np.ndarray:
    return target - take_unchecked(stage_weight * stage.total / stage.weight, leaves)


def _with_sums_of_squares(trees: list[Tree], leaf_squares: np.ndarray) -> list[Tree]:
    """Set each node's sum of squared targets by aggregating bottom-up from the trees' concatenated leaf sums."""
    for tree, squares in zip(
        trees, np.split(leaf_squares, np.cumsum([len(tree.left) for tree in trees]))
    ):
        for node in np.flatnonzero(tree.column >= 0)[::-1]:
            squares[node] = squares[tree.left[node]] + squares[tree.left[node] + 1]
        tree.squares = squares
    return trees
