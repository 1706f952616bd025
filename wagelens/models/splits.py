"""Task-side tree training: aggregate a block of sparse rows by node and column, and select splits.

A column is one bin of a numeric feature, or one binary feature. Only nonzero entries are visited; the statistics
of rows without a feature are the node totals minus those of rows with it (Chen and Guestrin, "XGBoost", 2016).
Likewise, only the smaller child of a split is aggregated; its sibling is derived by histogram subtraction
(Ke et al., "LightGBM", 2017).
``bounds`` holds the first column index of each numeric feature, followed by that of the binary features.
"""

import math
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from wagelens.distributed.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# A set of rows with their ``target``, indexed both by row and by column; see ``make_block``.
Block = SimpleNamespace
# Per-node arrays, with level offsets in ``levels``. A leaf has ``column`` -1 and its own index as ``left``;
# a right child is at ``left + 1``.
Tree = SimpleNamespace
# Keys, weight sums and weighted target sums, where key = column * number of open nodes + open node index.
SplitStats = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps a column to a bitmap of the block's rows that a split on that column sends to the right child.
SplitMaskLookup = Callable[[int], np.ndarray]

_DENSE_KEYS_PER_CELL = 8
# Means within this relative tolerance differ only by rounding error.
_ROUNDING_TOLERANCE = 1e-10
_POISSON_TABLE_SIZE = 1 << 16
_POISSON_CDF_BOUNDS = np.rint(
    np.cumsum([_POISSON_TABLE_SIZE / math.e / math.factorial(k) for k in range(12)])
).astype(int)
# A feature set in more than one in this many rows is smaller as a bitmap than as a list of row indices.
_BITS_PER_ROW_NUMBER = 32
_MASK_CACHE_SIZE = 2_048
# Number of top levels with few enough nodes to route rows using one bitmap per node.
_TOP_LEVELS = 6


def make_block(
    block_id: int,
    target: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    flag_columns: np.ndarray,
    shared_columns: np.ndarray,
) -> Block:
    """Build a block from numeric bins, nonzero (``rows``, ``flag_columns``) entries and the columns shared across blocks.

    Row index: ``cells`` holds ``lengths`` entries per row, each an index into the block's ``shared`` columns.
    Entries of block-local columns are stored in ``own``.
    Column index: each binary feature has a bitmap in ``bits``, or is listed in ``columns`` with its offset
    into ``rows`` in ``starts``.
    """
    num_rows = len(target)
    order = np.argsort(flag_columns, kind="stable")
    rows, flag_columns = rows[order], flag_columns[order]
    is_shared = np.isin(flag_columns, shared_columns)
    cell_rows = np.concatenate([*[np.arange(num_rows)] * len(bins), rows[is_shared]])
    used_shared_columns, cells = np.unique(
        np.concatenate([*bins, flag_columns[is_shared]]), return_inverse=True
    )
    columns, starts, counts = np.unique(
        flag_columns, return_index=True, return_counts=True
    )
    is_dense = counts * _BITS_PER_ROW_NUMBER > num_rows
    spans = zip(
        columns[is_dense].tolist(), starts[is_dense], (starts + counts)[is_dense]
    )
    return Block(
        number=block_id,
        target=target,
        bins=downcast_counts(bins),
        shared=used_shared_columns.astype(np.int64),
        cells=downcast_counts(cells)[np.argsort(cell_rows, kind="stable")],
        lengths=downcast_counts(np.bincount(cell_rows)),
        own=(
            downcast_counts(rows[~is_shared]),
            downcast_counts(flag_columns[~is_shared]),
        ),
        bits={
            column: _to_bitmap(rows[start:end], num_rows)
            for column, start, end in spans
        },
        columns=columns[~is_dense].astype(np.int64),
        starts=np.append(0, np.cumsum(counts[~is_dense])),
        rows=downcast_counts(rows[np.repeat(~is_dense, counts)]),
        nodes={},
    )


def make_split_mask_lookup(block: Block, bounds: Sequence[int]) -> SplitMaskLookup:
    """Return an LRU-cached lookup of the block's split masks. Column -1 sends no row to the right."""
    num_rows = len(block.target)

    @lru_cache(_MASK_CACHE_SIZE)
    def get_split_mask(column: int) -> np.ndarray:
        if column in block.bits:
            return block.bits[column]
        if 0 <= column < bounds[-1]:
            return np.packbits(
                block.bins[sum(column >= high for high in bounds[1:])] > column
            )
        start, end = block.starts[block.columns.searchsorted((column, column + 1))]
        return _to_bitmap(block.rows[start:end], num_rows)

    return get_split_mask


def sample_bootstrap_weights(block: Block, seed: int | None, tree: int) -> np.ndarray:
    """Return each row's count in a tree's Poisson bootstrap sample, or all ones if there is no seed."""
    if seed is None:
        return np.ones(len(block.target), np.uint8)
    # Each 64-bit word from the generator provides four 16-bit draws.
    words = np.random.PCG64([seed % 2**64, tree, block.number]).random_raw(
        len(block.target) // 4 + 1
    )
    return take_unchecked(
        _poisson_lookup_table(),
        words.astype("<u8", copy=False).view("<u2")[: len(block.target)],
    )


def init_tree(weight: float, total: float) -> Tree:
    """Create a tree with only an open root node."""
    root = {"column": -1, "left": 0, "weight": float(weight), "total": float(total)}
    return Tree(
        levels=[0, 1], **{name: np.array([value]) for name, value in root.items()}
    )


def route_rows(
    block: Block,
    tree: Tree,
    get_split_mask: SplitMaskLookup,
    cached: tuple | None = None,
) -> np.ndarray:
    """Return each row's deepest node, starting from the root or from a ``cached`` (level, nodes) pair."""
    num_rows = len(block.target)
    level, nodes = cached or _route_top_levels(num_rows, tree, get_split_mask)
    nodes = nodes.astype(np.intp, copy=False)
    if levels := list(pairwise(tree.levels[level:-1])):
        byte_offsets = np.arange(num_rows) >> 3
        bit_masks = np.tile(128 >> np.arange(8, dtype=np.uint8), num_rows // 8 + 1)[
            :num_rows
        ]
        for start, end in levels:
            split_columns, mask_indices = np.unique(
                np.append(-1, tree.column[start:end]), return_inverse=True
            )
            masks = np.concatenate([*map(get_split_mask, split_columns.tolist())])
            mask_offsets = np.zeros(end, np.intp)
            mask_offsets[start:] = mask_indices[1:] * (len(masks) // len(split_columns))
            byte_indices = take_unchecked(mask_offsets, nodes)
            byte_indices += byte_offsets
            nodes = take_unchecked(tree.left, nodes)
            nodes += (take_unchecked(masks, byte_indices) & bit_masks) > 0
    return nodes


def compute_shared_stats(
    block: Block, tree: Tree, nodes: np.ndarray, weights: np.ndarray
) -> SplitStats:
    """Aggregate a block's shared columns, treating only the root or each latest split's smaller child as open."""
    if len(tree.left) == 1:
        num_nodes, keys = 1, block.cells.astype(np.intp)
        weight = weights.repeat(block.lengths)
        total = (weights * block.target).repeat(block.lengths)
    else:
        smaller_children = _smaller_children(tree)
        is_aggregated = np.zeros(len(tree.left), bool)
        num_nodes, is_aggregated[smaller_children] = len(smaller_children), True
        rows = np.flatnonzero(take_unchecked(is_aggregated, nodes) & (weights > 0))
        lengths = take_unchecked(block.lengths, rows).astype(np.intp)
        weight = take_unchecked(weights, rows).astype(float)
        cell_rows = np.arange(len(rows)).repeat(lengths)
        indices = take_unchecked(
            take_unchecked(_row_ends(block), rows) - lengths.cumsum(), cell_rows
        )
        indices += np.arange(len(indices))
        keys = np.multiply(
            take_unchecked(block.cells, indices), num_nodes, dtype=np.intp
        )
        keys += take_unchecked(
            (take_unchecked(nodes, rows) - tree.levels[-2]) >> 1, cell_rows
        )
        weight, total = take_unchecked(weight, cell_rows), take_unchecked(
            weight * take_unchecked(block.target, rows), cell_rows
        )
    keys, weight, total = _sum_by_key(keys, weight, total)
    indices = keys // num_nodes
    return (
        downcast_counts(
            keys + (take_unchecked(block.shared, indices) - indices) * num_nodes
        ),
        downcast_counts(weight),
        total,
    )


def find_local_splits(
    block: Block, tree: Tree, nodes: np.ndarray, weights: np.ndarray, least: float
) -> SplitStats:
    """Find each open node's best split among the columns that occur only in this block."""
    (start, end), (rows, columns) = tree.levels[-2:], block.own
    cell_nodes = take_unchecked(nodes, rows)
    weight = take_unchecked(weights, rows)
    is_active = (cell_nodes >= start) & (weight > 0)
    if least > 1:
        # A column below the minimum leaf weight across all open nodes is also below it in each one.
        run_ids = np.cumsum(np.diff(columns, prepend=columns[:1]) > 0)
        is_active &= (np.bincount(run_ids, weight * is_active) >= least).take(run_ids)
    cells = np.flatnonzero(is_active)
    keys = columns.take(cells).astype(np.int64) * (end - start) + (
        cell_nodes.take(cells) - start
    )
    weight = weight.take(cells)
    stats = _sum_by_key(keys, weight, weight * block.target.take(rows.take(cells)))
    return _take_stats(stats, _select_best_splits(tree, stats, least))


def choose_splits(
    tree: Tree,
    parents: SplitStats | None,
    pieces: Sequence[tuple[SplitStats, SplitStats]],
    bounds: Sequence[int],
    least: float,
) -> tuple[SplitStats, SplitStats]:
    """Return each splittable open node's best split with its right-child statistics, and the next level's ``parents``.

    ``pieces`` holds each block's results from ``compute_shared_stats`` and ``find_local_splits``.
    ``parents`` is None for the root, and ``least`` is the minimum leaf weight.
    """
    start = tree.levels[-2]
    num_nodes = tree.levels[-1] - tree.levels[-2]
    shared_stats, local_splits = map(_concat_stats, zip(*pieces))
    node_stats = (
        _sum_by_key(*shared_stats)
        if parents is None
        else _derive_child_stats(tree, parents, shared_stats)
    )
    keys, (_, weight, total) = node_stats[0], (
        candidates := _concat_stats([node_stats, local_splits])
    )
    for low, high in pairwise(bounds):
        bin_slice = slice(*keys.searchsorted([low * num_nodes, high * num_nodes]))
        for sums, node_sums in ((weight, tree.weight), (total, tree.total)):
            histogram = np.zeros((high - low, num_nodes))
            histogram.put(keys[bin_slice] - low * num_nodes, sums[bin_slice])
            sums[bin_slice] = (node_sums[start:] - histogram.cumsum(axis=0)).take(
                keys[bin_slice] - low * num_nodes
            )
    splits = _take_stats(candidates, _select_best_splits(tree, candidates, least))
    num_splits = len(splits[0])
    split_index_by_node = np.full(num_nodes, -1)
    columns = keys // num_nodes
    split_index_by_node[splits[0] % num_nodes] = np.arange(num_splits)
    split_indices = split_index_by_node.take(keys - columns * num_nodes)
    # A binary feature below the minimum leaf weight here is also below it in every descendant.
    is_needed = (split_indices >= 0) & (
        (columns < bounds[-1]) | (node_stats[1] >= least)
    )
    keys, weight, total = _take_stats(
        (columns * num_splits + split_indices, *node_stats[1:]),
        np.flatnonzero(is_needed),
    )
    return splits, (downcast_counts(keys), downcast_counts(weight), total)


def with_level(tree: Tree, splits: SplitStats) -> Tree:
    """Return the tree extended by one level, with the children of ``splits`` as its open nodes."""
    (start, end), (keys, weight, total) = tree.levels[-2:], splits
    parents = start + keys % (end - start)
    children = end + np.arange(2 * len(keys))
    column = np.append(tree.column, np.full(len(children), -1))
    left = np.append(tree.left, children)
    column[parents], left[parents] = keys // (end - start), children[::2]
    weight, total = (
        np.append(
            node_sums, np.column_stack([node_sums[parents] - right_sums, right_sums])
        )
        for node_sums, right_sums in ((tree.weight, weight), (tree.total, total))
    )
    return Tree(
        levels=[*tree.levels, len(column)],
        column=column,
        left=left,
        weight=weight,
        total=total,
    )


def filter_by_keys(stats: SplitStats, keys: np.ndarray | None) -> SplitStats:
    """Filter statistics to the sorted ``keys``, or return them all if ``keys`` is None."""
    if keys is None:
        return stats
    return _take_stats(
        stats,
        np.flatnonzero(keys.take(keys.searchsorted(stats[0]), mode="clip") == stats[0]),
    )


def truncate_tree(tree: Tree, max_depth: int) -> Tree:
    """Truncate a tree to ``max_depth``. This equals training to that depth, as no split depends on its descendants."""
    levels = tree.levels[: max_depth + 2]
    start, end = levels[-2:]
    truncated = Tree(
        **{name: values[:end].copy() for name, values in vars(tree).items()}
        | {"levels": levels}
    )
    truncated.column[start:], truncated.left[start:] = -1, np.arange(start, end)
    return truncated


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in range. NumPy takes twice as long with bounds checking."""
    return values.take(indices, mode="wrap")


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _poisson_lookup_table() -> np.ndarray:
    runs = (
        bytes([k]) * (end - start)
        for k, (start, end) in enumerate(pairwise([0, *_POISSON_CDF_BOUNDS.tolist()]))
    )
    return np.frombuffer(b"".join(runs), np.uint8)


def _to_bitmap(rows: np.ndarray, num_rows: int) -> np.ndarray:
    mask = np.zeros(num_rows, bool)
    mask[rows] = True
    return np.packbits(mask)


def _row_ends(block: Block) -> np.ndarray:
    if not hasattr(block, "ends"):
        block.ends = block.lengths.astype(np.intp).cumsum()
    return block.ends


def _route_top_levels(
    num_rows: int, tree: Tree, get_split_mask: SplitMaskLookup
) -> tuple[int, np.ndarray]:
    """Route rows through the top levels using bitmaps; return the level reached and each row's node."""
    num_levels = min(len(tree.levels) - 2, _TOP_LEVELS)
    node_masks, path_bits, node_by_path = (
        {0: ~get_split_mask(-1)},
        np.zeros(num_rows, np.uint8),
        [0],
    )
    columns, left_children = (
        values[: tree.levels[num_levels + 1]].tolist()
        for values in (tree.column, tree.left)
    )
    for _ in range(num_levels):
        level_right_mask = get_split_mask(-1).copy()
        parent_masks = node_masks
        node_masks = {}
        for node, row_mask in parent_masks.items():
            if columns[node] >= 0:
                right_mask = row_mask & get_split_mask(columns[node])
                node_masks[left_children[node]], node_masks[left_children[node] + 1] = (
                    row_mask ^ right_mask,
                    right_mask,
                )
                level_right_mask |= right_mask
        path_bits += path_bits + np.unpackbits(level_right_mask, count=num_rows)
        node_by_path = [
            left_children[node] + side
            for node in node_by_path
            for side in (0, columns[node] >= 0)
        ]
    return num_levels, take_unchecked(np.array(node_by_path), path_bits)


def _smaller_children(tree: Tree) -> np.ndarray:
    start, end = tree.levels[-2:]
    return np.arange(start, end, 2) + (
        tree.weight[start + 1 :: 2] < tree.weight[start::2]
    )


def _derive_child_stats(
    tree: Tree, parents: SplitStats, smaller_stats: SplitStats
) -> SplitStats:
    """Derive statistics for all open nodes by subtracting the smaller children's per-block sums from their parents'."""
    keys = parents[0].astype(np.int64)
    smaller_sides = (_smaller_children(tree) - tree.levels[-2]) % 2
    smaller_stats = filter_by_keys(smaller_stats, keys)
    parent_indices = keys.searchsorted(smaller_stats[0])
    smaller_indices = 2 * np.arange(len(keys)) + smaller_sides.take(
        keys % len(smaller_sides)
    )
    weight, total = np.empty((2, 2 * len(keys)))
    for child_sums, parent_sums, partial_sums in zip(
        (weight, total), parents[1:], smaller_stats[1:]
    ):
        smaller_sums = np.bincount(parent_indices, partial_sums, len(keys))
        child_sums[smaller_indices], child_sums[smaller_indices ^ 1] = (
            smaller_sums,
            parent_sums - smaller_sums,
        )
    return _take_stats(
        (np.column_stack([2 * keys, 2 * keys + 1]).ravel(), weight, total),
        np.flatnonzero(weight > 0),
    )


def _concat_stats(parts: Sequence[SplitStats]) -> SplitStats:
    keys, weight, total = map(np.concatenate, zip(*parts))
    return keys.astype(np.int64, copy=False), weight.astype(float, copy=False), total


def _take_stats(stats: SplitStats, indices: np.ndarray) -> SplitStats:
    return tuple(take_unchecked(values, indices) for values in stats)


def _sum_by_key(keys: np.ndarray, weight: np.ndarray, total: np.ndarray) -> SplitStats:
    if keys.max(initial=0) <= _DENSE_KEYS_PER_CELL * len(keys):
        weight = np.bincount(keys, weight)
        unique_keys = np.flatnonzero(weight > 0)
        return unique_keys, weight[unique_keys], np.bincount(keys, total)[unique_keys]
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, weight), np.bincount(inverse, total)


def _select_best_splits(tree: Tree, candidates: SplitStats, least: float) -> np.ndarray:
    """Return the index of the candidate that most reduces each node's squared error; ties go to the lowest column."""
    (start, end), (keys, weight, total) = tree.levels[-2:], candidates
    nodes = start + keys % (end - start)
    valid_indices = np.flatnonzero(
        (weight >= least) & (tree.weight[nodes] - weight >= least)
    )
    nodes = nodes[valid_indices]
    weight = weight[valid_indices]
    total = total[valid_indices]
    left_weight = tree.weight[nodes] - weight
    mean_diff = total / weight - (tree.total[nodes] - total) / left_weight
    gain = (
        mean_diff**2
        * (weight * left_weight)
        * (np.abs(mean_diff) > _ROUNDING_TOLERANCE * np.abs(total / weight))
    )
    max_gain = np.zeros(end)
    np.maximum.at(max_gain, nodes, gain)
    best_indices = np.flatnonzero(
        (gain > 0) & (gain >= max_gain[nodes] * (1 - _ROUNDING_TOLERANCE))
    )
    best_indices = best_indices[np.argsort(keys[valid_indices[best_indices]])]
    return valid_indices[
        best_indices[np.unique(nodes[best_indices], return_index=True)[1]]
    ]
