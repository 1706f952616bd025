"""Decompose gradient-boosted tree predictions into exact Shapley values per input, in dollars.

When a feature is outside the coalition, a posting follows both branches of its splits, weighted by
training row counts (Lundberg, Erion and Lee, 2018). A leaf's contribution to each feature on its
path then depends only on which path conditions the posting satisfies. Each leaf is therefore
precomputed as a lookup table of at most eight rows, so tasks never enumerate feature subsets per posting.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.lineage import new_scratch_dir
from wagelens.distributed.workers import register_pickle_by_value
from wagelens.functions.skills import FEATURE_PREFIX
from wagelens.models.trees import SalaryModel

register_pickle_by_value(__name__)

# Maps each contribution column to the name prefix of its features.
FEATURE_GROUPS = {
    "title_part": "standardized_title_",
    "location_part": "standardized_location_",
    "size_part": "company_size_",
    "experience_part": "experience_years",
    "skills_count_part": "skills_count",
    "skills_part": FEATURE_PREFIX,
}
EXPLANATION_COLUMNS = ("prediction", "base_value", *FEATURE_GROUPS)


class Condition(NamedTuple):
    """A decision path's constraint on one feature slot: ``above < value <= up_to``.

    ``share`` is the product of the training row fractions that follow the path at its splits on that slot.
    """

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's weighted ``value`` and its path ``conditions``, keyed by feature slot."""

    value: float
    conditions: dict[int, Condition]


def explain_predictions(model: SalaryModel, postings: DataFrame) -> DataFrame:
    """Add the ``EXPLANATION_COLUMNS`` to every posting.

    ``base_value`` is the mean prediction over the training rows; adding the contributions gives ``prediction``.
    """
    leaves = list(read_leaves(postings.sparkSession, model.regressor))
    base_value = math.fsum(
        leaf.value * math.prod(cond.share for cond in leaf.conditions.values())
        for leaf in leaves
    )
    slots = sorted({slot for leaf in leaves for slot in leaf.conditions})
    slot_names = model.encoder.slots.filter(F.col("slot").isin(slots)).collect()
    slot_to_group = {
        slot: [*map(feature.startswith, FEATURE_GROUPS.values())].index(True)
        for slot, feature in slot_names
    }
    tables = [
        (leaf.conditions, build_shapley_table(leaf, slot_to_group)) for leaf in leaves
    ]

    def sum_contributions(indices: pa.Array, values: pa.Array) -> pa.Array:
        return _look_up_contributions(
            tables, _extract_dense_columns(slots, indices, values), len(indices)
        )

    vector = F.unwrap_udt("features")
    contributions = F.arrow_udf(
        sum_contributions, ", ".join(f"{name} double" for name in FEATURE_GROUPS)
    )(vector["indices"], vector["values"])
    scored = model.regressor.transform(
        postings.withColumn("features", model.vector)
    ).withColumn("_parts", contributions)
    return scored.select(
        *postings.columns,
        "prediction",
        F.lit(base_value).alias("base_value"),
        "_parts.*",
    )


def read_nodes(
    spark: SparkSession, regressor: GBTRegressionModel
) -> dict[tuple[int, int], Row]:
    """Return nodes keyed by (tree id, node id). MLlib exposes them to Python only through a saved model."""
    model_dir = new_scratch_dir(spark, "trees")
    regressor.save(model_dir)
    return {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{model_dir}/data").collect()
    }


def read_leaves(spark: SparkSession, regressor: GBTRegressionModel) -> Iterator[Leaf]:
    """Yield the leaves of every tree in the ensemble."""
    nodes = read_nodes(spark, regressor)

    def traverse(
        tree_id: int, node: Row, conditions: dict[int, Condition]
    ) -> Iterator[Leaf]:
        if node.leftChild < 0:
            yield Leaf(weights[tree_id] * node.prediction, conditions)
            return
        slot, [threshold] = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        lower, upper, share = conditions.get(slot, Condition())
        branches = (node.leftChild, lower, min(upper, threshold)), (
            node.rightChild,
            max(lower, threshold),
            upper,
        )
        for child_id, *bounds in branches:
            child_condition = Condition(
                *bounds, share * nodes[tree_id, child_id].rawCount / node.rawCount
            )
            yield from traverse(
                tree_id, nodes[tree_id, child_id], conditions | {slot: child_condition}
            )

    weights = regressor.treeWeights
    for tree_id in range(len(weights)):
        yield from traverse(tree_id, nodes[tree_id, 0], {})


def build_shapley_table(leaf: Leaf, slot_to_group: Mapping[int, int]) -> np.ndarray:
    """Tabulate a leaf's contribution to each feature group, indexed by a bitmask of satisfied conditions."""
    shares = {slot: condition.share for slot, condition in leaf.conditions.items()}
    num_slots = len(leaf.conditions)
    table = np.zeros((2**num_slots, len(FEATURE_GROUPS)))
    for row, bits in zip(table, product((0, 1), repeat=num_slots)):
        satisfied = dict(zip(shares, bits))
        for slot, coalition_size in product(shares, range(num_slots)):
            other_slots = [other for other in shares if other != slot]
            for coalition in combinations(other_slots, coalition_size):
                path_weight = math.prod(
                    satisfied[other] if other in coalition else shares[other]
                    for other in other_slots
                )
                marginal_contribution = (
                    leaf.value * path_weight * (satisfied[slot] - shares[slot])
                )
                row[slot_to_group[slot]] += marginal_contribution / (
                    num_slots * math.comb(num_slots - 1, coalition_size)
                )
    return table


def _extract_dense_columns(
    slots: list[int], indices: pa.ListArray, values: pa.ListArray
) -> dict[int, np.ndarray]:
    """Extract one dense column per slot from a batch of sparse vectors. ``slots`` must be sorted."""
    row_indices = np.repeat(np.arange(len(indices)), indices.value_lengths())
    flat_slots = indices.flatten().to_numpy()
    mask = np.isin(flat_slots, slots)
    columns = np.zeros((len(slots), len(indices)))
    columns[np.searchsorted(slots, flat_slots[mask]), row_indices[mask]] = (
        values.flatten().to_numpy()[mask]
    )
    return dict(zip(slots, columns))


def _look_up_contributions(
    tables: list[tuple[dict, np.ndarray]],
    columns: Mapping[int, np.ndarray],
    num_rows: int,
) -> pa.StructArray:
    contributions = np.zeros((num_rows, len(FEATURE_GROUPS)))
    for conditions, table in tables:
        bitmask = np.zeros(num_rows, np.intp)
        for slot, (lower, upper, _) in conditions.items():
            bitmask = 2 * bitmask + ((columns[slot] > lower) & (columns[slot] <= upper))
        contributions += table[bitmask]
    return pa.StructArray.from_arrays(list(contributions.T), list(FEATURE_GROUPS))
