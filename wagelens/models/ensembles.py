"""Fits MLlib's tree ensembles on a sparse matrix. The results are ordinary MLlib models."""

import json
import posixpath
import time
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)

from wagelens.distributed.lineage import new_scratch_dir
from wagelens.models.growing import SparseMatrix
from wagelens.models.splits import Tree
from wagelens.sources import storage
from wagelens.sources.tables import create_local_dataframe


def grow_forest(
    estimator: RandomForestRegressor, matrix: SparseMatrix, ready: Sequence[Tree] = ()
) -> list[Tree]:
    """The estimator's trees; see ``SparseMatrix.grow_forest`` for those that are ``ready``."""
    least = estimator.getMinInstancesPerNode(), estimator.getMinWeightFractionPerNode()
    return matrix.grow_forest(
        estimator.getNumTrees(),
        estimator.getMaxDepth(),
        *least,
        estimator.getSeed(),
        ready,
    )


def fit_ensemble(
    estimator: RandomForestRegressor | GBTRegressor,
    matrix: SparseMatrix,
    slots: int,
    ready: Sequence[Tree] = (),
) -> RandomForestRegressionModel | GBTRegressionModel:
    """Grow the estimator's trees. MLlib takes finished trees from Python only as the files of a saved model."""
    spark = matrix.packed.sparkSession
    depth = estimator.getMaxDepth()
    if isinstance(estimator, GBTRegressor):
        kind = GBTRegressionModel
        step = estimator.getStepSize()
        trees = matrix.grow_stages(estimator.getMaxIter(), depth, 2 * step)
        # MLlib's later stages hold twice the residual.
        scales, weights = ([1.0, *[later] * (len(trees) - 1)] for later in (2.0, step))
    else:
        kind, trees = RandomForestRegressionModel, grow_forest(estimator, matrix, ready)
        scales = weights = [1.0] * len(trees)

    def described(name: str, uid: str, params: dict, **more: int) -> str:
        version = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "defaultParamMap": {},
        }
        named = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": uid,
            "paramMap": params,
        }
        return json.dumps(named | version | more)

    folder = new_scratch_dir(spark, "ensemble")
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = described(
        kind.__name__, estimator.uid, params, numFeatures=slots, numTrees=len(trees)
    )
    storage.write_text(
        spark, posixpath.join(folder, "metadata", "part-00000"), metadata
    )
    members = (
        (
            n,
            described(
                "DecisionTreeRegressionModel",
                f"{estimator.uid}_{n}",
                {"maxDepth": depth},
            ),
            weight,
        )
        for n, weight in enumerate(weights)
    )
    listed = create_local_dataframe(
        spark, members, "treeID int, metadata string, weights double"
    )
    listed.toDF("_1", "_2", "_3").coalesce(1).write.parquet(
        posixpath.join(folder, "treesMetadata")
    )
    nodes = pa.concat_tables(
        _build_node_table(n, tree, scales[n], matrix) for n, tree in enumerate(trees)
    )
    spark.createDataFrame(nodes).write.parquet(posixpath.join(folder, "data"))
    return kind.read().session(spark).load(folder)


def _build_node_table(
    number: int, tree: Tree, scale: float, matrix: SparseMatrix
) -> pa.Table:
    """A tree's rows in a saved model, with its targets multiplied by ``scale``."""
    size = len(tree.left)
    splits = tree.column >= 0
    bounds = matrix.bounds
    total = scale * tree.total
    squares = scale**2 * tree.squares
    right = tree.left + splits
    mean = total / tree.weight
    gain = (
        (mean[tree.left] - mean[right]) ** 2
        * tree.weight[tree.left]
        * tree.weight[right]
        / tree.weight**2
    )
    slot = (
        np.searchsorted(bounds, tree.column, "right")
        - 1
        + np.maximum(tree.column - bounds[-1], 0)
    )
    limits = np.concatenate(
        [*(np.append(edges, np.inf) for edges in matrix.edges), [0.5]]
    )
    thresholds = pa.ListArray.from_arrays(
        np.append(0, splits.cumsum()), limits.take(tree.column[splits], mode="clip")
    )
    sums = np.column_stack([tree.weight, total, squares]).ravel()
    nodes = _to_struct_array(
        id=np.arange(size, dtype=np.int32),
        prediction=mean,
        impurity=np.maximum(squares / tree.weight - mean**2, 0),
        impurityStats=pa.ListArray.from_arrays(3 * np.arange(size + 1), sums),
        rawCount=tree.weight.astype(np.int64),
        gain=np.where(splits, gain, -1.0),
        leftChild=np.where(splits, tree.left, -1).astype(np.int32),
        rightChild=np.where(splits, right, -1).astype(np.int32),
        split=_to_struct_array(
            featureIndex=slot.astype(np.int32),
            leftCategoriesOrThreshold=thresholds,
            numCategories=np.full(size, -1, np.int32),
        ),
    )
    return pa.table({"treeID": np.full(size, number, np.int32), "nodeData": nodes})


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
