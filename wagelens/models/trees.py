"""The two salary models: a random forest and gradient-boosted trees, as MLlib models trained on sparse rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.workers import map_concurrently, run_concurrently
from wagelens.functions.hashing import SEED
from wagelens.models.ensembles import fit_ensemble
from wagelens.models.features import (
    LABEL,
    MODEL_COLUMNS,
    NUMERIC_COLUMNS,
    POSTING_KEY,
    ACTIVE_FEATURES,
    Encoder,
)
from wagelens.models.growing import MAX_BINS, SparseMatrix
from wagelens.models.preparation import FeaturePreparation, FeaturePreparationModel
from wagelens.models.splits import Tree
from wagelens.models.vectors import build_feature_vector

FOREST = "random_forest"
BOOSTING = "gradient_boosting"
MODEL_NAMES = (FOREST, BOOSTING)

# Each task holds one block of rows. Block counts are chosen so that task waves fill typical core counts evenly.
MIN_BLOCK_ROWS = 25_000
MAX_BLOCK_ROWS = 150_000
_TREES_PER_BATCH = 12
# A location with more than this fraction of a block's rows is spread across all blocks to avoid skew.
_TOWN_SHARE = 0.05
# Beyond this depth, node IDs are cached with reliable checkpoints instead of recomputed from the root on each pass.
_MAX_UNCACHED_DEPTH = 10


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of both models. Every feature is eligible at every split, however rare."""

    trees: int = 100
    forest_depth: int = 10
    min_leaf_rows: int = 1
    min_leaf_share: float = 0.0
    boosting_depth: int = 3
    learning_rate: float = 0.1
    seed: int = SEED

    def estimator(self, name: str) -> Estimator:
        """Build the unfitted regressor for the named model."""
        common_params = {"labelCol": LABEL, "maxBins": MAX_BINS, "seed": self.seed}
        if name == FOREST:
            return RandomForestRegressor(
                numTrees=self.trees,
                maxDepth=self.forest_depth,
                minInstancesPerNode=self.min_leaf_rows,
                minWeightFractionPerNode=self.min_leaf_share,
                cacheNodeIds=self.forest_depth > _MAX_UNCACHED_DEPTH,
                featureSubsetStrategy="all",
                **common_params,
            )
        if name == BOOSTING:
            # MLlib fits each stage to twice the residual, so halve the step size to get the configured learning rate.
            step_size = self.learning_rate / 2
            return GBTRegressor(
                maxIter=self.trees,
                maxDepth=self.boosting_depth,
                stepSize=step_size,
                **common_params,
            )
        raise ValueError(
            f"unknown model {name!r}; choose from {', '.join(MODEL_NAMES)}"
        )


@dataclass(frozen=True)
class SalaryModel:
    """A ``PipelineModel`` that prepares features from cleaned postings and predicts their salaries."""

    name: str
    pipeline: PipelineModel

    @property
    def encoder(self) -> Encoder:
        return self.pipeline.stages[0].encoder

    @property
    def regressor(self) -> RandomForestRegressionModel | GBTRegressionModel:
        return self.pipeline.stages[1]

    @cached_property
    def vector(self) -> Column:
        """The feature vector expression, with binary features limited to those the trees split on."""
        return build_feature_vector(
            self.encoder, self.regressor.featureImportances.indices.tolist()
        )

    def predict(self, postings: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Add a ``prediction`` to every row. Unseen categories and skills are ignored.

        By default, rows are scored without a shuffle. Passing a unique ``key`` shuffles by it but avoids the Python UDF.
        """
        vectors = (
            self.encoder.encode(postings, key)
            if key
            else postings.withColumn("features", self.vector)
        )
        return self.regressor.transform(vectors).select(*postings.columns, "prediction")

    def importances(self) -> DataFrame:
        """Return each ``feature``'s share of the total error reduction, or 0 if no split uses it."""
        importances = self.regressor.featureImportances
        return self.encoder.by_feature(
            importances.indices.tolist(), importances.values.tolist(), "importance"
        )


@dataclass(frozen=True)
class TrainingSet:
    """A fitted feature preparation model and a materialised training matrix, reusable across fits."""

    preparation: FeaturePreparationModel
    matrix: SparseMatrix

    @classmethod
    def of(
        cls, training: DataFrame, cleaned_postings: DataFrame | None = None
    ) -> "TrainingSet | None":
        """Build the training set for ``fit_models``, or return None if ``training`` is empty."""
        if not (num_rows := training.count()):
            return None
        training = vocabulary_rows = training.select(*MODEL_COLUMNS)
        if cleaned_postings is not None:
            vocabulary_rows = training.unionByName(
                cleaned_postings.select("skills"), allowMissingColumns=True
            )
        num_blocks = _block_count(num_rows)
        preparation, rows_with_block = run_concurrently(
            training.sparkSession,
            lambda: FeaturePreparation().fit(vocabulary_rows),
            lambda: _with_block(training, num_rows, num_blocks),
        )
        encoder = preparation.encoder
        flag_lookup = encoder.slots.selectExpr(
            "feature AS name", f"slot - {len(NUMERIC_COLUMNS)} AS flag"
        ).filter("flag >= 0")
        rows = rows_with_block.select(
            "block",
            F.col(*POSTING_KEY).alias("id"),
            F.col(LABEL).cast("double").alias("target"),
            encoder.numbers().alias("numbers"),
            F.expr(ACTIVE_FEATURES).alias("names"),
        )
        has_finite_target = F.assert_true(
            F.abs("target") < math.inf, f"every training row needs a finite {LABEL}"
        ).isNull()
        validated_rows = rows.withColumn(
            "target", F.when(has_finite_target, F.col("target"))
        )
        return cls(
            preparation, SparseMatrix.of(validated_rows, flag_lookup, num_blocks)
        )

    def fit(
        self, name: str, settings: TreeSettings, fitted_trees: Sequence[Tree] = ()
    ) -> SalaryModel:
        """Fit the named model. A forest reuses any ``fitted_trees`` from ``grow_forest``."""
        regressor = fit_ensemble(
            settings.estimator(name),
            self.matrix,
            self.preparation.encoder.size,
            fitted_trees,
        )
        return SalaryModel(name, PipelineModel([self.preparation, regressor]))


def fit_models(
    training: DataFrame,
    names: Sequence[str] = MODEL_NAMES,
    settings: TreeSettings = TreeSettings(),
    cleaned_postings: DataFrame | None = None,
) -> list[SalaryModel]:
    """Fit the named models concurrently on a shared matrix; return an empty list if ``training`` is empty.

    There is a feature for each category in ``training`` and each skill in ``cleaned_postings``, which defaults
    to ``training``. Both are read several times, so pass rows of a stored or materialised table.
    """
    training_set = TrainingSet.of(training, cleaned_postings)
    return map_concurrently(
        training.sparkSession,
        lambda name: training_set.fit(name, settings),
        names if training_set else (),
    )


def _block_count(rows: int) -> int:
    """Return the number of blocks. Bootstrap samples are drawn per block, so this must depend only on the data."""
    return min(
        math.ceil(rows / MIN_BLOCK_ROWS),
        _TREES_PER_BATCH * math.ceil(rows / MAX_BLOCK_ROWS / _TREES_PER_BATCH),
    )


def _with_block(training: DataFrame, size: int, num_blocks: int) -> DataFrame:
    """Assign a ``block``, co-locating each infrequent location's rows so its feature is evaluated without a shuffle."""
    location_col = "standardized_location"
    skewed_locations = (
        training.groupBy(location_col)
        .count()
        .filter(F.col("count") > _TOWN_SHARE * size / num_blocks)
    )
    partition_hash = F.when(
        F.isnull("count") & F.isnotnull(location_col), F.xxhash64(location_col)
    ).otherwise(F.xxhash64(*POSTING_KEY))
    return lookup_join(training, skewed_locations, [location_col]).select(
        *training.columns, F.pmod(partition_hash, num_blocks).cast("int").alias("block")
    )
