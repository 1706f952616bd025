"""Feature engineering for cleaned postings: scaled numerics, one-hot categories and skill indicators.

Categories and skills are both named binary features, so a posting is represented by two numeric values
and the names of its active features. The feature index grows with the data and stays distributed.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize, materialize_as_table
from wagelens.distributed.ordered import with_row_number
from wagelens.distributed.quantiles import quantiles
from wagelens.functions.companies import SIZES
from wagelens.functions.hashing import SEED, deterministic_randint
from wagelens.functions.skills import FEATURE_PREFIX, SKILL_FEATURES
from wagelens.operators.cleaning import filter_salaried
from wagelens.sources.tables import create_local_dataframe

LABEL = "salary_avg"
NUMERIC_COLUMNS = ("experience_years", "skills_count")
CATEGORICAL_COLUMNS = ("standardized_title", "standardized_location", "company_size")
INPUT_COLUMNS = (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, "skills")
POSTING_KEY = ("posting_id",)
MODEL_COLUMNS = (*POSTING_KEY, LABEL, *INPUT_COLUMNS)
MISSING_CATEGORY = "missing"
TEST_PERCENT = 20

_CATEGORY_FEATURE_EXPRS = {
    c: f"concat('{c}_', coalesce({c}, '{MISSING_CATEGORY}'))"
    for c in CATEGORICAL_COLUMNS
}
ACTIVE_CATEGORY_FEATURES = f"array({', '.join(_CATEGORY_FEATURE_EXPRS.values())})"
ACTIVE_FEATURES = f"concat({ACTIVE_CATEGORY_FEATURES}, {SKILL_FEATURES})"


@dataclass(frozen=True)
class ScalerStats:
    """Imputation and scaling statistics for a numeric column; all None if the column had no values."""

    median: float | None = None
    mean: float | None = None
    deviation: float | None = None

    def filled(self, column: str) -> str:
        """Return a SQL expression that imputes nulls with the median."""
        return f"coalesce(double({column}), {_double_literal(self.median)})"

    def standardized(self, column: str) -> str:
        """Return a SQL expression for the imputed column's z-score; a zero standard deviation is treated as 1."""
        return f"({self.filled(column)} - {_double_literal(self.mean)}) / {_double_literal(self.deviation or 1.0)}"


def with_train_test_split(
    postings: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add a ``subset`` column of 'train' or 'test', assigned deterministically by posting id."""
    is_test = (
        deterministic_randint("split", 100, "posting_id", seed=seed) < test_percent
    )
    return postings.withColumn("subset", F.when(is_test, "test").otherwise("train"))


def select_model_inputs(cleaned: DataFrame) -> DataFrame:
    """Select the id, label, input and subset columns of postings that have a salary."""
    return with_train_test_split(filter_salaried(cleaned).select(*MODEL_COLUMNS))


def learn_scales(
    training: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> dict[str, ScalerStats]:
    """Compute each column's exact median, and its mean and population standard deviation after median imputation."""
    unpivoted = training.select(*(F.col(c).cast("double") for c in columns)).unpivot(
        [], None, "name", "value"
    )
    counts = materialize(
        unpivoted.groupBy("name", "value").agg(F.count("*").alias("weight"))
    )
    medians = quantiles(counts.filter("value IS NOT NULL"), ["name"], median=0.5)
    # Broadcast the medians (one per column). Moments are taken about the median, so imputed values contribute zero.
    moments = (
        counts.join(F.broadcast(medians), "name")
        .groupBy("name", "median")
        .agg(
            F.expr("sum(weight * (value - median)) / sum(weight)"),
            F.expr("sum(weight * pow(value - median, 2)) / sum(weight)"),
        )
    )
    scalers = {
        name: ScalerStats(
            median,
            median + first_moment,
            math.sqrt(max(second_moment - first_moment**2, 0.0)),
        )
        for name, median, first_moment, second_moment in moments.collect()
    }
    return {column: scalers.get(column, ScalerStats()) for column in columns}


def impute_and_scale(cleaned: DataFrame) -> DataFrame:
    """Impute and standardise all postings using statistics fitted only on those with a salary."""
    postings = materialize(
        cleaned.select("posting_id", LABEL, "location", "stated_years", "skills_count")
    )
    years_scaler, skills_scaler = learn_scales(
        filter_salaried(postings), ["stated_years", "skills_count"]
    ).values()
    return postings.selectExpr(
        "posting_id",
        f"coalesce(location, '{MISSING_CATEGORY}') AS location_filled",
        f"{years_scaler.filled('stated_years')} AS years_filled",
        f"{years_scaler.standardized('stated_years')} AS years_z",
        f"{skills_scaler.standardized('skills_count')} AS skills_z",
    )


def feature_names(training: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return each distinct ``feature`` with the index of its ``block`` in the feature vector.

    Categories come from the training rows; skills come from all cleaned postings.
    """
    block_ids = {
        name: index
        for index, name in enumerate((*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, "skills"))
    }
    static_features = [(block_ids[name], name) for name in NUMERIC_COLUMNS]
    static_features += [
        (block_ids["company_size"], f"company_size_{size}") for size in SIZES
    ]
    stack_args = ", ".join(
        f"{block_ids[name]}, {expr}" for name, expr in _CATEGORY_FEATURE_EXPRS.items()
    )
    # Deduplicate skills first so that each feature name is computed once rather than per posting.
    skills = (
        cleaned.selectExpr("explode(skills) AS skill")
        .distinct()
        .selectExpr("array(skill) AS skills")
    )
    return (
        create_local_dataframe(
            cleaned.sparkSession, static_features, "block int, feature string"
        )
        .union(training.selectExpr(f"stack({len(CATEGORICAL_COLUMNS)}, {stack_args})"))
        .union(
            skills.selectExpr(str(block_ids["skills"]), f"explode({SKILL_FEATURES})")
        )
        .distinct()
    )


def slot_table(training: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Map every feature from ``feature_names`` to its vector index."""
    return assign_feature_indices(feature_names(training, cleaned))


def assign_feature_indices(features: DataFrame) -> DataFrame:
    """Assign each feature a zero-based ``slot``, ordered by block and then by name in code point order."""
    numbered = with_row_number(features, [], ["block", "feature"], "position")
    return numbered.selectExpr("int(position - 1) AS slot", "feature")


def build_feature_vectors(
    postings: DataFrame, feature_index: DataFrame, scalers: Mapping[str, ScalerStats]
) -> DataFrame:
    """Return each posting's sparse vector as two z-scores and the indices of its active binary features."""
    experience_z, skills_z = (
        scalers[name].standardized(name) for name in NUMERIC_COLUMNS
    )
    exploded = postings.selectExpr(
        "posting_id",
        *NUMERIC_COLUMNS,
        f"posexplode({ACTIVE_FEATURES}) AS (index, feature)",
    )
    vectors = (
        lookup_join(exploded, feature_index, ["feature"])
        .groupBy("posting_id", *NUMERIC_COLUMNS)
        .agg(
            *(
                F.expr(f"max(if(index = {index}, slot, NULL)) AS {name}_slot")
                for index, name in enumerate(("title", "location", "size"))
            ),
            F.expr(
                f"sort_array(collect_list(if(index >= {len(CATEGORICAL_COLUMNS)}, slot, NULL))) AS skill_slots"
            ),
        )
    )
    return vectors.selectExpr(
        "posting_id",
        f"{feature_index.count()} AS vector_size",
        f"{experience_z} AS experience_z",
        f"{skills_z} AS skills_z",
        "title_slot",
        "location_slot",
        "size_slot",
        "skill_slots",
    )


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder: numeric scalers and a materialized index of ``size`` features."""

    scales: Mapping[str, ScalerStats]
    slots: DataFrame
    size: int

    @classmethod
    def of(
        cls, scalers: Mapping[str, ScalerStats], feature_index: DataFrame
    ) -> "Encoder":
        """Create an encoder from a feature index in which the numeric features come first."""
        feature_index = materialize_as_table(feature_index)
        return cls(scalers, feature_index, feature_index.count())

    def numbers(self) -> Column:
        """Return the imputed and standardised numeric features that form the start of the vector."""
        return F.array(
            *(
                F.expr(f"coalesce({self.scales[name].standardized(name)}, 0D)")
                for name in NUMERIC_COLUMNS
            )
        )

    def encode(
        self, postings: DataFrame, key: Sequence[str] = POSTING_KEY
    ) -> DataFrame:
        """Add ``unknown_skills`` and the sparse vector ``features`` to rows with a unique ``key``.

        Unseen categories and skills are omitted from the vector.
        """
        exploded = postings.selectExpr(
            *key,
            "struct(*) AS row",
            f"posexplode({ACTIVE_FEATURES}) AS (index, feature)",
        )
        indexed = lookup_join(
            exploded.selectExpr(*key, "if(index = 0, row, NULL) AS row", "feature"),
            self.slots,
            ["feature"],
        )
        aggregated = indexed.groupBy(*key).agg(
            F.any_value("row", True).alias("row"),
            F.sort_array(F.collect_list("slot")).alias("_set"),
            F.expr(
                f"int(count_if(slot IS NULL AND startswith(feature, '{FEATURE_PREFIX}'))) AS _unknown"
            ),
        )
        indices = F.concat(F.lit(list(range(len(NUMERIC_COLUMNS)))), "_set")
        values = F.concat(self.numbers(), F.array_repeat(F.lit(1.0), F.size("_set")))
        new_columns = {
            "unknown_skills": F.col("_unknown"),
            "features": _sparse_vector(self.size, indices, values),
        }
        return (
            aggregated.select("row.*", "_set", "_unknown")
            .withColumns(new_columns)
            .drop("_set", "_unknown")
        )

    def by_feature(
        self, indices: Iterable[int], values: Iterable[float], column: str
    ) -> DataFrame:
        """Return every ``feature`` with the fitted model's value for its index in ``column``, defaulting to 0."""
        values_df = create_local_dataframe(
            self.slots.sparkSession,
            zip(indices, values, strict=True),
            f"slot int, {column} double",
        )
        return (
            lookup_join(self.slots, values_df, ["slot"])
            .select("feature", column)
            .fillna(0.0)
        )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via a JSON round trip, since MLlib has no column function for it."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"{value!r}D"
