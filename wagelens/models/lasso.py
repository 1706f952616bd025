"""Lasso regression that estimates the salary effect of each title, location and skill in dollars."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize, materialize_as_table
from wagelens.models.features import (
    LABEL,
    NUMERIC_COLUMNS,
    ACTIVE_FEATURES,
    Encoder,
    feature_names,
    learn_scales,
    assign_feature_indices,
)
from wagelens.operators.cleaning import filter_salaried
from wagelens.sources.tables import create_local_dataframe

PENALTY = 100.0
INTERCEPT = "(intercept)"

_COEFFICIENT_SCHEMA = "feature string, coefficient double"
_IS_LASSO_FEATURE = "NOT startswith(feature, 'company_size_')"
_SCREENING_RATIO = 0.5


def fit_lasso(cleaned: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Minimise half the mean squared error plus ``penalty`` times the L1 norm of the coefficients.

    Uses an active-set method. By the KKT conditions, a binary feature's coefficient stays at 0 unless
    its absolute gradient (its postings' residual sum over the training row count) exceeds ``penalty``.
    Only features near or above that threshold are fitted, and the fit is repeated until no excluded
    feature exceeds it. The result matches a fit on all features, but the active set, which stays
    distributed, is far smaller. The synthetic company size is excluded.
    """
    spark = cleaned.sparkSession
    postings = materialize(cleaned)
    training = filter_salaried(postings)
    [(row_count, mean_salary)] = training.agg(F.count("*"), F.avg(LABEL)).collect()
    if not row_count:
        return create_local_dataframe(spark, [], _COEFFICIENT_SCHEMA)
    scalers = learn_scales(training)
    regression = LinearRegression(
        labelCol=LABEL,
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=2_000,
        tol=1e-10,
    )
    all_features = materialize_as_table(
        feature_names(training, postings).filter(_IS_LASSO_FEATURE)
    )

    def screen_features(predictions: DataFrame) -> DataFrame:
        residuals = predictions.selectExpr(
            f"explode({ACTIVE_FEATURES}) AS feature",
            f"{LABEL} - prediction AS residual",
        )
        gradients = residuals.groupBy("feature").agg(
            (F.abs(F.sum("residual")) / row_count).alias("pull")
        )
        return all_features.join(
            gradients.filter(F.col("pull") > penalty * _SCREENING_RATIO), "feature"
        )

    active_set = all_features.filter(F.col("feature").isin(*NUMERIC_COLUMNS))
    candidates = screen_features(training.withColumn("prediction", F.lit(mean_salary)))
    while True:
        active_set = materialize_as_table(
            active_set.unionByName(candidates.drop("pull"))
        )
        encoder = Encoder.of(scalers, assign_feature_indices(active_set))
        encoded = materialize(encoder.encode(training))
        model = regression.fit(encoded)
        candidates = materialize_as_table(
            screen_features(model.transform(encoded)).join(
                active_set, "feature", "left_anti"
            )
        )
        if candidates.filter(F.col("pull") > penalty).isEmpty():
            break

    coefficients = encoder.by_feature(
        range(encoder.size), model.coefficients.toArray().tolist(), "coefficient"
    )
    intercept = create_local_dataframe(
        spark, [(INTERCEPT, model.intercept)], _COEFFICIENT_SCHEMA
    )
    return (
        all_features.select("feature")
        .join(coefficients, "feature", "left")
        .fillna(0.0)
        .union(intercept)
    )
