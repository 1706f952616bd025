"""Evaluate salary models with holdout metrics, cross-validation and permutation importance."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize, materialize_as_table
from wagelens.distributed.ordered import with_row_number
from wagelens.distributed.workers import map_concurrently
from wagelens.functions.hashing import SEED, deterministic_randint
from wagelens.models.features import INPUT_COLUMNS, LABEL, MODEL_COLUMNS
from wagelens.models.trees import MODEL_NAMES, SalaryModel, TreeSettings, fit_models
from wagelens.operators.cleaning import filter_salaried
from wagelens.sources.tables import create_local_dataframe

NUM_FOLDS = 5


def error_metrics() -> list[Column]:
    """Return aggregate expressions for ``mae``, ``rmse`` and ``r2``. ``r2`` is null if all salaries are equal."""
    mse_expr = f"avg(pow(prediction - {LABEL}, 2))"
    return [
        F.expr(f"avg(abs(prediction - {LABEL})) AS mae"),
        F.expr(f"sqrt({mse_expr}) AS rmse"),
        F.expr(f"1 - try_divide({mse_expr}, var_pop({LABEL})) AS r2"),
    ]


def predict_per_model(
    models: Sequence[SalaryModel], postings: DataFrame, key_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per posting and ``model`` with its ``prediction``, or no rows if ``models`` is empty."""
    if not models:
        return postings.limit(0).selectExpr(
            "string(NULL) AS model", "*", "double(NULL) AS prediction"
        )
    if len(models) > 1 and not key_columns:
        return _predict_in_one_pass(models, postings)
    scored = (
        model.predict(postings, key_columns).select(
            F.lit(model.name).alias("model"), "*"
        )
        for model in models
    )
    return reduce(DataFrame.unionByName, scored)


def actual_and_predicted(
    models: Sequence[SalaryModel], cleaned: DataFrame
) -> DataFrame:
    """Return the actual and predicted salary of every salaried posting, per model."""
    scored = predict_per_model(models, filter_salaried(cleaned).select(*MODEL_COLUMNS))
    return scored.select("model", "posting_id", LABEL, "prediction")


def holdout_metrics(models: Sequence[SalaryModel], inputs: DataFrame) -> DataFrame:
    """Compute each model's test set metrics, plus the baseline MAE of predicting the training mean."""
    [(train_count, train_mean)] = (
        inputs.filter("subset = 'train'").agg(F.count("*"), F.avg(LABEL)).collect()
    )
    return (
        predict_per_model(models, inputs.filter("subset = 'test'"))
        .groupBy("model")
        .agg(
            (F.count("*") + train_count).alias("n_salaried"),
            F.lit(train_count).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"),
            *error_metrics(),
            F.avg(F.abs(F.col(LABEL) - F.lit(train_mean))).alias("baseline_mae"),
        )
    )


def overall_metrics(predictions: DataFrame) -> DataFrame:
    """Compute each model's metrics over all rows. ``scope`` is 'all' to show that training rows are included."""
    return predictions.groupBy("model").agg(
        F.lit("all").alias("scope"),
        F.count("*").alias("postings"),
        F.min(LABEL).alias("actual_min"),
        F.max(LABEL).alias("actual_max"),
        *error_metrics(),
    )


def baseline_metrics(cleaned: DataFrame) -> DataFrame:
    """Compute leave-one-out error metrics for the overall, title and title-location mean baselines."""
    title = "standardized_title"
    location = "standardized_location"
    postings = filter_salaried(materialize(cleaned.select(title, location, LABEL)))
    group_stats = materialize(
        postings.groupBy(title, location).agg(
            F.count("*").alias("n"), F.sum(LABEL).alias("pay")
        )
    )
    [(total_count, total_salary)] = group_stats.agg(F.sum("n"), F.sum("pay")).collect()
    title_stats = group_stats.groupBy(title).agg(
        F.sum("n").alias("title_n"), F.sum("pay").alias("title_pay")
    )

    def leave_one_out_mean(total: Column, count: Column) -> Column:
        return F.try_divide(total - F.col(LABEL), count - 1)

    overall_mean = leave_one_out_mean(F.lit(total_salary), F.lit(total_count))
    title_mean = F.coalesce(
        leave_one_out_mean(F.col("title_pay"), F.col("title_n")), overall_mean
    )
    title_location_mean = F.coalesce(
        leave_one_out_mean(F.col("pay"), F.col("n")), title_mean
    )
    baselines = {
        "overall_mean": overall_mean,
        "title_mean": title_mean,
        "title_location_mean": title_location_mean,
    }
    scored = lookup_join(
        lookup_join(postings, group_stats, [title, location]), title_stats, [title]
    ).withColumns(baselines)
    predictions = scored.unpivot(
        [LABEL], list(baselines), "model", "prediction"
    ).filter("prediction IS NOT NULL")
    return predictions.groupBy("model").agg(
        F.count("*").alias("postings"), *error_metrics()
    )


def cross_validate(
    cleaned: DataFrame,
    model_names: Sequence[str] = MODEL_NAMES,
    settings: TreeSettings = TreeSettings(),
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Compute each model's metrics per fold. Preprocessing is fitted on the training folds only."""
    spark = cleaned.sparkSession
    fold_expr = (
        deterministic_randint("fold", folds, "posting_id", seed=settings.seed) + 1
    )
    postings = materialize_as_table(
        filter_salaried(cleaned).withColumn("fold", fold_expr)
    )
    fold_sizes = dict(postings.groupBy("fold").count().collect())

    def evaluate_fold(fold: int) -> list[tuple]:
        models = (
            fit_models(postings.filter(f"fold != {fold}"), model_names, settings)
            if fold in fold_sizes
            else []
        )
        scores = (
            predict_per_model(models, postings.filter(f"fold = {fold}"))
            .groupBy("model")
            .agg(*error_metrics())
        )
        metrics_by_model = {name: metrics for name, *metrics in scores.collect()}
        fold_stats = (fold, sum(fold_sizes.values()), fold_sizes.get(fold, 0))
        return [
            (name, *fold_stats, *metrics_by_model.get(name, [None] * 3))
            for name in model_names
        ]

    results = map_concurrently(spark, evaluate_fold, range(1, folds + 1))
    return create_local_dataframe(
        spark,
        [row for rows in results for row in rows],
        "model string, fold int, n_salaried bigint, n_test bigint, mae double, rmse double, r2 double",
    )


def permutation_importance(
    models: Sequence[SalaryModel], holdout: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the increase in each model's MAE when one input column is permuted across rows.

    Rows are ordered randomly and the column's values are circularly shifted by one position. This
    gives a true permutation of the whole table at the cost of one join.
    """
    with_sort_key = holdout.select(
        LABEL,
        *INPUT_COLUMNS,
        "posting_id",
        F.xxhash64(F.lit(seed), "posting_id").alias("lot"),
    )
    numbered = materialize(
        with_row_number(with_sort_key, [], ["lot", "posting_id"], "position")
    )
    shifted = numbered.select(
        (F.col("position") % max(numbered.count(), 1) + 1).alias("position"),
        F.struct(*INPUT_COLUMNS).alias("donor"),
    )
    permuted = (
        numbered.join(shifted, "position")
        .withColumn("input_name", F.explode(F.lit(["", *INPUT_COLUMNS])))
        .selectExpr(
            "input_name",
            LABEL,
            *(f"if(input_name = '{n}', donor.{n}, {n}) AS {n}" for n in INPUT_COLUMNS),
        )
    )
    metrics = (
        predict_per_model(models, permuted)
        .groupBy("model", "input_name")
        .agg(*error_metrics())
    )
    with_base_mae = metrics.selectExpr(
        "model",
        "input_name",
        "max(if(input_name = '', mae, NULL)) OVER (PARTITION BY model) AS base_mae",
        "mae AS shuffled_mae",
    )
    return with_base_mae.filter("input_name != ''").selectExpr(
        "*", "shuffled_mae - base_mae AS mae_increase"
    )


def _predict_in_one_pass(
    models: Sequence[SalaryModel], postings: DataFrame
) -> DataFrame:
    """Score several models for ``predict_per_model``, reading and preprocessing each posting only once."""
    scored = postings.withColumns(
        {f"_vector{n}": model.vector for n, model in enumerate(models)}
    )
    for n, model in enumerate(models):
        predictions = model.regressor.transform(
            scored.withColumnRenamed(f"_vector{n}", "features")
        )
        scored = predictions.withColumnRenamed("prediction", f"_estimate{n}").drop(
            "features"
        )
    stack_args = (
        arg
        for n, model in enumerate(models)
        for arg in (F.lit(model.name), f"_estimate{n}")
    )
    stacked = scored.select(
        *postings.columns,
        F.stack(F.lit(len(models)), *stack_args).alias("model", "prediction"),
    )
    return stacked.select("model", *postings.columns, "prediction")
