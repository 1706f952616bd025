"""Least-squares regressions of salary on experience and on skill count, with 95% confidence bands."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize
from wagelens.distributed.workers import register_pickle_by_value
from wagelens.functions.hashing import SEED
from wagelens.operators.cleaning import filter_salaried
from wagelens.sources.tables import create_local_dataframe

register_pickle_by_value(__name__)

PREDICTORS = ("experience_years", "skills_count")
TREND_COLUMNS = (*PREDICTORS, "salary_avg")
Z_SCORE_95 = 1.96
BAND_PERCENTILES = (2.5, 97.5)
RESAMPLES = 1_000
POINTS_PER_BLOCK = 2_000

_REGRESSION_SUM_COLUMNS = ("n", "sx", "sy", "sxx", "sxy")


def scatter_points(cleaned: DataFrame) -> DataFrame:
    """Return the distinct ``(x, y)`` points per predictor, with the posting count as ``weight``."""
    return (
        _unpivot_predictors(cleaned)
        .groupBy("predictor", "x", "y")
        .agg(F.count("*").alias("weight"))
    )


def trend_lines(points: DataFrame) -> DataFrame:
    """Fit one line per predictor to ``scatter_points``. Slope and intercept are null if x is constant."""
    fits = (
        _regression_stats_by_level(points)
        .selectExpr("predictor", "n AS postings", "slope", "intercept")
        .distinct()
    )
    predictors = create_local_dataframe(
        points.sparkSession, zip(PREDICTORS), "predictor string"
    )
    return predictors.join(F.broadcast(fits), "predictor", "left").fillna(
        {"postings": 0}
    )


def trend_bands(points: DataFrame) -> DataFrame:
    """Return the fitted salary at each x of ``scatter_points``, with a normal confidence band for the mean."""
    variance = (
        "greatest(syy - slope * sxy, 0) / (n - 2) * (1 / n + pow(x - mean_x, 2) / sxx)"
    )
    margin = f"if(n > 2 AND slope IS NOT NULL, {Z_SCORE_95}D * sqrt({variance}), NULL)"
    return _regression_stats_by_level(points).selectExpr(
        "predictor",
        "x",
        "postings",
        "intercept + slope * x AS fitted",
        f"fitted - {margin} AS band_low",
        f"fitted + {margin} AS band_high",
    )


def bootstrap_bands(
    points: DataFrame, num_resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return the fitted salary with a percentile confidence band from a Poisson bootstrap.

    Each posting gets a Poisson(1) weight per resample, so a point shared by ``w`` postings gets a
    Poisson(``w``) weight. Points are hashed into small blocks. Each block seeds its random generator
    with its block ID, which makes the band reproducible, and returns only partial aggregates.
    """
    points = materialize(points)
    fits = (
        _regression_stats_by_level(points)
        .select("predictor", "slope", "intercept", "mean_x")
        .distinct()
    )
    points = materialize(points.join(F.broadcast(fits), "predictor"))
    num_blocks = max(1, math.ceil(points.count() / POINTS_PER_BLOCK))
    num_partitions = min(
        2 * num_blocks, points.sparkSession.sparkContext.defaultParallelism
    )
    sums = (
        points.withColumn("block", F.pmod(F.xxhash64("x", "y"), F.lit(num_blocks)))
        .repartition(num_partitions, "predictor", "block")
        .groupBy("predictor", "block")
        .applyInPandas(
            lambda key, block: _resample_block(key, block, num_resamples, seed),
            f"predictor string, resample int, {', '.join(f'{name} double' for name in (*_REGRESSION_SUM_COLUMNS, 'low', 'high'))}",
        )
        .groupBy("predictor", "resample")
        .agg(
            *(F.sum(name).alias(name) for name in _REGRESSION_SUM_COLUMNS),
            F.expr("min(low) < max(high) AS varied"),
        )
    )
    bootstrap_fits = sums.where("varied").selectExpr(
        "predictor",
        "try_divide(sxy - sx * sy / n, sxx - sx * sx / n) AS slope",
        "(sy - slope * sx) / n AS level",
    )
    fits_by_predictor = bootstrap_fits.groupBy("predictor").agg(
        F.collect_list(F.struct("slope", "level")).alias("lines")
    )
    levels = (
        points.drop("y", "weight")
        .distinct()
        .join(F.broadcast(fits_by_predictor), "predictor", "left")
    )
    predictions = levels.selectExpr(
        "predictor",
        "x",
        "intercept + slope * x AS fitted",
        "sort_array(array_compact(transform(lines, l -> l.level + l.slope * (x - mean_x)))) AS ys",
    )
    low, high = (
        _percentile_of_sorted("ys", percentile) for percentile in BAND_PERCENTILES
    )
    return predictions.selectExpr(
        "predictor", "x", "fitted", f"{low} AS band_low", f"{high} AS band_high"
    )


def _unpivot_predictors(cleaned: DataFrame) -> DataFrame:
    return filter_salaried(cleaned).unpivot(
        [F.col("salary_avg").alias("y")], list(PREDICTORS), "predictor", "x"
    )


def _regression_stats_by_level(points: DataFrame) -> DataFrame:
    """Return one row per predictor and ``x``, with its ``postings`` count and the predictor's regression statistics.

    Predictor values are small integers, so each window partition has only a few rows.
    """
    levels = points.groupBy("predictor", "x").agg(
        F.sum("weight").alias("postings"),
        F.expr("sum(weight * y) / sum(weight) AS y"),
        F.expr(
            "if(min(y) < max(y), sum(weight * y * y) - pow(sum(weight * y), 2) / sum(weight), 0) AS scatter"
        ),
    )

    def window_sum(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY predictor)"

    means = (
        f"{window_sum(f'postings * double({axis})')} / {window_sum('postings')} AS mean_{axis}"
        for axis in "xy"
    )
    return (
        levels.selectExpr(
            "*",
            f"{window_sum('postings')} AS n",
            f"{window_sum('1')} AS levels",
            *means,
        )
        .selectExpr(
            "*",
            f"{window_sum('postings * pow(x - mean_x, 2)')} AS sxx",
            f"{window_sum('postings * (x - mean_x) * (y - mean_y)')} AS sxy",
            f"{window_sum('scatter + postings * pow(y - mean_y, 2)')} AS syy",
        )
        .selectExpr(
            "*",
            "if(levels > 1, sxy / sxx, NULL) AS slope",
            "mean_y - slope * mean_x AS intercept",
        )
    )


def _resample_block(
    key: tuple[str, int], block: pd.DataFrame, num_resamples: int, seed: int
) -> pd.DataFrame:
    """Compute one block's partial regression sums and sampled x range for each resample."""
    predictor, block_id = key
    block = block.sort_values(["x", "y"])
    x = (block["x"] - block["mean_x"]).to_numpy()
    y = block["y"].to_numpy()
    rng = np.random.default_rng([seed, PREDICTORS.index(predictor), int(block_id)])
    counts = rng.poisson(block["weight"].to_numpy(), (num_resamples, len(block)))
    sums = counts @ np.column_stack([np.ones_like(x), x, y, x * x, x * y])
    return pd.DataFrame(sums, columns=list(_REGRESSION_SUM_COLUMNS)).assign(
        predictor=predictor,
        resample=np.arange(num_resamples, dtype=np.int32),
        low=np.where(counts > 0, x, np.inf).min(axis=1),
        high=np.where(counts > 0, x, -np.inf).max(axis=1),
    )


def _percentile_of_sorted(values: str, percentile: float) -> str:
    position = f"((array_size({values}) - 1) * {percentile / 100}D)"
    lower, upper = (
        f"get({values}, int({round_fn}({position})))" for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
