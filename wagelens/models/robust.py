"""Salary trend lines fitted with Huber loss, which is robust to outliers from misparsed salaries.

MLlib's Huber regression estimates its own scale, so it cannot use a fixed threshold in dollars.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize
from wagelens.operators.trends import PREDICTORS, scatter_points
from wagelens.sources.tables import create_local_dataframe

HUBER_THRESHOLD = 50_000.0

# Weights for the curvature contributed by outliers: 0 gives a Newton step, which lands exactly on the
# optimum once close, and 1 gives an iteratively reweighted least squares step, which always lowers the loss.
_DAMPINGS = (0.0, 1e-6, 1e-4, 1e-3, 1e-2, 0.1, 0.3, 1.0)
_LOSS_PRECISION = 1e-14


@dataclass(frozen=True)
class _ScoredLine:
    """A candidate line (value at the mean x, slope) with its loss, negative gradient and curvature matrices."""

    line: np.ndarray
    loss: float
    descent: np.ndarray
    near_curvature: np.ndarray
    far_curvature: np.ndarray

    def next_lines(self) -> list[np.ndarray]:
        scale = 1 / np.sqrt(np.diag(self.near_curvature + self.far_curvature))
        hessians = (
            (self.near_curvature + d * self.far_curvature) * np.outer(scale, scale)
            for d in _DAMPINGS
        )
        return [
            self.line + scale * np.linalg.lstsq(hessian, scale * self.descent)[0]
            for hessian in hessians
        ]


def fit_huber_lines(
    cleaned: DataFrame, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit the line that minimises Huber loss for each predictor; constant predictors yield nulls.

    Each pass over the distinct points scores several candidate steps for both predictors.
    """
    points = materialize(scatter_points(cleaned))
    predictor_stats = (
        points.groupBy("predictor")
        .agg(
            F.sum("weight").alias("size"),
            F.expr("sum(double(x) * weight) / sum(weight) AS centre"),
            F.expr("sum(y * weight) / sum(weight) AS level"),
            F.expr("min(x) < max(x) AS varied"),
        )
        .collect()
    )
    row_count = predictor_stats[0].size if predictor_stats else 0
    x_means = {row.predictor: row.centre for row in predictor_stats}
    candidates = {
        row.predictor: [np.array([row.level, 0.0])]
        for row in predictor_stats
        if row.varied
    }
    best: dict[str, _ScoredLine] = {}
    while candidates:
        for predictor, trials in _score_candidates(
            points, candidates, x_means, threshold
        ).items():
            loss_cutoff = min(trial.loss for trial in trials) * (1 + _LOSS_PRECISION)
            improved = predictor not in best or loss_cutoff < best[predictor].loss * (
                1 - _LOSS_PRECISION
            )
            best[predictor] = next(
                trial for trial in trials if trial.loss <= loss_cutoff
            )
            if improved:
                candidates[predictor] = best[predictor].next_lines()
            else:
                del candidates[predictor]

    def summarize_fit(predictor: str) -> tuple[float | None, ...]:
        if predictor not in best:
            return None, None, None
        centred_intercept, slope = best[predictor].line.tolist()
        return (
            slope,
            centred_intercept - slope * x_means[predictor],
            best[predictor].loss / row_count,
        )

    return create_local_dataframe(
        cleaned.sparkSession,
        [(predictor, row_count, *summarize_fit(predictor)) for predictor in PREDICTORS],
        "predictor string, postings bigint, slope double, intercept double, mean_loss double",
    )


def _score_candidates(
    points: DataFrame,
    candidates: dict[str, list[np.ndarray]],
    x_means: dict[str, float],
    threshold: float,
) -> dict[str, list[_ScoredLine]]:
    """Evaluate all candidate lines (a few per predictor) in a single aggregation over the points."""
    lines = create_local_dataframe(
        points.sparkSession,
        [
            (p, i, x_means[p], *line.tolist())
            for p in candidates
            for i, line in enumerate(candidates[p])
        ],
        "predictor string, candidate int, centre double, level double, slope double",
    )
    residuals = points.join(F.broadcast(lines), "predictor").selectExpr(
        "predictor",
        "candidate",
        "weight",
        "x - centre AS u",
        "y - level - slope * u AS r",
        f"greatest(least(r, {threshold}D), -{threshold}D) AS pull",
        "if(pull = r, 1, 0) AS near",
        "if(pull = r, 0, pull / r) AS far",
    )
    terms = ["pull * (r - pull / 2)", "pull", "pull * u"]
    terms += [
        f"{region} * {power}"
        for region in ("near", "far")
        for power in ("1", "u", "u", "u * u")
    ]
    sums = residuals.groupBy("predictor", "candidate").agg(
        F.expr(f"array({', '.join(f'sum(weight * {term})' for term in terms)})")
    )
    trials: dict[str, list[_ScoredLine]] = {predictor: [] for predictor in candidates}
    for predictor, index, (loss, *derivatives) in sorted(sums.collect()):
        inlier_curvature, outlier_curvature = np.reshape(derivatives[2:], (2, 2, 2))
        trials[predictor].append(
            _ScoredLine(
                candidates[predictor][index],
                loss,
                np.array(derivatives[:2]),
                inlier_curvature,
                outlier_curvature,
            )
        )
    return trials
