"""Salary intervals with a target coverage, using split conformal prediction (Vovk, Gammerman and Shafer, 2005).

Boosted trees are fitted on most training rows, and residuals on the held-out rows calibrate the intervals.
Variance grows with salary, so residual quantiles are computed per prediction band. The lower and upper
bounds are calibrated separately, because misparsed salaries make the lower tail longer.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize
from wagelens.distributed.quantiles import histogram, quantiles
from wagelens.functions.hashing import deterministic_randint
from wagelens.models.features import LABEL
from wagelens.models.trees import BOOSTING, SalaryModel, TreeSettings, fit_models

COVERAGE = 0.8
CALIBRATION_PERCENT = 35
MAX_BANDS = 10
MIN_BAND_ROWS = 300


@dataclass(frozen=True)
class RangeModel:
    """A salary model with prediction band edges and each band's lower and upper interval offsets."""

    model: SalaryModel
    edges: list[float]
    margins: list[tuple[float, float]]

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        cleaned: DataFrame,
        coverage: float = COVERAGE,
        settings: TreeSettings = TreeSettings(),
    ) -> "RangeModel | None":
        """Fit and calibrate on the training rows only; return None if there are none.

        If either side of the calibration split is empty, all training rows are used for both steps.
        """
        if not 0 < coverage < 1:
            raise ValueError("coverage must lie between 0 and 1")
        is_calibration = (
            deterministic_randint("calibration", 100, "posting_id", seed=settings.seed)
            < CALIBRATION_PERCENT
        )
        fit_set = training.filter(~is_calibration)
        calibration_set = training.filter(is_calibration)
        if fit_set.isEmpty() or calibration_set.isEmpty():
            fit_set = calibration_set = training
        models = fit_models(fit_set, [BOOSTING], settings, cleaned)
        return (
            cls._calibrated(models[0], calibration_set, (1 - coverage) / 2)
            if models
            else None
        )

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add ``range_low`` and ``range_high`` to every posting, without a shuffle."""
        band = _band_index(self.edges)
        low, high = (
            F.col("prediction") + F.lit(list(offsets))[band]
            for offsets in zip(*self.margins)
        )
        return self.model.predict(postings).select(
            *postings.columns, low.alias("range_low"), high.alias("range_high")
        )

    @classmethod
    def _calibrated(
        cls, model: SalaryModel, calibration_set: DataFrame, tail_prob: float
    ) -> "RangeModel":
        residuals = materialize(
            model.predict(calibration_set).selectExpr(
                "prediction", f"{LABEL} - prediction AS error"
            )
        )
        num_bands = min(max(residuals.count() // MIN_BAND_ROWS, 1), MAX_BANDS)
        edge_probs = {
            f"edge{index}": (index + 1) / num_bands for index in range(num_bands)
        }
        edges = list(
            quantiles(histogram(residuals, [], "prediction"), [], **edge_probs)
            .select(*edge_probs)
            .first()
        )
        band_histogram = histogram(
            residuals.withColumn("band", _band_index(edges[:-1])), ["band"], "error"
        )
        # Tied predictions can leave a band empty; it is then merged into the next band.
        nonempty_bands = sorted(
            quantiles(
                band_histogram, ["band"], low=tail_prob, high=1 - tail_prob
            ).collect()
        )
        return cls(
            model,
            [edges[row.band] for row in nonempty_bands[:-1]],
            [(row.low, row.high) for row in nonempty_bands],
        )


def evaluate_intervals(predictions: DataFrame) -> DataFrame:
    """Return one row with the fractions of salaries below, inside and above their intervals, and the mean width."""
    return predictions.selectExpr(
        "count(*) AS postings",
        f"avg(int({LABEL} < range_low)) AS below",
        f"avg(int({LABEL} BETWEEN range_low AND range_high)) AS inside",
        f"avg(int({LABEL} > range_high)) AS above",
        "avg(range_high - range_low) AS mean_width",
    )


def _band_index(edges: list[float]) -> Column:
    return sum(((F.col("prediction") > edge).cast("int") for edge in edges), F.lit(0))
