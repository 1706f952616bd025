"""Job that builds the data tables for the salary, skill and model charts. It does not render the charts."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize
from wagelens.distributed.workers import map_concurrently
from wagelens.functions.titles import FIELDS, field_slug
from wagelens.models import evaluation, importance
from wagelens.models.store import ModelStore
from wagelens.operators import trends
from wagelens.operators.demand import SkillDemand
from wagelens.operators.pay import QUARTILES, SalaryBoxPlotStats
from wagelens.operators.summaries import DIMENSIONS, GROUP_KEY, explode_dimensions
from wagelens.plans.preprocess import read_processed
from wagelens.plans.reports import write_tables
from wagelens.sources.outputs import VersionedOutput

BOX_DIMENSIONS = {**DIMENSIONS, "synthetic_company_size": "company_size"}

TableBuilders = dict[str, Callable[[], DataFrame]]


def chart_tables(
    spark: SparkSession, processed: str, output: str, models: str | None = None
) -> dict[str, DataFrame]:
    """Write the data table for each chart, skipping model charts whose artifacts have not been saved."""
    cleaned = read_processed(spark, processed)
    builder_factories = [
        _box_plot_builders,
        _trend_table_builders,
        _skill_table_builders,
    ]
    if models is not None:
        store = ModelStore(spark, models)
        builder_factories.append(
            lambda postings: _model_table_builders(postings, store)
        )
    with VersionedOutput(spark, output).publish() as run_dir:
        written = map_concurrently(
            spark,
            lambda factory: write_tables(spark, run_dir, factory(cleaned)),
            builder_factories,
        )
    return {name: table for tables in written for name, table in tables.items()}


def compute_headline_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the key metrics of the non-model charts in long format, one ``figure`` per row."""
    box_plot_metrics = (
        tables["salary_boxes"]
        .filter(F.col("dimension").isin(*DIMENSIONS))
        .unpivot(
            list(GROUP_KEY),
            [*QUARTILES, "whisker_low", "whisker_high"],
            "item",
            "figure",
        )
        .selectExpr(
            "concat('salary_by_', dimension) AS chart",
            "group_name AS series",
            "item",
            "figure",
        )
    )
    trend_metrics = (
        tables["trend_lines"]
        .unpivot(["predictor"], ["slope", "intercept"], "item", "figure")
        .replace({"experience_years": "experience"}, subset=["predictor"])
        .selectExpr(
            "concat('salary_vs_', predictor) AS chart",
            "'all' AS series",
            "item",
            "figure",
        )
    )
    top_skill_metrics = tables["top_skills"].selectExpr(
        "'top_skills' AS chart", "'all' AS series", "feature AS item", "share AS figure"
    )
    heatmap_metrics = (
        tables["skill_heatmap"]
        .unpivot(
            ["feature"],
            [F.col(field_slug(field)).alias(field) for field in FIELDS],
            "series",
            "figure",
        )
        .filter("figure IS NOT NULL")
        .selectExpr("'skill_heatmap' AS chart", "series", "feature AS item", "figure")
    )
    return reduce(
        DataFrame.unionByName,
        [box_plot_metrics, trend_metrics, top_skill_metrics, heatmap_metrics],
    )


def _box_plot_builders(cleaned: DataFrame) -> TableBuilders:
    box_plots = SalaryBoxPlotStats(
        explode_dimensions(
            cleaned, "posting_id", "salary_avg", dimensions=BOX_DIMENSIONS
        ),
        GROUP_KEY,
    )
    return {"salary_boxes": box_plots.statistics, "salary_outliers": box_plots.outliers}


def _trend_table_builders(cleaned: DataFrame) -> TableBuilders:
    points = materialize(trends.scatter_points(cleaned))
    return {
        "trend_points": lambda: points,
        "trend_lines": lambda: trends.trend_lines(points),
        "trend_bands": lambda: trends.trend_bands(points),
    }


def _skill_table_builders(cleaned: DataFrame) -> TableBuilders:
    demand = SkillDemand(cleaned)
    return {"top_skills": demand.top_shares, "skill_heatmap": demand.field_matrix}


def _model_table_builders(cleaned: DataFrame, store: ModelStore) -> TableBuilders:
    builders: TableBuilders = {}
    if models := store.models():
        predictions = materialize(evaluation.actual_and_predicted(models, cleaned))
        builders["predictions"] = lambda: predictions
        builders["prediction_metrics"] = lambda: evaluation.overall_metrics(predictions)
    if not (importances := store.importances()).isEmpty():
        builders["top_features"] = lambda: importance.top_features(importances)
    return builders
