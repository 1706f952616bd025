"""Queries on salary distributions and the factors associated with pay."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.models.effects import fit_title_location_effects
from wagelens.models.robust import fit_huber_lines
from wagelens.operators import comparables, pay, trends
from wagelens.operators.summaries import DIMENSIONS, GROUP_KEY, explode_dimensions
from wagelens.queries.inputs import load_cleaned_postings


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles and whiskers by standardised title and by standardised location."""
    return pay.SalaryBoxPlotStats(
        _load_by_dimension(spark, data_dir, "salary_avg"), GROUP_KEY
    ).statistics()


def salary_by_synthetic_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary box plot statistics by synthetic company size; the groups should be similar."""
    postings = load_cleaned_postings(
        spark, data_dir, "company_size", "salary_avg"
    ).toDF("synthetic_size", "salary_avg")
    return pay.SalaryBoxPlotStats(postings, ["synthetic_size"]).statistics()


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings whose salary is outside the IQR fences for their title or location."""
    outliers = pay.SalaryBoxPlotStats(
        _load_by_dimension(spark, data_dir, "posting_id", "salary_avg"), GROUP_KEY
    ).outliers()
    return outliers.select(
        "dimension", "posting_id", "group_name", "salary_avg", "side", "fence"
    )


def approx_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quartiles by standardised title and by standardised location."""
    return pay.approximate_quartiles(
        _load_by_dimension(spark, data_dir, "salary_avg"), GROUP_KEY
    )


def salary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate salaries by title and location, with subtotals and a grand total."""
    return pay.salary_cube(
        load_cleaned_postings(
            spark, data_dir, *DIMENSIONS.values(), "company", "salary_avg", "salary_low"
        )
    )


def salary_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's salary percentile rank within its standardised title."""
    return pay.percentile_ranks(
        load_cleaned_postings(
            spark, data_dir, "posting_id", "standardized_title", "salary_avg"
        )
    )


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's salary premium relative to the mean salary for the same titles."""
    return pay.skill_premiums(
        load_cleaned_postings(
            spark, data_dir, "standardized_title", "salary_avg", "skills"
        )
    )


def salary_wording_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group salary strings by format to show which formats fail to parse or parse incorrectly."""
    return pay.audit_salary_formats(
        load_cleaned_postings(spark, data_dir, *pay.AUDIT_COLUMNS)
    )


def comparable_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unsalaried posting to the top five salaried ones by skill similarity, within title and location."""
    return comparables.find_comparables(
        load_cleaned_postings(spark, data_dir, *comparables.COMPARED_COLUMNS)
    )


def title_location_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the salary for each title and location as the sum of a title effect and a location effect."""
    return fit_title_location_effects(
        load_cleaned_postings(spark, data_dir, *DIMENSIONS.values(), "salary_avg")
    )


def salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares trend lines of salary on experience and on skill count."""
    return trends.trend_lines(_load_scatter_points(spark, data_dir))


def salary_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trend line's fitted salary and 95% confidence band at every predictor value."""
    return trends.trend_bands(_load_scatter_points(spark, data_dir))


def salary_trend_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trend line's 95% confidence band from 1,000 bootstrap resamples of the postings."""
    return trends.bootstrap_bands(_load_scatter_points(spark, data_dir))


def robust_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Huber trend lines that are robust to misparsed salaries, such as monthly amounts."""
    return fit_huber_lines(
        load_cleaned_postings(spark, data_dir, *trends.TREND_COLUMNS)
    )


def _load_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.scatter_points(
        load_cleaned_postings(spark, data_dir, *trends.TREND_COLUMNS)
    )


def _load_by_dimension(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return explode_dimensions(
        load_cleaned_postings(spark, data_dir, *DIMENSIONS.values(), *columns), *columns
    )
