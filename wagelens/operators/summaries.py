"""Summary metrics reported by the collection and cleaning jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize
from wagelens.distributed.ordered import top_n_per_group
from wagelens.functions.salary import annual_salary, has_salary_text
from wagelens.operators.cleaning import IS_COMPLETE
from wagelens.sources.tables import create_local_dataframe

MIN_SALARIED_POSTINGS = 50
DIMENSIONS = {"title": "standardized_title", "location": "standardized_location"}
GROUP_KEY = ("dimension", "group_name")

_STAGE_COUNTS = (
    "coalesce(sum(sightings), 0) AS loaded",
    "count(*) AS deduplicated",
    f"count_if({IS_COMPLETE}) AS complete",
)
# There are only 22 standardized titles, so collect_set counts them without the shuffle that DISTINCT needs.
_PROFILE_AGGREGATES = (
    "count(*) AS postings",
    "bigint(size(collect_set(standardized_title))) AS distinct_titles",
    "try_divide(100D * count(salary_avg), count(*)) AS salary_pct",
    "avg(skills_count) AS mean_skills",
)


def explode_dimensions(
    cleaned: DataFrame, *columns: str, dimensions: Mapping[str, str] = DIMENSIONS
) -> DataFrame:
    """Unpivot each posting to one row per ``dimension`` with its ``group_name``, for single-pass aggregation."""
    stack_args = ", ".join(f"'{name}', {column}" for name, column in dimensions.items())
    return cleaned.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, group_name)", *columns
    )


def source_coverage(collected: DataFrame) -> DataFrame:
    """Return each source's posting count and percentage with salary text, plus the overall percentage."""
    counts = materialize(
        collected.groupBy("source").agg(
            F.count("*").alias("postings"),
            F.count_if(has_salary_text(F.col("salary"))).alias("with_salary"),
        )
    )
    [(overall_pct,)] = counts.selectExpr(
        "100D * sum(with_salary) / sum(postings)"
    ).collect()
    return counts.selectExpr(
        "*", "100D * with_salary / postings AS salary_pct"
    ).withColumn("overall_salary_pct", F.lit(overall_pct).cast("double"))


def first_salaries(collected: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` postings with salary text, ordered by ``posting_id``."""
    with_salary = collected.filter(has_salary_text(F.col("salary")))
    return (
        with_salary.select("posting_id", "title", "company", "salary")
        .orderBy("posting_id")
        .limit(limit)
    )


def cleaning_funnel(deduplicated: DataFrame) -> DataFrame:
    """Return one row of counts after each cleaning stage. The input must be deduplicated but otherwise unfiltered."""
    counts = deduplicated.withColumn(
        "salary_avg", annual_salary(F.col("salary"))["avg"]
    ).selectExpr(
        *_STAGE_COUNTS,
        f"count_if({IS_COMPLETE} AND salary_avg IS NOT NULL) AS salaried",
    )
    return counts.withColumn("too_few", F.col("salaried") < MIN_SALARIED_POSTINGS)


def dataset_profile(cleaned: DataFrame) -> DataFrame:
    """Return one row: posting count, distinct titles, percentage with a parsed salary and mean skill count."""
    return cleaned.selectExpr(*_PROFILE_AGGREGATES)


class CleaningMetricsObserver:
    """Collect ``cleaning_funnel`` and ``dataset_profile`` metrics during a job's writes with ``DataFrame.observe``.

    The first action on each observed DataFrame must be the one that writes it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._observations: list[Observation] = []

    def watch_first_copies(self, deduplicated: DataFrame) -> DataFrame:
        return self._watch(deduplicated, *_STAGE_COUNTS)

    def watch_cleaned(self, cleaned: DataFrame) -> DataFrame:
        """Observe metrics on the cleaned postings. May be skipped if there are none to write."""
        return self._watch(
            cleaned, *_PROFILE_AGGREGATES, "count(salary_avg) AS salaried"
        )

    def funnel(self) -> DataFrame:
        counts = self._row(
            **dict.fromkeys(
                ("loaded", "deduplicated", "complete", "salaried"), "bigint"
            )
        )
        return counts.withColumn("too_few", F.col("salaried") < MIN_SALARIED_POSTINGS)

    def profile(self) -> DataFrame:
        return self._row(
            postings="bigint",
            distinct_titles="bigint",
            salary_pct="double",
            mean_skills="double",
        )

    def _watch(self, df: DataFrame, *metric_exprs: str) -> DataFrame:
        self._observations.append(Observation())
        return df.observe(self._observations[-1], *map(F.expr, metric_exprs))

    def _row(self, **column_types: str) -> DataFrame:
        metrics = {
            name: value
            for observation in self._observations
            for name, value in observation.get.items()
        }
        row = [
            metrics.get(name, 0 if dtype == "bigint" else None)
            for name, dtype in column_types.items()
        ]
        return create_local_dataframe(
            self._spark, [row], ", ".join(map(" ".join, column_types.items()))
        )


def top_groups(cleaned: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent standardized titles and locations, ranked separately."""
    counts = (
        explode_dimensions(cleaned)
        .groupBy(*GROUP_KEY)
        .agg(F.count("*").alias("postings"))
    )
    return top_n_per_group(
        counts, ["dimension"], "postings", "group_name", "group_rank", top_n
    )
