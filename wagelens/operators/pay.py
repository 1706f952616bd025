"""Salary distributions. Statistics are exact unless noted, and no group is collected into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize
from wagelens.distributed.ordered import Running, with_running_aggregates
from wagelens.distributed.quantiles import histogram, quantiles
from wagelens.functions.salary import to_salary_template
from wagelens.operators.cleaning import filter_salaried
from wagelens.operators.demand import explode_with_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
SKETCH_ACCURACY = 1_000
COMPARED_DECIMALS = 4
ALL_GROUPS = "*"
AUDIT_COLUMNS = ("posting_id", "source", "standardized_title", "salary", "salary_avg")


class SalaryBoxPlotStats:
    """Box-plot statistics of ``salary_avg`` grouped by ``keys``, which must not be null."""

    def __init__(self, postings: DataFrame, keys: Sequence[str]) -> None:
        self._postings = filter_salaried(postings)
        self._keys = list(keys)
        self._values = materialize(histogram(postings, keys, "salary_avg"))
        self._boxes = materialize(
            quantiles(self._values, keys, **QUARTILES).selectExpr(
                "*",
                f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) AS low_fence",
                f"q3 + {IQR_MULTIPLIER}D * (q3 - q1) AS high_fence",
            )
        )

    def statistics(self) -> DataFrame:
        """Return quartiles, outlier counts and whiskers (the most extreme values within the IQR fences)."""
        with_fences = lookup_join(self._values, self._boxes, self._keys, "inner")
        return with_fences.groupBy(
            *self._keys, F.col("size").alias("postings"), *QUARTILES
        ).agg(
            F.expr(
                "least(q1, min(value) FILTER (WHERE value >= low_fence)) AS whisker_low"
            ),
            F.expr(
                "greatest(q3, max(value) FILTER (WHERE value <= high_fence)) AS whisker_high"
            ),
            F.expr(
                "sum(if(value < low_fence OR value > high_fence, weight, 0)) AS outliers"
            ),
        )

    def outliers(self) -> DataFrame:
        """Return postings strictly outside their group's IQR fences, with the ``side`` and ``fence`` crossed."""
        with_fences = lookup_join(self._postings, self._boxes, self._keys, "inner")
        return with_fences.filter(
            "salary_avg < low_fence OR salary_avg > high_fence"
        ).selectExpr(
            *self._postings.columns,
            "if(salary_avg < low_fence, 'low', 'high') AS side",
            "if(salary_avg < low_fence, low_fence, high_fence) AS fence",
        )


def approximate_quartiles(
    postings: DataFrame, keys: Sequence[str], accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate quartiles from mergeable sketches in one shuffle, with relative rank error at most 1/``accuracy``."""
    estimates = F.percentile_approx("salary_avg", list(QUARTILES.values()), accuracy)
    return (
        filter_salaried(postings)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("postings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
    )


def pay_by_title(cleaned: DataFrame) -> DataFrame:
    """Compute posting counts, median salary, mean experience and mean skill count per standardized title."""
    keys = ["standardized_title"]
    totals = cleaned.groupBy(*keys).agg(
        F.count("*").alias("postings"),
        F.count("salary_avg").alias("salaried"),
        F.avg("experience_years").alias("mean_experience"),
        F.avg("skills_count").alias("mean_skills"),
    )
    medians = quantiles(histogram(cleaned, keys, "salary_avg"), keys, median_salary=0.5)
    return totals.join(medians, keys, "left").select(
        *keys, "postings", "salaried", "median_salary", "mean_experience", "mean_skills"
    )


def salary_cube(cleaned: DataFrame) -> DataFrame:
    """Aggregate salaries by title and location, by each alone and overall; '*' marks a rolled-up dimension."""
    title = "standardized_title"
    location = "standardized_location"
    keys = ["grain", title, location]

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        stack_expr = f"""stack(4, 'title_location', {title}, {location}, 'title', {title}, '{ALL_GROUPS}',
            'location', '{ALL_GROUPS}', {location}, 'all', '{ALL_GROUPS}', '{ALL_GROUPS}') AS ({', '.join(keys)})"""
        return df.selectExpr(
            stack_expr, *(name for name in df.columns if name not in keys)
        )

    postings = materialize(
        cleaned.select(title, location, "company", "salary_avg", "salary_low")
    )
    company_totals = postings.groupBy(title, location, "company").agg(
        F.count("*").alias("postings"),
        F.count("salary_avg").alias("salaried"),
        F.sum("salary_avg").alias("pay"),
        F.sum("salary_low").alias("low_pay"),
    )
    totals = (
        expand_grouping_sets(company_totals)
        .groupBy(*keys)
        .agg(
            F.count_distinct("company").alias("companies"),
            *(
                F.sum(name).alias(name)
                for name in ("postings", "salaried", "pay", "low_pay")
            ),
        )
    )
    histograms = expand_grouping_sets(
        histogram(postings, [title, location], "salary_avg")
    )
    merged = histograms.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
    return totals.join(
        quantiles(merged, keys, median_salary=0.5), keys, "left"
    ).selectExpr(
        *keys,
        "postings",
        "salaried",
        "companies",
        "try_divide(pay, salaried) AS mean_salary",
        "median_salary",
        "try_divide(low_pay, salaried) AS mean_salary_low",
    )


def percentile_ranks(cleaned: DataFrame) -> DataFrame:
    """Compute each salaried posting's percentile rank within its title; equal salaries share a rank.

    Only distinct salaries are sorted, and their ranks are joined back to the postings.
    """
    title = "standardized_title"
    postings = filter_salaried(
        materialize(cleaned.select("posting_id", title, "salary_avg"))
    )
    postings = postings.withColumn("value", F.round("salary_avg", COMPARED_DECIMALS))
    ranks = with_running_aggregates(
        histogram(postings, [title], "value"),
        [title],
        ["value"],
        peers=Running("sum", "weight", "group"),
        paid_less=Running("sum", "weight", "before"),
    )
    return lookup_join(
        postings, ranks.drop("weight"), [title, "value"], "inner"
    ).selectExpr(
        "posting_id",
        title,
        "salary_avg",
        "peers",
        "paid_less",
        "paid_less / greatest(peers - 1, 1) AS pay_percentile",
    )


def skill_premiums(cleaned: DataFrame) -> DataFrame:
    """Compute the mean salary with and without each skill, and its premium over a title-weighted baseline."""
    title = "standardized_title"
    exploded = filter_salaried(cleaned).select(
        title, "salary_avg", explode_with_total(F.col("skills")).alias("skill")
    )
    stats = materialize(
        exploded.groupBy("skill", title).agg(
            F.count("*").alias("n"), F.sum("salary_avg").alias("pay")
        )
    )
    title_stats = stats.filter("skill IS NULL")
    [(total_postings, total_pay)] = title_stats.agg(F.sum("n"), F.sum("pay")).collect()
    joined = lookup_join(
        stats.filter("skill IS NOT NULL"),
        title_stats.selectExpr(title, "pay / n AS usual"),
        [title],
    )
    means = joined.groupBy("skill").agg(
        F.sum("n").alias("postings"),
        F.expr("sum(pay) / sum(n) AS mean_with"),
        F.try_divide(
            F.lit(total_pay) - F.sum("pay"), F.lit(total_postings) - F.sum("n")
        ).alias("mean_without"),
        F.expr("sum(usual * n) / sum(n) AS mean_usual"),
    )
    return means.withColumn("premium_ratio", F.try_divide("mean_with", "mean_usual"))


def audit_salary_formats(cleaned: DataFrame) -> DataFrame:
    """Count parse failures and outliers per source and salary text template.

    Outliers are detected per standardized title. ``example`` is the group's first salary text by ``posting_id``.
    """
    keys = ["source", "wording"]
    with_template = cleaned.select(
        *AUDIT_COLUMNS, to_salary_template(F.col("salary")).alias("wording")
    )
    postings = materialize(with_template).filter("salary IS NOT NULL")
    totals = postings.groupBy(*keys).agg(
        F.count("*").alias("postings"),
        F.count_if(F.isnull("salary_avg")).alias("unparsed"),
        F.min_by("salary", "posting_id").alias("example"),
    )
    outliers = (
        SalaryBoxPlotStats(postings, ["standardized_title"])
        .outliers()
        .groupBy(*keys)
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_outliers")
                for side in ("low", "high")
            )
        )
    )
    medians = quantiles(
        histogram(postings, keys, "salary_avg"), keys, median_salary=0.5
    )
    # Use a union instead of joins: source may be null, and null join keys never match.
    combined = totals.unionByName(outliers, allowMissingColumns=True).unionByName(
        medians, allowMissingColumns=True
    )
    metric_cols = (
        "postings",
        "unparsed",
        "low_outliers",
        "high_outliers",
        "median_salary",
        "example",
    )
    merged = combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
    return merged.fillna(0, ["low_outliers", "high_outliers"])
