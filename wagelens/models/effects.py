"""Two-way fixed effects model of salary: a title effect plus a location effect."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize
from wagelens.functions.expressions import nested_literal
from wagelens.operators.cleaning import filter_salaried

TITLE = "standardized_title"
LOCATION = "standardized_location"


def fit_title_location_effects(cleaned: DataFrame) -> DataFrame:
    """Return the mean salary and its exact additive least-squares fit for each title and location.

    Location cardinality is unbounded, but there are only 22 standard titles. Demeaning by location
    eliminates the location effects from the normal equations, leaving one equation per title.
    A location's effect is then its mean salary minus the mean effect of its titles.
    """
    location_window = Window.partitionBy(LOCATION)
    means = (
        filter_salaried(cleaned)
        .groupBy(TITLE, LOCATION)
        .agg(F.count("*").alias("postings"), F.avg("salary_avg").alias("mean_salary"))
    )
    group_stats = materialize(
        means.withColumn(
            "share", F.col("postings") / F.sum("postings").over(location_window)
        )
    )
    group_stats = group_stats.withColumn(
        "local_mean", F.sum(F.expr("share * mean_salary")).over(location_window)
    )
    title_effect = nested_literal(
        _solve_title_effects(group_stats), "map<string, double>"
    )[F.col(TITLE)]
    fitted = (
        F.col("local_mean")
        + title_effect
        - F.sum(F.col("share") * title_effect).over(location_window)
    )
    return group_stats.select(
        TITLE, LOCATION, "postings", "mean_salary", fitted.alias("fitted_salary")
    )


def _solve_title_effects(group_stats: DataFrame) -> dict[str, float]:
    """Aggregate the normal equations (at most 22) across locations and solve for the title effects."""
    title_shares = F.collect_list(F.struct(TITLE, "share")).over(
        Window.partitionBy(LOCATION)
    )
    terms = (
        group_stats.withColumn("mix", title_shares)
        .selectExpr("*", "inline(mix) AS (other, other_share)")
        .groupBy(TITLE, "other")
        .agg(
            F.expr(f"sum(postings * (int(other = {TITLE}) - other_share))"),
            F.expr("sum(postings * (mean_salary - local_mean))"),
        )
        .collect()
    )
    title_index = {
        title: i for i, title in enumerate(sorted({row[TITLE] for row in terms}))
    }
    gram_matrix = np.zeros((len(title_index), len(title_index)))
    rhs = np.zeros(len(title_index))
    for title, other_title, coefficient, demeaned_sum in terms:
        gram_matrix[title_index[title], title_index[other_title]] = coefficient
        if title == other_title:
            rhs[title_index[title]] = demeaned_sum
    return dict(
        zip(title_index, np.linalg.lstsq(gram_matrix, rhs, rcond=1e-12)[0].tolist())
    )
