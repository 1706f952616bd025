"""Exact distributed quantiles. Unlike ``percentile``, these never collect a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.ordered import Running, with_running_aggregates


def histogram(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each distinct non-null ``value`` of the column per group, with its row count as ``weight``."""
    values = rows.select(*keys, F.col(column).alias("value")).filter(
        "value IS NOT NULL"
    )
    return values.groupBy(*keys, "value").agg(F.count("*").alias("weight"))


def quantiles(
    value_counts: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Compute each histogram group's ``size`` and one linearly interpolated quantile per keyword argument."""
    cumulative_counts = with_running_aggregates(
        value_counts,
        keys,
        ["value"],
        below=Running("sum", "weight", "before"),
        size=Running("sum", "weight", "group"),
    )

    def interpolate_quantile(probability: float) -> Column:
        position = f"((size - 1) * {probability}D)"
        lower = f"max(if(below <= floor({position}), double(value), NULL))"
        upper = f"max(if(below <= ceil({position}), double(value), NULL))"
        return F.expr(
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )

    return cumulative_counts.groupBy(*keys, "size").agg(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
