"""Running aggregates and ranks over groups that are too large for one task.

A standard window sends each group to one task. Here rows are range-partitioned by both group and
sort keys, so a large group spans consecutive partitions. Each partition evaluates its own window
and combines the result with an offset aggregated from the group's other partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize

# Each aggregate function, paired with a function that merges two nullable partial results.
_AGGREGATES = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


@dataclass(frozen=True)
class Running:
    """An aggregate of ``value`` over the preceding rows, the following rows or the whole group."""

    function: Literal["sum", "min", "max"]
    value: Column | str
    span: Literal["before", "after", "group"]

    def of(self, value: Column | str) -> Column:
        return _AGGREGATES[self.function][0](value)

    def combine(self, local: Column, offset: Column) -> Column:
        if self.span == "group":
            # A whole-group offset already covers every partition, including this one.
            local = F.when(offset.isNull(), local)
        return _AGGREGATES[self.function][1](local, offset)

    def window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        group_window = Window.partitionBy(*keys)
        if self.span == "group":
            return group_window
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
        sort_cols = (
            order_by if self.span == "before" else [F.desc(name) for name in order_by]
        )
        return group_window.orderBy(*sort_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Running
) -> DataFrame:
    """Add one column per aggregate. ``order_by`` sorts ascending and must be unique within a group.

    For an empty window frame, a sum is 0 and a minimum or maximum is null.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    window_keys = [*keys, "_slice"]
    num_partitions = partitioned.rdd.getNumPartitions()
    partials = partitioned.repartitionById(
        max(num_partitions, 1), "_slice"
    ).withColumns(
        {
            name: agg.of(agg.value).over(agg.window(window_keys, order_by))
            for name, agg in aggregates.items()
        }
    )
    if num_partitions > 1:
        partials = partials.join(
            _compute_partition_offsets(partitioned, keys, aggregates),
            F.struct(*window_keys) == F.col("_piece"),
            "left",
        )
        offsets = {name: F.col(f"_carried_{name}") for name in aggregates}
    else:
        offsets = dict.fromkeys(aggregates, F.lit(None))
    combined = (
        agg.combine(F.col(name), offsets[name]).alias(name)
        for name, agg in aggregates.items()
    )
    return partials.select(*rows.columns, *combined)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group, in ascending order."""
    counted = with_running_aggregates(
        rows, keys, order_by, **{output_col: Running("sum", F.lit(1), "before")}
    )
    return counted.withColumn(output_col, F.col(output_col) + 1)


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Add a 1-based rank within each group, by ``score_col`` descending, then ``tiebreak_col`` ascending."""
    ranked = with_row_number(
        rows.withColumn("_cost", -F.col(score_col)),
        keys,
        ["_cost", tiebreak_col],
        output_col,
    )
    return ranked.select(*rows.columns, F.col(output_col).cast("int"))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tiebreak_col: str,
    output_col: str,
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows per group in ``with_rank`` order; each task shuffles only its local top rows."""
    order_by = [F.desc(score_col), F.asc(tiebreak_col)]
    candidates = rows if keys else rows.orderBy(*order_by).limit(n)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return candidates.withColumn(output_col, rank).filter(F.col(output_col) <= n)


def _compute_partition_offsets(
    partitioned: DataFrame, keys: Sequence[str], aggregates: dict[str, Running]
) -> DataFrame:
    """Compute per-partition aggregate offsets for groups that span multiple partitions."""
    totals = partitioned.groupBy(*keys, "_slice").agg(
        *(agg.of(agg.value).alias(name) for name, agg in aggregates.items())
    )
    offsets = totals.select(
        F.struct(*keys, "_slice").alias("_piece"),
        F.count("*").over(Window.partitionBy(*keys)).alias("_slices"),
        *(
            agg.of(name).over(agg.window(keys, ["_slice"])).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    # Only a partition's first and last groups can span partitions, so at most two rows each are broadcast.
    return F.broadcast(offsets.filter("_slices > 1"))
