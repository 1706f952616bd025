"""Job that maintains a monthly advert history table and computes each month's turnover from it."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens import schemas
from wagelens.distributed.workers import map_concurrently
from wagelens.functions.dates import utc_month
from wagelens.operators import cleaning, turnover
from wagelens.plans.reports import report
from wagelens.sources.monthly_table import MONTH_COLUMN, MonthlyTable
from wagelens.sources.outputs import VersionedOutput
from wagelens.sources.tables import read_table, create_local_dataframe


def open_history(
    spark: SparkSession, history: str, table: str, num_buckets: int | None = None
) -> MonthlyTable:
    """Open the advert history at the given path and register it in the catalog as ``table``."""
    return MonthlyTable(
        spark, table, history, turnover.MONTHLY_ADVERTS_SCHEMA, "advert", num_buckets
    )


def track_adverts(
    spark: SparkSession,
    raw: str,
    history: str,
    table: str,
    output: str,
    replace: bool = False,
) -> DataFrame:
    """Load raw postings into the advert history by month, and report each month's turnover.

    The input must cover complete months. Postings without a title, company or timestamp are dropped, and
    months already stored are skipped. If a stored month's observation count has changed, e.g. due to
    late-arriving rows, the job fails before writing anything, unless ``replace`` is set to overwrite it.
    """
    postings = cleaning.conform_schema(read_table(spark, raw, schemas.RAW_POSTINGS))
    valid_postings = postings.filter(cleaning.IS_COMPLETE).filter(
        "collected_at IS NOT NULL"
    )
    input_counts = dict(
        sorted(
            valid_postings.groupBy(utc_month(F.col("collected_at"))).count().collect()
        )
    )
    history_table = open_history(spark, history, table)
    stored_counts = dict(
        history_table.read()
        .filter(F.col(MONTH_COLUMN).isin([*input_counts]))
        .groupBy(MONTH_COLUMN)
        .agg(F.sum("sightings"))
        .collect()
    )
    if (
        changed_months := [
            str(month)
            for month in sorted(stored_counts)
            if stored_counts[month] != input_counts[month]
        ]
    ) and not replace:
        raise ValueError(
            f"the postings of {', '.join(changed_months)} are not those that were stored"
        )
    for month in (
        month
        for month, count in input_counts.items()
        if count != stored_counts.get(month)
    ):
        history_table.put(
            month,
            turnover.deduplicate_adverts(
                valid_postings.filter(_collection_month_filter(month))
            ),
        )
    rows = map_concurrently(
        spark,
        lambda month: turnover.compute_monthly_turnover(
            history_table.read(), month
        ).first(),
        input_counts,
    )
    with VersionedOutput(spark, output).publish() as run_dir:
        return report(
            spark,
            run_dir,
            turnover=lambda: create_local_dataframe(
                spark, rows, turnover.TURNOVER_SCHEMA
            ),
        )["turnover"]


def _collection_month_filter(month: date) -> Column:
    """Build a timestamp range predicate, which is pushed down to the Parquet scan unlike a derived-month filter."""
    start = datetime.combine(month, time(), UTC)
    return (F.col("collected_at") >= start) & (
        F.col("collected_at") < (start + timedelta(days=31)).replace(day=1)
    )
