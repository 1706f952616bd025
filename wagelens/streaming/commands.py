"""Commands that run the streaming jobs on directories of incoming Parquet files.

With an ``interval`` such as '5 minutes', a job runs until stopped. Without one, it processes all
available data and exits, which suits scheduled runs.
"""

from pyspark.sql import SparkSession

from wagelens import schemas
from wagelens.sources.dictionaries import read_dictionary
from wagelens.streaming import payloads, postings
from wagelens.streaming.feeds import read_parquet_stream
from wagelens.streaming.job import StreamingJob


def ingest(
    spark: SparkSession,
    pages: str,
    responses: str,
    terms: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Extract and tag postings as pages and API responses arrive."""
    job = payloads.PayloadIngestion(spark, output, read_dictionary(spark, terms))
    _run_job(
        job, interval, (pages, schemas.HTML_PAGES), (responses, schemas.API_RESPONSES)
    )


def search_completion(
    spark: SparkSession,
    searches: str,
    pages: str,
    responses: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Track which searches received all their responses within an hour."""
    sources = (
        (searches, schemas.SEARCHES),
        (pages, schemas.HTML_PAGES),
        (responses, schemas.API_RESPONSES),
    )
    _run_job(payloads.SearchCompletion(spark, output), interval, *sources)


def dedupe(
    spark: SparkSession, raw: str, output: str, interval: str | None = None
) -> None:
    """Maintain a deduplicated table of incoming postings."""
    _run_job(
        postings.PostingDeduplication(spark, output),
        interval,
        (raw, schemas.RAW_POSTINGS),
    )


def daily_coverage(
    spark: SparkSession, raw: str, output: str, interval: str | None = None
) -> None:
    """Count incoming postings, incomplete rows and salaries per day and source."""
    _run_job(
        postings.DailyCoverage(spark, output), interval, (raw, schemas.RAW_POSTINGS)
    )


def skill_demand(
    spark: SparkSession, raw: str, output: str, interval: str | None = None
) -> None:
    """Track demand for each skill over sliding seven-day windows."""
    _run_job(
        postings.WeeklySkillDemand(spark, output), interval, (raw, schemas.RAW_POSTINGS)
    )


def listing_spells(
    spark: SparkSession, raw: str, output: str, interval: str | None = None
) -> None:
    """Track how long listings stay open."""
    _run_job(
        postings.ListingSessionization(spark, output),
        interval,
        (raw, schemas.RAW_POSTINGS),
    )


def score(
    spark: SparkSession, raw: str, models: str, output: str, interval: str | None = None
) -> None:
    """Predict the salary of each incoming posting with a saved model."""
    _run_job(
        postings.SalaryScoring(spark, output, models),
        interval,
        (raw, schemas.RAW_POSTINGS),
    )


def _run_job(
    job: StreamingJob, interval: str | None, *sources: tuple[str, str]
) -> None:
    streams = (
        read_parquet_stream(job.spark, input_dir, schema)
        for input_dir, schema in sources
    )
    job.start(*streams, interval=interval).awaitTermination()
