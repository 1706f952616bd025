"""Queries that replay the stored tables through the streaming jobs and return the final tables."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.distributed.lineage import new_scratch_dir
from wagelens.distributed.workers import map_concurrently
from wagelens.models.trees import BOOSTING
from wagelens.queries.inputs import load_raw_postings
from wagelens.queries.modelling import run_training_job
from wagelens.sources.tables import read_input, repartition_small_scan
from wagelens.streaming import postings
from wagelens.streaming.feeds import replay_as_stream
from wagelens.streaming.payloads import PayloadIngestion, SearchCompletion


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each streamed payload exactly once and return the skill-tagged postings."""
    job = PayloadIngestion(
        spark,
        new_scratch_dir(spark, "ingestion"),
        read_input(spark, data_dir, "skill_terms"),
    )
    ingested = job.catch_up(
        *_replay_as_streams(spark, data_dir, "html_pages", "api_responses")
    )
    return ingested.drop("url", "posted_date", "summary")


def stream_search_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which searches received complete results from both sources within an hour."""
    job = SearchCompletion(spark, new_scratch_dir(spark, "completion"))
    return job.catch_up(
        *_replay_as_streams(spark, data_dir, "searches", "html_pages", "api_responses")
    )


def stream_dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally deduplicate a stream of postings and return the resulting table."""
    job = postings.PostingDeduplication(spark, new_scratch_dir(spark, "distinct"))
    return job.catch_up(replay_as_stream(load_raw_postings(spark, data_dir)))


def stream_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings, incomplete rows and parseable salaries per day and source."""
    job = postings.DailyCoverage(spark, new_scratch_dir(spark, "coverage"))
    return job.catch_up(replay_as_stream(load_raw_postings(spark, data_dir)))


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per skill over seven-day sliding windows."""
    job = postings.WeeklySkillDemand(spark, new_scratch_dir(spark, "demand"))
    return job.catch_up(replay_as_stream(load_raw_postings(spark, data_dir)))


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listing's observations using a two-week inactivity gap."""
    job = postings.ListingSessionization(spark, new_scratch_dir(spark, "spells"))
    return job.catch_up(replay_as_stream(load_raw_postings(spark, data_dir)))


def stream_salary_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a gradient-boosted tree model, then predict the salary of each streamed posting."""
    _, models = run_training_job(spark, data_dir, [BOOSTING])
    job = postings.SalaryScoring(spark, new_scratch_dir(spark, "scoring"), models)
    return job.catch_up(*_replay_as_streams(spark, data_dir, "raw_postings"))


def _replay_as_streams(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return map_concurrently(
        spark,
        lambda name: replay_as_stream(
            repartition_small_scan(read_input(spark, data_dir, name))
        ),
        table_names,
    )
