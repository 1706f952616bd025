"""Queries that track listings across repeated observations."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.distributed.lineage import new_scratch_dir
from wagelens.functions.hashing import deterministic_randint
from wagelens.operators import listings
from wagelens.plans import incremental
from wagelens.queries.inputs import load_conformed_postings, load_raw_postings
from wagelens.sources.tables import write_table
from wagelens.streaming.feeds import REPLAY_BATCHES, write_batches


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw postings in out-of-order batches and return each listing's latest state."""
    landing_dir = write_batches(
        load_raw_postings(spark, data_dir),
        deterministic_randint("batch", REPLAY_BATCHES, "posting_id"),
    )
    return incremental.upsert_listings(
        spark, landing_dir, new_scratch_dir(spark, "listings")
    )


def listing_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's salary history with validity periods (SCD Type 2) and read the table back."""
    return write_table(
        listings.salary_history(load_raw_postings(spark, data_dir)),
        new_scratch_dir(spark, "salary-history"),
    )


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings of the same vacancy across text edits and reposts under new IDs."""
    return listings.repost_clusters(load_conformed_postings(spark, data_dir))
