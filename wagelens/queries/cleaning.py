"""Queries for the individual cleaning rules and the end-to-end cleaning job."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.lineage import new_scratch_dir
from wagelens.functions.dates import parse_posted_date, utc_date, utc_month
from wagelens.functions.locations import location_key
from wagelens.functions.text import collapse_space
from wagelens.functions.titles import job_field
from wagelens.operators import cleaning, summaries
from wagelens.plans import incremental
from wagelens.plans.history import track_adverts
from wagelens.plans.preprocess import preprocess
from wagelens.queries.inputs import (
    load_cleaned_postings,
    load_conformed_postings,
    load_postings_with_features,
    load_raw_postings,
)
from wagelens.sources.outputs import resolve_input_path
from wagelens.sources.tables import input_path
from wagelens.streaming.feeds import write_batches

_MERGED_COLUMNS = (
    "posting_id",
    *cleaning.ADVERT_KEY,
    "standardized_title",
    "salary_avg",
    "standardized_location",
    "experience_years",
    "skills",
    "sightings",
)


def conform_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw postings with column names and nulls conformed to the cleaning schema."""
    return load_conformed_postings(spark, data_dir)


def dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings that have a title and a company, keeping the first row and an occurrence count."""
    columns = (
        "posting_id",
        "source",
        *cleaning.ADVERT_KEY,
        "location",
        "salary",
        "sightings",
    )
    return load_cleaned_postings(spark, data_dir, *columns)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse and trim whitespace in the free-text columns."""
    text_cols = (
        collapse_space(F.col(name)).alias(name)
        for name in ("title", "company", "location", "summary")
    )
    return load_raw_postings(spark, data_dir).select("posting_id", *text_cols)


def annual_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw posting's salary text into an annual lower bound and midpoint."""
    return load_postings_with_features(spark, data_dir).select(
        "posting_id", "salary_low", "salary_avg"
    )


def standard_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw posting's standardized title and job field."""
    titles_df = load_postings_with_features(spark, data_dir).select(
        "posting_id", "standardized_title"
    )
    return titles_df.withColumn("field", job_field(F.col("standardized_title")))


def experience_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years of experience that each collected posting states or implies."""
    return load_postings_with_features(spark, data_dir).select(
        "posting_id", "stated_years", "experience_years"
    )


def posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw posting's parsed posting date and its age in days at collection time."""
    collected_at = F.col("collected_at")
    dated_df = load_raw_postings(spark, data_dir).withColumn(
        "posted_on", parse_posted_date(F.col("posted_date"), collected_at)
    )
    return dated_df.select(
        "posting_id",
        "posted_on",
        F.datediff(utc_date(collected_at), "posted_on").alias("age_days"),
    )


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip remote markers from each raw posting's location to get the grouping key for town counts."""
    return load_conformed_postings(spark, data_dir).select(
        "posting_id", location_key(F.col("location")).alias("location_key")
    )


def frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location keys that occur in at least five cleaned postings."""
    return cleaning.frequent_locations(
        load_cleaned_postings(spark, data_dir, "location")
    )


def standard_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned posting to a metro area, a frequent town, 'Remote', 'Unknown' or 'Other'."""
    return load_cleaned_postings(spark, data_dir, "posting_id", "standardized_location")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings remaining after each cleaning stage."""
    return summaries.cleaning_funnel(
        cleaning.first_copies(load_conformed_postings(spark, data_dir))
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned table: row count, distinct titles, salary coverage and mean skill count."""
    return summaries.dataset_profile(
        load_cleaned_postings(
            spark, data_dir, "standardized_title", "salary_avg", "skills_count"
        )
    )


def top_titles_and_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five standardized titles and top five standardized locations by posting count."""
    return summaries.top_groups(
        load_cleaned_postings(spark, data_dir, *summaries.DIMENSIONS.values())
    )


def preprocess_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and read back the processed table."""
    return preprocess(
        spark, input_path(data_dir, "raw_postings"), new_scratch_dir(spark, "processed")
    )


def cleaning_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel and profile metrics observed during the cleaning job's writes, one row per metric."""
    output_dir = new_scratch_dir(spark, "processed")
    preprocess(spark, input_path(data_dir, "raw_postings"), output_dir)

    def read_report_metrics(report_name: str) -> DataFrame:
        report_df = spark.read.parquet(
            resolve_input_path(spark, output_dir, f"reports/{report_name}")
        ).drop("too_few")
        return report_df.select(F.lit(report_name).alias("report"), "*").unpivot(
            "report", None, "figure", "value"
        )

    return read_report_metrics("cleaning_funnel").union(
        read_report_metrics("dataset_profile")
    )


def merge_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned table incrementally from monthly batches, oldest first and undated rows last."""
    table_path = new_scratch_dir(spark, "merged")
    incremental.merge_postings(
        spark,
        write_batches(load_raw_postings(spark, data_dir), _collection_month_label()),
        table_path,
    )
    return incremental.read_merged_postings(spark, table_path, _MERGED_COLUMNS)


def compact_posting_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged table, compacting before and after its last batch, and read the compacted files."""
    raw_df = load_raw_postings(spark, data_dir)
    table_path = new_scratch_dir(spark, "merged")
    [last_batch] = raw_df.agg(F.max(_collection_month_label())).first()
    for increment_df in (
        raw_df.filter(_collection_month_label() != F.lit(last_batch)),
        raw_df.filter(_collection_month_label() == F.lit(last_batch)),
    ):
        incremental.merge_postings(
            spark, write_batches(increment_df, _collection_month_label()), table_path
        )
        compacted_df = incremental.compact_postings(spark, table_path)
    return compacted_df.select(*_MERGED_COLUMNS)


def advert_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and removed adverts per month, using a fresh history table."""
    history_dir = new_scratch_dir(spark, "history")
    output_dir = new_scratch_dir(spark, "turnover")
    return track_adverts(
        spark,
        input_path(data_dir, "raw_postings"),
        history_dir,
        f"adverts_{uuid.uuid4().hex}",
        output_dir,
    )


def _collection_month_label() -> Column:
    return F.coalesce(utc_month(F.col("collected_at")).cast("string"), F.lit("undated"))
