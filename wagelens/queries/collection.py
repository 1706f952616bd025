"""Queries on searches, stored payloads and the postings extracted from them."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.distributed.lineage import materialize, new_scratch_dir
from wagelens.operators import collection, summaries
from wagelens.plans import collect, end_to_end
from wagelens.queries.inputs import payload_paths, load_raw_postings
from wagelens.sources import payloads
from wagelens.sources.tables import input_path, read_input, repartition_small_scan


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each search, source and result page."""
    return collection.plan_requests(read_input(spark, data_dir, "searches"))


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored payload's validation outcome and posting count, quarantining invalid payloads."""
    outcomes_df = collect.validate(
        spark, *payload_paths(data_dir), new_scratch_dir(spark, "validation")
    )
    return outcomes_df.select(
        *payloads.PAYLOAD_KEY, "search_id", "page_no", "outcome", "postings"
    )


def html_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one posting per job card from the stored job board pages."""
    postings_df = payloads.extract_postings(
        payloads.parse_pages(
            repartition_small_scan(read_input(spark, data_dir, "html_pages"))
        )
    )
    return postings_df.selectExpr(
        "payload_id AS page_id", "item_no", *payloads.POSTING_FIELDS
    )


def api_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one posting per item from the valid API responses."""
    responses_df = repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    postings_df = payloads.extract_postings(payloads.parse_responses(responses_df))
    return postings_df.selectExpr(
        "payload_id AS response_id", "item_no", *payloads.POSTING_FIELDS
    )


def api_item_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome of each item in the valid API responses, quarantining malformed items."""
    outcomes_df = collect.validate_items(
        spark, input_path(data_dir, "api_responses"), new_scratch_dir(spark, "items")
    )
    return outcomes_df.drop("url", "posted_date", "summary", "rejected_content")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the postings from both sources and number them, job board rows before API rows."""
    postings_df = payloads.extract_postings(
        collect.read_payloads(spark, *payload_paths(data_dir))
    )
    columns = (*payloads.POSTING_KEY, *payloads.POSTING_FIELDS)
    return collection.number_postings(materialize(postings_df.select(*columns)))


def ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job and read back the skill-tagged postings from its JSON output."""
    terms_path = input_path(data_dir, "skill_terms")
    output_dir = new_scratch_dir(spark, "ingested")
    return collect.ingest(spark, *payload_paths(data_dir), terms_path, output_dir).drop(
        "posting_id", "collected_at"
    )


def resume_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned requests that have no valid payload, so collection can resume from them."""
    searches_path = input_path(data_dir, "searches")
    output_dir = new_scratch_dir(spark, "work-list")
    return collect.resume(spark, searches_path, *payload_paths(data_dir), output_dir)


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each search's results, including the number of adverts not seen in any earlier search."""
    postings_df = payloads.extract_postings(
        collect.read_payloads(spark, *payload_paths(data_dir))
    )
    return collection.search_yield(read_input(spark, data_dir, "searches"), postings_df)


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw posting count and salary text coverage for each source."""
    return summaries.source_coverage(load_raw_postings(spark, data_dir))


def salary_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw postings that have salary text."""
    return summaries.first_salaries(load_raw_postings(spark, data_dir))


def payloads_to_pay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from stored payloads to models and chart tables, and return salaries by title."""
    terms_path = input_path(data_dir, "skill_terms")
    workspace_dir = new_scratch_dir(spark, "workspace")
    return end_to_end.run_all(
        spark, *payload_paths(data_dir), terms_path, workspace_dir
    )
