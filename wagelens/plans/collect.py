"""Collection jobs that process stored data. Fetching is handled upstream."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens import schemas
from wagelens.distributed.lineage import materialize_as_table
from wagelens.distributed.workers import run_concurrently
from wagelens.operators import demand, summaries
from wagelens.operators.cleaning import conform_schema
from wagelens.operators.collection import (
    number_postings,
    get_pending_requests,
    plan_requests,
)
from wagelens.operators.tagging import SkillTagger, expand_dictionary, with_advert_text
from wagelens.plans.reports import report
from wagelens.sources import api_items, payloads
from wagelens.sources.dictionaries import read_dictionary, read_dictionary_file
from wagelens.sources.outputs import VersionedOutput, resolve_input_path
from wagelens.sources.tables import (
    column_names,
    read_table,
    repartition_small_scan,
    write_table,
)
from wagelens.sources.text_files import read_json, write_collected_csv, write_json


def read_payloads(spark: SparkSession, pages: str, responses: str) -> DataFrame:
    """Read and parse all stored HTML pages and API responses."""
    return payloads.parse_payloads(
        repartition_small_scan(read_table(spark, pages, schemas.HTML_PAGES)),
        repartition_small_scan(read_table(spark, responses, schemas.API_RESPONSES)),
    )


def ingest(
    spark: SparkSession, pages: str, responses: str, terms: str, output: str
) -> DataFrame:
    """Parse stored pages and API responses into skill-tagged postings, and write them as CSV and JSON.

    ``terms`` is a table, a '.csv' file or a '.txt' list. Also reports rejected payloads, rejected items
    and initial summaries. No posting files are written if there are no postings.
    """
    tagger = SkillTagger(read_dictionary(spark, terms))
    items = payloads.flatten_payloads(
        payloads.deduplicate_payloads(read_payloads(spark, pages, responses))
    )
    tagged = materialize_as_table(tagger.tag(items, payloads.POSTING_KEY))
    valid_items = tagged.filter(payloads.IS_POSTING).withColumnRenamed(
        "fetched_at", "collected_at"
    )
    postings = materialize_as_table(
        number_postings(
            valid_items.select(*column_names(schemas.INGESTED_POSTINGS)[1:])
        )
    )
    reports = {
        "rejected_payloads": lambda: payloads.rejected_payloads(tagged),
        "rejected_items": lambda: payloads.rejected_items(tagged),
        "top_skills": lambda: demand.top_skills(postings),
        "source_coverage": lambda: summaries.source_coverage(postings),
        "first_salaries": lambda: summaries.first_salaries(postings),
    }
    with VersionedOutput(spark, output).publish() as run_dir:
        saved_postings, *_ = run_concurrently(
            spark,
            lambda: write_json(postings, posixpath.join(run_dir, "json")),
            lambda: write_collected_csv(postings, posixpath.join(run_dir, "csv")),
            lambda: report(spark, run_dir, **reports),
        )
    return saved_postings


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read the postings written by the latest ``ingest`` run."""
    return read_json(
        spark, resolve_input_path(spark, output, "json"), schemas.INGESTED_POSTINGS
    )


def validate(spark: SparkSession, pages: str, responses: str, output: str) -> DataFrame:
    """Record a validation outcome for each stored payload, and quarantine invalid ones with their content."""
    with VersionedOutput(spark, output).publish() as run_dir:
        outcomes = payloads.payload_outcomes(read_payloads(spark, pages, responses))
        saved_outcomes = write_table(outcomes, posixpath.join(run_dir, "outcomes"))
        payloads.rejected_payloads(saved_outcomes).write.parquet(
            posixpath.join(run_dir, "quarantine")
        )
    return saved_outcomes


def validate_items(spark: SparkSession, responses: str, output: str) -> DataFrame:
    """Record a validation outcome for each item in the valid API responses, and quarantine malformed items.

    Also reports item counts per outcome and the responses whose items are not an array.
    """
    parsed = payloads.split_responses(
        repartition_small_scan(read_table(spark, responses, schemas.API_RESPONSES))
    )
    has_non_array_items = (F.col("outcome") == payloads.OK) & F.isnull("items")
    non_array_content = F.when(
        has_non_array_items,
        api_items.parse_search_result(F.col("body"))["SearchResultItems"],
    )
    parsed = materialize_as_table(
        parsed.select("response_id", "items", non_array_content.alias("content"))
    )
    with VersionedOutput(spark, output).publish() as run_dir:
        item_outcomes = payloads.check_items(parsed).dropDuplicates(
            ["response_id", "item_no"]
        )
        saved_items = write_table(item_outcomes, posixpath.join(run_dir, "items"))
        rejected = saved_items.filter("NOT kept").select(
            "response_id", "item_no", "outcome", "rejected_content"
        )
        rejected.write.parquet(posixpath.join(run_dir, "quarantine"))
        report(
            spark,
            run_dir,
            items_per_outcome=lambda: saved_items.groupBy("outcome").agg(
                F.count("*").alias("items")
            ),
            items_not_an_array=lambda: parsed.select("response_id", "content")
            .dropna()
            .distinct(),
        )
    return saved_items


def import_dictionary(
    spark: SparkSession, dictionary: str, raw: str, output: str
) -> DataFrame:
    """Import a dictionary file as a terms table, and count the matched and missed postings per term.

    Other jobs accept ``output`` as their ``terms`` input. Terms that match no stored posting are reported.
    """
    imported_terms = read_dictionary_file(spark, dictionary)
    postings = with_advert_text(
        conform_schema(
            repartition_small_scan(read_table(spark, raw, schemas.RAW_POSTINGS))
        )
    )
    with VersionedOutput(spark, output).publish() as run_dir:
        tagger = SkillTagger(
            write_table(imported_terms, posixpath.join(run_dir, "terms"))
        )
        coverage = tagger.coverage(postings, ["posting_id"]).withColumnRenamed(
            "skill", "term"
        )
        saved_coverage = write_table(coverage, posixpath.join(run_dir, "coverage"))
        report(
            spark, run_dir, unused_terms=lambda: saved_coverage.filter("postings = 0")
        )
    return saved_coverage


def grow_dictionary(
    spark: SparkSession, raw: str, terms: str, output: str
) -> DataFrame:
    """Expand a dictionary with all stored tags and context skills, then use it to tag all stored postings.

    Other jobs accept ``output`` as their ``terms`` input. Returns, per term, the number of matched ``postings``
    and how many of those ``gained`` it, meaning they lack it even after retagging with the old dictionary.
    """
    dictionary = read_dictionary(spark, terms)
    postings = conform_schema(
        repartition_small_scan(read_table(spark, raw, schemas.RAW_POSTINGS))
    )
    with VersionedOutput(spark, output).publish() as run_dir:
        expanded_dictionary = write_table(
            expand_dictionary(dictionary, postings), posixpath.join(run_dir, "terms")
        )
        baseline = with_advert_text(SkillTagger(dictionary).retag(postings))
        retagged = SkillTagger(expanded_dictionary, inline_terms=0).tag(
            baseline, ["posting_id"], "tags", context=False
        )
        tag_diff = retagged.select(
            "posting_id", "tags", F.array_except("tags", "skills").alias("gained")
        )
        matches = write_table(tag_diff, posixpath.join(run_dir, "tags")).selectExpr(
            "explode(tags) AS term", "gained"
        )
        counts = matches.groupBy("term").agg(
            F.count("*").alias("postings"),
            F.count_if(F.array_contains("gained", F.col("term"))).alias("gained"),
        )
        coverage = (
            expanded_dictionary.select("term", "origin")
            .join(counts, "term", "left")
            .fillna(0)
        )
        return write_table(coverage, posixpath.join(run_dir, "coverage"))


def resume(
    spark: SparkSession, searches: str, pages: str, responses: str, output: str
) -> DataFrame:
    """Write the planned requests that do not have a valid payload yet."""
    planned_requests = plan_requests(read_table(spark, searches, schemas.SEARCHES))
    outcomes = payloads.payload_outcomes(read_payloads(spark, pages, responses))
    with VersionedOutput(spark, output).publish() as run_dir:
        return write_table(
            get_pending_requests(planned_requests, outcomes),
            posixpath.join(run_dir, "open_requests"),
        )


def retag(spark: SparkSession, raw: str, terms: str, output: str) -> DataFrame:
    """Retag stored postings with the current dictionary and write them to a new table."""
    tagger = SkillTagger(read_dictionary(spark, terms))
    postings = conform_schema(
        repartition_small_scan(read_table(spark, raw, schemas.RAW_POSTINGS))
    )
    with VersionedOutput(spark, output).publish() as run_dir:
        return write_table(tagger.retag(postings), posixpath.join(run_dir, "postings"))
