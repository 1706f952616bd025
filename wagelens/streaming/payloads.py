"""Streaming jobs that process fetched pages and API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.distributed.lineage import materialize
from wagelens.functions.dates import HOUR_MICROS, period_number
from wagelens.operators.collection import planned_pages
from wagelens.operators.tagging import SkillTagger
from wagelens.sources import payloads
from wagelens.streaming.job import StreamingJob

RESPONSE_TIMEOUT_MICROS = HOUR_MICROS
SOURCES = (payloads.BOARD, payloads.API)


class PayloadIngestion(StreamingJob):
    """Deduplicates payloads, extracts and tags their postings, and quarantines invalid records."""

    POSTINGS = """
        source string, payload_id bigint, item_no int, fetched_at timestamp, title string,
        company string, location string, salary string, url string, posted_date string,
        job_id string, summary string, skills array<string>
    """
    QUARANTINE = """
        source string, payload_id bigint, search_id bigint, page_no int, fetched_at timestamp,
        outcome string, rejected_content string
    """
    REJECTED_ITEMS = "source string, payload_id bigint, item_no int, outcome string, rejected_content string"

    def __init__(
        self, spark: SparkSession, location: str, dictionary_df: DataFrame
    ) -> None:
        super().__init__(spark, location)
        self._tagger = SkillTagger(dictionary_df)
        self._postings = self.table("postings", self.POSTINGS)
        self.quarantine = self.table("quarantine", self.QUARANTINE)
        self.rejected_items = self.table("rejected_items", self.REJECTED_ITEMS)

    def transform(self, pages_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        # The state store holds only the key of each payload seen.
        return payloads.deduplicate_payloads(
            payloads.parse_payloads(pages_df, responses_df)
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        payloads_df = materialize(batch_df)
        self.quarantine.merge(batch_id, payloads.rejected_payloads(payloads_df))
        items_df = payloads.flatten_payloads(payloads_df)
        self.rejected_items.merge(batch_id, payloads.rejected_items(items_df))
        self._postings.merge(
            batch_id,
            self._tagger.tag(
                items_df.filter(payloads.IS_POSTING), payloads.POSTING_KEY
            ),
        )

    def read(self) -> DataFrame:
        return self._postings.read()


class SearchCompletion(StreamingJob):
    """Tracks which searches received every page from both sources within an hour.

    A payload may arrive before its search or long after it, so they are matched in the state store, keyed
    by page and hourly bucket. A search's deadline falls in the bucket after its own. The latest fetch in the
    first bucket and the earliest in the second determine whether any fetch was on time, so state per key
    has a fixed size however often a page is fetched, and a micro-batch updates only the keys it contains.
    """

    STATES = "search_id bigint, planned int, board array<int>, api array<int>"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._states = self.table(
            "searches", self.STATES, self._all_pages, ["search_id"]
        )

    def transform(
        self, searches_df: DataFrame, pages_df: DataFrame, responses_df: DataFrame
    ) -> DataFrame:
        request_hour = period_number(F.col("requested_at"), RESPONSE_TIMEOUT_MICROS)
        requests_df = (
            searches_df.select(
                "search_id",
                "requested_at",
                planned_pages(F.col("page_count")).alias("planned"),
            )
            .withColumn(
                "page_no", F.expr("explode(sequence(least(planned, 1), planned))")
            )
            .withColumn("source", F.explode(F.lit(list(SOURCES))))
            .withColumn("hour", F.explode(F.array(request_hour, request_hour + 1)))
        )
        valid_df = payloads.parse_payloads(pages_df, responses_df).filter(
            F.col("outcome") == payloads.OK
        )
        fetches_df = valid_df.select(
            "search_id", "source", "page_no", "fetched_at"
        ).withColumn(
            "hour", period_number(F.col("fetched_at"), RESPONSE_TIMEOUT_MICROS)
        )
        events_df = fetches_df.unionByName(requests_df, allowMissingColumns=True)
        return events_df.groupBy("search_id", "source", "page_no", "hour").agg(
            F.max("planned").alias("planned"),
            F.max(F.unix_micros("requested_at")).alias("requested"),
            F.array(
                F.min(F.unix_micros("fetched_at")), F.max(F.unix_micros("fetched_at"))
            ).alias("fetched"),
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        is_on_time = f"page_no > 0 AND exists(fetched, at -> at - requested BETWEEN 0 AND {RESPONSE_TIMEOUT_MICROS})"
        page_exprs = (
            f"if(source = '{source}' AND {is_on_time}, array(page_no), array()) AS {source}"
            for source in SOURCES
        )
        requests_df = materialize(batch_df).filter("planned IS NOT NULL")
        self._states.merge(
            batch_id, requests_df.selectExpr("search_id", "planned", *page_exprs)
        )

    def read(self) -> DataFrame:
        counts_df = self._states.read().selectExpr(
            "search_id",
            "planned",
            *(f"size({source}) AS {source}_pages" for source in SOURCES),
        )
        return counts_df.selectExpr(
            "*", "least(board_pages, api_pages) = planned AS complete"
        )

    @staticmethod
    def _all_pages(states_df: DataFrame) -> DataFrame:
        page_aggs = (
            F.array_distinct(F.flatten(F.collect_set(source))).alias(source)
            for source in SOURCES
        )
        return states_df.groupBy("search_id", "planned").agg(*page_aggs)
