"""Plan fetch requests and summarise their results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize
from wagelens.functions.text import strip_whitespace
from wagelens.operators.cleaning import (
    IS_COMPLETE,
    advert_fingerprint,
    conform_schema,
    with_posting_id,
)
from wagelens.sources.payloads import API, BOARD, BOARD_SITE, OK

API_SITE = "https://api.example"
DEFAULT_PAGES = 3
DEFAULT_RESULTS_PER_PAGE = 25
REQUEST_KEY = ("search_id", "source", "page_no")


def planned_pages(page_count: Column) -> Column:
    """Return the number of pages a search requests from each source."""
    return F.greatest(F.coalesce(page_count, F.lit(DEFAULT_PAGES)), F.lit(0))


def plan_requests(
    searches: DataFrame, board_site: str = BOARD_SITE, api_site: str = API_SITE
) -> DataFrame:
    """Build one request URL per search, source and page."""
    keyword, location = (
        F.url_encode(strip_whitespace(F.coalesce(name, F.lit(""))))
        for name in ("keyword", "location")
    )
    page_size = F.coalesce("results_per_page", F.lit(DEFAULT_RESULTS_PER_PAGE))
    url_prefixes = F.create_map(
        F.lit(BOARD),
        F.format_string(
            "%s/search?q=%s&l=%s&pn=", F.lit(board_site), keyword, location
        ),
        F.lit(API),
        F.format_string(
            "%s/api/search?Keyword=%s&LocationName=%s&ResultsPerPage=%s&Page=",
            F.lit(api_site),
            keyword,
            location,
            page_size,
        ),
    )
    return (
        searches.withColumn("pages", planned_pages(F.col("page_count")))
        .filter("pages > 0")
        .select("search_id", "pages", F.explode(url_prefixes).alias("source", "prefix"))
        .withColumn("page_no", F.explode(F.sequence(F.lit(1), "pages")))
        .select(*REQUEST_KEY, F.concat("prefix", "page_no").alias("url"))
    )


def get_pending_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the planned requests that have no usable payload yet, with a summary of their attempts."""
    attempts = outcomes.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("attempts"),
        F.max_by("outcome", F.struct("fetched_at", "payload_id")).alias("last_outcome"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.bool_or(F.col("outcome") == OK).alias("answered"),
    )
    pending = requests.join(attempts, list(REQUEST_KEY), "left").filter(
        "answered IS NOT TRUE"
    )
    return pending.drop("answered").fillna(0, ["attempts"])


def search_yield(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Count each search's postings by source, its distinct adverts and the adverts it was first to find."""
    advert = F.when(F.expr(IS_COMPLETE), advert_fingerprint()).alias("advert")
    counts = (
        conform_schema(postings)
        .groupBy("search_id", advert)
        .agg(
            *(
                F.count_if(F.col("source") == source).alias(f"{source}_postings")
                for source in (BOARD, API)
            )
        )
    )
    search_adverts = materialize(
        lookup_join(
            counts, searches.select("search_id", "requested_at"), ["search_id"], "inner"
        )
    )
    totals = search_adverts.groupBy("search_id").agg(
        F.sum("board_postings").alias("board_postings"),
        F.sum("api_postings").alias("api_postings"),
        F.count("advert").alias("adverts"),
    )
    new_advert_counts = (
        search_adverts.filter("advert IS NOT NULL")
        .groupBy("advert")
        .agg(
            F.min(F.struct("requested_at", "search_id"))["search_id"].alias("search_id")
        )
        .groupBy("search_id")
        .agg(F.count("*").alias("new_adverts"))
    )
    search_ids = searches.select("search_id")
    return (
        search_ids.join(totals, "search_id", "left")
        .join(new_advert_counts, "search_id", "left")
        .fillna(0)
    )


def number_postings(postings: DataFrame) -> DataFrame:
    """Assign a ``posting_id`` to extracted postings, ordered by source (board before API), payload and position."""
    with_sort_key = postings.withColumn("_later", F.col("source") != BOARD)
    return with_posting_id(with_sort_key, ("_later", "payload_id", "item_no")).drop(
        "_later"
    )
