"""Parse stored result pages and API responses into validated payloads and extract their postings.

Both parsers return one row per input record, with an ``outcome`` and an array of ``postings``. They
support batch and streaming input and never fail on a malformed payload. A malformed API item keeps
its position in the array, with the error recorded in ``fault``.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from wagelens.distributed.workers import register_pickle_by_value
from wagelens.functions.expressions import built_once
from wagelens.functions.json_text import is_complete_json, parse_complete_variant
from wagelens.functions.text import NOT_AVAILABLE
from wagelens.sources import api_items
from wagelens.sources.html_cards import find_cards

register_pickle_by_value(__name__)

BOARD, API = "board", "api"
OK = "ok"
BOARD_SITE = "https://board.example"
# Formatting of API postings: the suffix appended to the employer name, and the snippet length.
API_EMPLOYER_SUFFIX = " (U.S. Federal Government)"
SUMMARY_LENGTH = 200

PAYLOAD_KEY = ("source", "payload_id")
POSTING_KEY = (*PAYLOAD_KEY, "item_no")
POSTING_FIELDS = (
    "title",
    "company",
    "location",
    "salary",
    "url",
    "posted_date",
    "job_id",
    "summary",
)
IS_POSTING = "item_no IS NOT NULL AND fault IS NULL"

_PAGE_BATCH_SIZE = 64
_FAULT_SCHEMA = "struct<outcome: string, rejected_content: string>"
_CARDS_SCHEMA = ArrayType(
    StructType([StructField(name, StringType()) for name in POSTING_FIELDS])
)


def parse_pages(pages: DataFrame, base_url: str = BOARD_SITE) -> DataFrame:
    """Parse board pages into payloads with outcome 'ok' or 'no_cards', resolving relative links against ``base_url``."""
    parsed = pages.withColumn(
        "cards", F.arrow_udf(_find_all_cards, _CARDS_SCHEMA)(F.make_valid_utf8("html"))
    )
    outcome = F.when(F.size("cards") > 0, OK).otherwise("no_cards")
    postings = F.transform("cards", lambda card: _card_to_posting(card, base_url))
    return _as_payloads(
        parsed.withColumn("outcome", outcome), BOARD, "page_id", "html", postings
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse API responses into payloads with outcome 'ok', 'bad_status', 'bad_json' or 'no_result'."""
    return _as_payloads(
        split_responses(responses), API, "response_id", "body", _items_to_postings()
    )


def split_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``items`` columns; ``items`` is null unless the response is 'ok' and has an item array."""
    body = F.col("body")
    result = F.try_variant_get(
        "_value", "$.SearchResult", "struct<SearchResultItems: variant>"
    )
    # Parse each body once. Reparse the text only if it cannot be stored as a variant, e.g. due to duplicate keys.
    parsed = responses.withColumn(
        "_value", F.when(F.col("status_code") == 200, parse_complete_variant(body))
    )
    needs_fallback = F.isnull("_value")
    validated = parsed.withColumn(
        "outcome",
        F.when(~F.col("status_code").eqNullSafe(200), "bad_status")
        .when(needs_fallback & ~is_complete_json(body), "bad_json")
        .when(
            F.when(
                needs_fallback, api_items.parse_search_result(body).isNull()
            ).otherwise(result.isNull()),
            "no_result",
        )
        .otherwise(OK),
    )
    variant_items = result["SearchResultItems"].try_cast("array<variant>")
    items = F.when(needs_fallback, api_items.parse_items_individually(body)).otherwise(
        variant_items
    )
    return validated.withColumn("items", F.when(F.col("outcome") == OK, items)).drop(
        "_value"
    )


def check_items(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per item from ``split_responses``: posting fields if valid (``kept``), otherwise its JSON."""
    items = parsed_responses.select(
        "response_id", F.posexplode("items").alias("position", "item")
    )
    is_valid = F.col("outcome").isin(*api_items.VALID_OUTCOMES)
    return (
        items.withColumn("outcome", api_items.item_outcome(F.col("item")))
        .withColumn("descriptor", api_items.parse_descriptor(F.col("item")))
        .withColumn("posting", F.when(is_valid, _item_to_posting(F.col("descriptor"))))
        .select(
            "response_id",
            F.expr("position + 1 AS item_no"),
            "outcome",
            is_valid.alias("kept"),
            *(f"posting.{name}" for name in POSTING_FIELDS),
            F.when(~is_valid, F.to_json("item")).alias("rejected_content"),
        )
    )


def parse_payloads(
    pages: DataFrame, responses: DataFrame, base_url: str = BOARD_SITE
) -> DataFrame:
    """Parse board pages and API responses and union the resulting payloads."""
    return parse_pages(pages, base_url).unionByName(parse_responses(responses))


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate by payload key. This runs after parsing to avoid shuffling raw markup."""
    return payloads.dropDuplicates(list(PAYLOAD_KEY))


def payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Return one row per payload, replacing the ``postings`` array with the count of valid postings."""
    return deduplicate_payloads(
        payloads.withColumn(
            "postings", F.expr("size(filter(postings, p -> p.fault IS NULL))")
        )
    )


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Explode payloads into one row per posting, numbered by ``item_no``, with ``advert_text`` for skill tagging.

    A payload without postings yields one row with a null ``item_no``, and a malformed item yields
    one with ``fault`` set. Filter on ``IS_POSTING`` to exclude both.
    """
    payload_columns = [name for name in payloads.columns if name != "postings"]
    items = payloads.select(
        *payload_columns, F.posexplode_outer("postings").alias("position", "posting")
    )
    return items.selectExpr(
        *payload_columns,
        "position + 1 AS item_no",
        *(f"posting.{name}" for name in (*POSTING_FIELDS, "fault")),
        "coalesce(posting.full_text, concat_ws(' ', posting.title, posting.summary)) AS advert_text",
    )


def extract_postings(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads and return their valid postings."""
    return flatten_payloads(deduplicate_payloads(payloads)).filter(IS_POSTING)


def rejected_payloads(df: DataFrame) -> DataFrame:
    """Return rejected payloads with their outcome and raw content. Accepts payloads or flattened rows."""
    rejected = df.filter(F.col("outcome") != OK)
    return rejected.select(
        *PAYLOAD_KEY,
        "search_id",
        "page_no",
        "fetched_at",
        "outcome",
        "rejected_content",
    )


def rejected_items(flattened: DataFrame) -> DataFrame:
    """Return the malformed items of valid payloads, with their outcome and JSON."""
    return flattened.filter("fault IS NOT NULL").select(*POSTING_KEY, "fault.*")


@built_once
def _items_to_postings() -> Column:
    """Convert the ``items`` column to postings, setting ``fault`` for null or malformed items."""

    def parse_item(item: Column) -> Column:
        outcome = api_items.item_outcome(item)
        return F.struct(
            item.alias("item"),
            outcome.alias("outcome"),
            api_items.parse_descriptor(item).alias("descriptor"),
        )

    def to_posting(parsed: Column) -> Column:
        fault = F.struct(parsed["outcome"], F.to_json(parsed["item"])).cast(
            _FAULT_SCHEMA
        )
        return _item_to_posting(
            parsed["descriptor"],
            F.when(~parsed["outcome"].isin(*api_items.VALID_OUTCOMES), fault),
        )

    return F.transform(F.transform("items", parse_item), to_posting)


def _as_payloads(
    df: DataFrame, source: str, id_column: str, content_column: str, postings: Column
) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.col(id_column).alias("payload_id"),
        "search_id",
        "page_no",
        "fetched_at",
        "outcome",
        F.when(F.col("outcome") != OK, F.col(content_column)).alias("rejected_content"),
        F.coalesce(postings, F.array()).alias("postings"),
    )


def _find_all_cards(pages: pa.Array) -> pa.Array:
    card_type = pa.struct([(name, pa.string()) for name in POSTING_FIELDS])
    # Cards use several times more memory as Python objects, so convert them to Arrow in small batches.
    batches = (
        pages.slice(start, _PAGE_BATCH_SIZE)
        for start in range(0, max(len(pages), 1), _PAGE_BATCH_SIZE)
    )
    return pa.concat_arrays(
        [
            pa.array([find_cards(page.as_py()) for page in batch], pa.list_(card_type))
            for batch in batches
        ]
    )


def _build_posting_struct(
    full_text: Column, fault: Column | None = None, **fields: Column
) -> Column:
    columns = (fields[name].alias(name) for name in POSTING_FIELDS)
    return F.struct(
        *columns,
        full_text.alias("full_text"),
        F.lit(fault).cast(_FAULT_SCHEMA).alias("fault"),
    )


def _fill_null(value: Column, default: str) -> Column:
    return F.coalesce(value, F.lit(default))


def _card_to_posting(card: Column, base_url: str) -> Column:
    fields = {name: card[name] for name in POSTING_FIELDS}
    url = fields["url"]
    fields["url"] = F.when(url.startswith("/"), F.concat(F.lit(base_url), url)).when(
        url != "", url
    )
    filled_fields = {
        name: _fill_null(value, NOT_AVAILABLE) for name, value in fields.items()
    }
    return _build_posting_struct(F.lit(None).cast("string"), **filled_fields)


def _item_to_posting(item: Column, fault: Column | None = None) -> Column:
    location = F.get(item["PositionLocation"], 0)
    pay = F.get(item["PositionRemuneration"], 0)
    city = location["LocationCity"]
    state = location["LocationState"]
    min_pay = pay["MinimumRange"]
    max_pay = pay["MaximumRange"]
    pay_interval = _fill_null(pay["RateIntervalCode"], "None")
    title = item["PositionTitle"]
    qualifications = item["QualificationSummary"]
    job_summary = item["UserArea"]["Details"]["JobSummary"]
    snippet = F.concat(F.substring(qualifications, 1, SUMMARY_LENGTH), F.lit("..."))
    pay_range = F.concat(
        F.lit("$"), min_pay, F.lit(" - $"), max_pay, F.lit(" "), pay_interval
    )
    return _build_posting_struct(
        F.concat_ws(
            " ",
            _fill_null(title, ""),
            _fill_null(qualifications, ""),
            _fill_null(job_summary, ""),
        ),
        fault,
        title=title,
        company=F.concat(
            _fill_null(item["OrganizationName"], "None"), F.lit(API_EMPLOYER_SUFFIX)
        ),
        location=F.when((city != "") & (state != ""), F.concat_ws(", ", city, state)),
        salary=F.when((min_pay != "") & (max_pay != ""), pay_range),
        url=F.get(item["ApplyURI"], 0),
        posted_date=_fill_null(item["PublicationStartDate"], NOT_AVAILABLE),
        job_id=_fill_null(item["PositionID"], NOT_AVAILABLE),
        summary=F.when(qualifications != "", snippet).otherwise(NOT_AVAILABLE),
    )
