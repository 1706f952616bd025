"""From collected rows to one standardised row per posting."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.joins import lookup_join, prepare_lookup_join
from wagelens.distributed.lineage import materialize
from wagelens.distributed.ordered import Running, with_running_aggregates
from wagelens.functions.companies import synthetic_company_size
from wagelens.functions.experience import experience_years, extract_stated_years
from wagelens.functions.expressions import built_once
from wagelens.functions.hashing import fingerprint
from wagelens.functions.locations import location_key, named_area
from wagelens.functions.salary import annual_salary
from wagelens.functions.skills import decode_skills
from wagelens.functions.text import missing_to_null
from wagelens.functions.titles import standard_title
from wagelens.schemas import (
    CLEANING_COLUMN_RENAMES,
    POSTING_TEXT_COLUMNS,
    SYNTHETIC_NOTE,
)

ADVERT_KEY = ("job_title", "company", "description")
LIST_ORDER = ("posting_id",)
IS_COMPLETE = "job_title IS NOT NULL AND company IS NOT NULL"
MIN_LOCATION_POSTINGS = 5


def conform_schema(collected: DataFrame, as_stored: Collection[str] = ()) -> DataFrame:
    """Give collected postings the cleaning stage's column names, and nulls for missing values.

    The columns named in ``as_stored`` keep their missing-value tokens.
    """
    renamed = collected.withColumnsRenamed(CLEANING_COLUMN_RENAMES)
    texts = {
        name
        for name, kind in renamed.dtypes
        if kind == "string" and name not in as_stored
    }
    return renamed.withColumns(
        {name: c for name, c in _missing_to_null_exprs().items() if name in texts}
    )


def with_posting_id(postings: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``posting_id`` that rises with ``order``: the keys of a page or file, then a position.

    Positions count from 1. Only the pages or files are sorted; postings look their offset up.
    """
    *container, position = order
    sizes = postings.groupBy(*container).agg(F.max(position).alias("size"))
    offsets = with_running_aggregates(
        sizes, [], container, _offset=Running("sum", "size", "before")
    )
    placed = lookup_join(postings, offsets.drop("size"), container, "inner")
    return placed.select(
        F.expr(f"_offset + {position} AS posting_id"), *postings.columns
    )


def first_copies(
    postings: DataFrame,
    order: Sequence[str] = LIST_ORDER,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep the first row, whole, of each set with equal title, company and description.

    ``order`` must be unique. ``totals`` are aggregates over a row's set of copies, by default its
    size as ``sightings``. As an aggregate this reduces a much-copied advert before the shuffle,
    and with a fingerprint as the key only the columns that the caller uses are shuffled.
    """
    totals = {"sightings": F.count("*")} if totals is None else totals
    position = f"({', '.join(order)})"
    kept = (
        F.expr(f"min_by(`{name}`, {position}) AS `{name}`")
        for name in postings.columns
        if name not in totals
    )
    copies = postings.groupBy(advert_fingerprint())
    return copies.agg(
        *kept, *(total.alias(name) for name, total in totals.items())
    ).drop("advert")


def deduplicate(postings: DataFrame, order: Sequence[str] = LIST_ORDER) -> DataFrame:
    """The first copies of the postings that have both a title and a company."""
    return first_copies(postings.filter(IS_COMPLETE), order)


def with_row_features(
    postings: DataFrame, order: Sequence[str] = LIST_ORDER
) -> DataFrame:
    """Add everything that follows from a conformed row alone; unused columns cost nothing."""
    return (
        postings.withColumn("_lower_text", F.lower("description"))
        .withColumns(_row_feature_exprs(tuple(order)))
        .withColumn("skills_count", F.size("skills"))
        .drop("_lower_text")
    )


def frequent_locations(
    postings: DataFrame, minimum: int = MIN_LOCATION_POSTINGS
) -> DataFrame:
    """The ``location_key`` values that at least ``minimum`` postings have."""
    counts = postings.groupBy(location_key(F.col("location")).alias("location_key"))
    return counts.agg(F.count("*").alias("postings")).filter(
        F.col("postings") >= minimum
    )


def with_standard_location(postings: DataFrame, frequent: DataFrame) -> DataFrame:
    """Label each posting with its named area, else its location if frequent, else 'Other'.

    The location is looked up as written, although the frequent keys are cleaned.
    """
    return make_location_labeller(frequent)(postings)


def make_location_labeller(frequent: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """``with_standard_location`` for any number of batches, with the frequent locations prepared once."""
    with_town = prepare_lookup_join(
        frequent.selectExpr("location_key AS location", "location_key AS _town"),
        ["location"],
    )

    def label(postings: DataFrame) -> DataFrame:
        labelled = with_town(postings).withColumn(
            "standardized_location", _location_label()
        )
        return labelled.select(*postings.columns, "standardized_location")

    return label


def select_with_locations(postings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns of deduplicated postings, working out ``standardized_location`` if it is one.

    Standard locations need a count over all postings first. Only when they are asked for are the
    postings read twice, from a checkpoint that holds just the chosen columns.
    """
    if "standardized_location" in columns:
        needed = dict.fromkeys(
            "location" if c == "standardized_location" else c for c in columns
        )
        postings = materialize(postings.select(*needed))
        postings = with_standard_location(postings, frequent_locations(postings))
    return postings.select(*columns)


def clean(collected: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Chosen columns of the cleaned postings, straight from the collected rows."""
    return select_with_locations(
        with_row_features(deduplicate(conform_schema(collected))), columns
    )


def filter_salaried(cleaned: DataFrame) -> DataFrame:
    """The postings whose pay could be read."""
    return cleaned.filter("salary_avg IS NOT NULL")


@built_once
def advert_fingerprint() -> Column:
    """The column ``advert``, equal for conformed rows that are copies of each other."""
    return fingerprint(*map(F.col, ADVERT_KEY)).alias("advert")


@built_once
def _missing_to_null_exprs() -> dict[str, Column]:
    names = (CLEANING_COLUMN_RENAMES.get(name, name) for name in POSTING_TEXT_COLUMNS)
    return {name: missing_to_null(F.col(name)) for name in names}


@built_once
def _row_feature_exprs(order: tuple[str, ...]) -> dict[str, Column]:
    pay = annual_salary(F.col("salary"))
    size = synthetic_company_size(*order).alias(
        "company_size", metadata={"comment": SYNTHETIC_NOTE}
    )
    return {
        "standardized_title": standard_title(F.col("job_title")),
        "salary_low": pay["low"],
        "salary_avg": pay["avg"],
        "stated_years": extract_stated_years(F.col("_lower_text")),
        "experience_years": experience_years(F.col("_lower_text")),
        "skills": decode_skills(F.col("skills")),
        "company_size": size,
    }


@built_once
def _location_label() -> Column:
    return F.coalesce(named_area(F.col("location")), "_town", F.lit("Other"))
