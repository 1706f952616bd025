"""Monthly advert turnover: counts of new, continuing, returning and churned adverts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.bloom import BloomFilter
from wagelens.operators.cleaning import ADVERT_KEY, advert_fingerprint

MONTHLY_ADVERTS_SCHEMA = """
    advert binary, job_title string, company string, description string, sightings bigint,
    first_seen timestamp, last_seen timestamp
"""
TURNOVER_SCHEMA = """
    month_start date, sightings bigint, adverts bigint, new_adverts bigint, continuing_adverts bigint,
    returning_adverts bigint, gone_adverts bigint
"""


def deduplicate_adverts(conformed: DataFrame) -> DataFrame:
    """Return one ``MONTHLY_ADVERTS_SCHEMA`` row per advert, partially aggregating duplicates before the shuffle."""
    return conformed.groupBy(advert_fingerprint(), *ADVERT_KEY).agg(
        F.count("*").alias("sightings"),
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
    )


def with_previous_month(history: DataFrame, month: date) -> DataFrame:
    """Return a month's adverts with ``previous_month``, the latest earlier month each appeared in, or null.

    A Bloom filter of the month's adverts discards most of the history during the scan, and a join
    removes the false positives. The join needs no shuffle if the history is bucketed by advert.
    """
    current = history.filter(F.col("month_start") == month)
    earlier = history.filter(F.col("month_start") < month).select(
        "advert", "month_start"
    )
    candidates, _ = BloomFilter.of(current, ["advert"]).split(earlier, ["advert"])
    latest_months = candidates.groupBy("advert").agg(
        F.max("month_start").alias("previous_month")
    )
    return current.join(latest_months.hint("merge"), "advert", "left")


def compute_monthly_turnover(history: DataFrame, month: date) -> DataFrame:
    """Compute a stored month's ``TURNOVER_SCHEMA`` row. Continuing adverts also appear in the prior calendar month."""
    prior_month = F.add_months(F.lit(month), -1)
    continuing_count = F.count_if(F.col("previous_month") == prior_month)
    return (
        with_previous_month(history, month)
        .groupBy("month_start")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.count("*").alias("adverts"),
            F.count_if(F.isnull("previous_month")).alias("new_adverts"),
            continuing_count.alias("continuing_adverts"),
            F.count_if(F.col("previous_month") < prior_month).alias(
                "returning_adverts"
            ),
            (
                history.filter(F.col("month_start") == prior_month).count()
                - continuing_count
            ).alias("gone_adverts"),
        )
    )
