"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.text import extract_first_group

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3_600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def period_number(instant: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(instant)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY_MICROS).cast("int"))


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_date(instant), "month")


def parse_posted_date(posted_date: Column, collected_at: Column) -> Column:
    """Parse an ISO date or a relative date ('3d', '20h', 'Just posted'); return null for any other text."""
    iso_date = extract_first_group(
        posted_date, r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})"
    ).try_cast("date")
    amount = extract_first_group(posted_date, r"\A([0-9]{1,4})[dh]\z").cast("bigint")
    age_micros = (
        F.when(posted_date == "Just posted", 0)
        .when(posted_date.endswith("d"), amount * DAY_MICROS)
        .otherwise(amount * HOUR_MICROS)
    )
    return F.coalesce(
        iso_date, utc_date(F.timestamp_micros(F.unix_micros(collected_at) - age_micros))
    )
