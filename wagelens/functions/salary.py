"""Parse free-text salaries into annual amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.text import collapse_space

from wagelens.functions.text import NOT_AVAILABLE

HOURS_PER_WEEK = 40
WEEKS_PER_YEAR = 52
HOURLY_PATTERN = "(?i)hour|/hr"
AMOUNT_PATTERN = "[0-9,.]+"


def has_salary_text(salary: Column) -> Column:
    """Return whether the collector found any salary text, even if it cannot be parsed."""
    return salary.isNotNull() & ~salary.isin("", NOT_AVAILABLE)


def annual_salary(salary: Column) -> Column:
    """Parse the text's first two amounts into a struct of their minimum ``low`` and midpoint ``avg``.

    Only hourly rates are annualized; monthly and "K" amounts are not scaled. The result is null
    unless every amount used is a finite number.
    """

    def annualize(amount_text: Column) -> Column:
        amount = F.replace(amount_text, F.lit(",")).try_cast("double")
        return F.when(
            salary.rlike(HOURLY_PATTERN), amount * HOURS_PER_WEEK * WEEKS_PER_YEAR
        ).otherwise(amount)

    def to_salary_struct(amounts: Column) -> Column:
        midpoint = (F.get(amounts, 0) + F.try_element_at(amounts, F.lit(-1))) / 2
        return F.when(
            midpoint < math.inf,
            F.struct(F.array_min(amounts).alias("low"), midpoint.alias("avg")),
        )

    amount_texts = F.slice(F.regexp_extract_all(salary, F.lit(AMOUNT_PATTERN), 0), 1, 2)
    # Bind the amounts to a lambda variable so the text is parsed once, even when a filter inlines this.
    return F.transform(F.array(F.transform(amount_texts, annualize)), to_salary_struct)[
        0
    ]


def to_salary_template(text: Column) -> Column:
    """Lowercase salary text, normalize its whitespace and replace each number with '#'."""
    return F.regexp_replace(
        collapse_space(F.lower(text)), "[0-9]++(?:[.,][0-9]++)*+", "#"
    )
