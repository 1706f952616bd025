"""The years of experience that an advert asks for."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.text import extract_first_group, has_word

# Patterns for explicitly stated years, then fallback seniority keywords, in order of precedence.
EXPERIENCE_PATTERNS = (
    r"([0-9](?<![0-9]{2})[0-9]*+)\+?\s++years?\s++(?:of\s++)?experience",
    r"experience\s*+:?\s*+([0-9]++)\+?\s++years?",
)
SENIORITY_YEARS = (
    (("senior", "sr"), 5),
    (("junior", "jr", "entry level", "entry-level"), 1),
    (("intermediate", "mid level", "mid-level"), 3),
    (("principal", "staff", "architect"), 8),
    (("director", "vp", "head"), 10),
)
YEARS_WITHOUT_HINT = 3
YEARS_WITHOUT_TEXT = 0


def extract_stated_years(lower_text: Column) -> Column:
    """Extract the stated years of experience, or null. A number that overflows an int counts as no match."""
    return F.coalesce(
        *(
            extract_first_group(lower_text, f"(?U){p}").try_cast("int")
            for p in EXPERIENCE_PATTERNS
        )
    )


def experience_years(lower_text: Column) -> Column:
    """Return the stated years, falling back to seniority keywords and then a default; never null."""
    inferred_years = F.when(lower_text.isNull(), YEARS_WITHOUT_TEXT)
    for keywords, years in SENIORITY_YEARS:
        inferred_years = inferred_years.when(has_word(lower_text, keywords), years)
    return F.coalesce(
        extract_stated_years(lower_text), inferred_years.otherwise(YEARS_WITHOUT_HINT)
    )
