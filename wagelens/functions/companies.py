"""Normalize company names into matching keys and classify company sizes."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.hashing import deterministic_randint
from wagelens.functions.text import collapse_space

SIZES = ("Small", "Medium", "Large")
MEDIUM_HEADCOUNT = 100
LARGE_HEADCOUNT = 1_000

# Suffixes that indicate a company's legal form or country branch rather than its name.
LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "lp",
    "ltd",
    "plc",
)
COUNTRY_TAG_PATTERN = r"\((?:us|usa|united states)\)"

_UNACCENTED_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower()
    and (decomposed := unicodedata.normalize("NFD", letter)) != letter
}


def company_key(name: Column) -> Column:
    """Lowercase the name and normalize its whitespace; return null if it is blank."""
    return F.nullif(collapse_space(F.lower(name)), F.lit(""))


def employer_key(name: Column) -> Column:
    """Build a key like ``company_key`` that also ignores accents, punctuation, legal forms and country tags.

    Fuzzy matching is avoided because distinct employers often differ by only one syllable.
    """
    base_key = company_key(name)
    text = F.translate(
        base_key, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    for pattern, replacement in (
        (r"[.'’\x{300}-\x{36F}]", ""),
        (COUNTRY_TAG_PATTERN, " "),
        ("&", " and "),
        (r"[^\p{L}\p{M}\p{N}+#]+", " "),
        (rf"(?<=\S)(?: (?:{'|'.join(LEGAL_FORMS)})(?!\S))++ ?\z", ""),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    return F.coalesce(F.nullif(F.trim(text), F.lit("")), base_key)


def size_band(headcount: Column) -> Column:
    """Map a headcount to its size band, or 'Unknown' if it is null."""
    small, medium, large = SIZES
    return (
        F.when(headcount < MEDIUM_HEADCOUNT, small)
        .when(headcount < LARGE_HEADCOUNT, medium)
        .when(headcount.isNotNull(), large)
        .otherwise("Unknown")
    )


def synthetic_company_size(*keys: Column | str) -> Column:
    """Assign each posting a pseudorandom size band, to show how models handle a pure noise feature."""
    return F.get(
        F.lit(list(SIZES)), deterministic_randint("company_size", len(SIZES), *keys)
    )
