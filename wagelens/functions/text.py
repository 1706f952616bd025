"""Shared text helpers for whitespace, missing values and regex matching."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value placeholders written by collectors, spreadsheets and pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
NOT_AVAILABLE = "N/A"

# Character class body for letters, digits and the underscore. U+10000 is already a letter, but
# listing it makes Java's lookbehind step back by code point instead of by UTF-16 code unit.
WORD_CHARS = r"\p{L}\p{N}_" + "\U00010000"


def missing_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null. The match must be exact, including case and whitespace."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def collapse_space(text: Column) -> Column:
    """Collapse consecutive Unicode whitespace into one space and trim; return null for empty input."""
    return F.when(text != "", F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def escape_regex(text: str) -> str:
    """Escape text so that a Java regex matches it literally."""
    return "".join(
        c if c.isascii() and c.isalnum() else rf"\x{{{ord(c):x}}}" for c in text
    )


def whole_word(word: str) -> str:
    """Build a regex that matches a word with no adjacent letter, digit or underscore.

    The lookbehind is placed after the word because a leading lookbehind would be evaluated at
    every position in the text.
    """
    return (
        f"{escape_regex(word)}(?<![{WORD_CHARS}]{escape_regex(word)})(?![{WORD_CHARS}])"
    )


def has_word(text: Column, words: Iterable[str]) -> Column:
    """Return whether any of ``words`` occurs as a whole word. A substring check skips the regex for most rows."""
    return reduce(
        or_, (text.contains(word) & text.rlike(whole_word(word)) for word in words)
    )


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the leftmost match, or null if there is no match."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def match_first_rule(
    text: Column, rules: Iterable[tuple[str, Column | str | int]]
) -> Column:
    """Return the value of the first matching ``(pattern, value)`` rule, or null if none matches."""
    (pattern, value), *remaining_rules = rules
    case_expr = F.when(text.rlike(f"(?U){pattern}"), value)
    for pattern, value in remaining_rules:
        case_expr = case_expr.when(text.rlike(f"(?U){pattern}"), value)
    return case_expr
