"""Encode and decode skill lists, derive feature names and extract skills from context."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.text import WORD_CHARS

FEATURE_PREFIX = "skill_"
SEPARATOR = ", "

# SQL for the distinct feature names in the ``skills`` column; 'a b' and 'a_b' map to the same name.
SKILL_FEATURES = (
    "array_distinct(transform(coalesce(skills, array()),"
    f" skill -> concat('{FEATURE_PREFIX}', replace(skill, ' ', '_'))))"
)

# Keywords that often precede a technology name in a job posting.
INDICATORS = (
    "software",
    "framework",
    "library",
    "platform",
    "tools",
    "system",
    "programming",
    "language",
    "develop",
    "code",
    "tech",
    "technology",
)

# Every repeated group is possessive: Java would otherwise recurse once per repetition and
# overflow the stack on a long token.
_QUOTED = r"""(?s:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_QUOTED_LIST = rf"\A\[\s*+(?:{_QUOTED}\s*+(?:,\s*+|(?=\])))*+\]\z"
_INSIDE_QUOTES = r"""(?s)['"]((?<=')(?:[^'\\]++|\\.)*+|(?:[^"\\]++|\\.)*+)."""
_TOKEN_CHAR = f"[{WORD_CHARS}+]"
_TOKEN = rf"{_TOKEN_CHAR}++(?:[./-]{_TOKEN_CHAR}++)*+|\S"
# Temporary delimiter used while unescaping entries; it cannot occur in lowercased text.
_ENTRY_END = "E"


def union_skills(*skill_arrays: Column) -> Column:
    """Merge and deduplicate skill arrays, sorting the result by code point."""
    return F.sort_array(F.array_distinct(F.concat(*skill_arrays)))


def decode_skills(stored: Column) -> Column:
    """Parse ``a, b`` or ``['a', "b"]`` into a sorted array of distinct lowercase skills; never null.

    A bracketed list containing anything but quoted strings yields an empty array. The input is
    never evaluated as code.
    """
    text = F.lower(F.coalesce(stored, F.lit("")))
    escaped = F.regexp_extract_all(text, F.lit(_INSIDE_QUOTES), 1)
    unescaped = F.split(
        F.regexp_replace(F.array_join(escaped, _ENTRY_END), r"(?s)\\(.)", "$1"),
        _ENTRY_END,
    )
    entries = (
        F.when(~text.like("[%]"), F.split(text, SEPARATOR))
        .when(text.rlike(_QUOTED_LIST), unescaped)
        .otherwise(F.array())
    )
    return union_skills(F.array_remove(entries, ""))


def format_delimited_skills(skills: Column) -> Column:
    """Format skills as ``a, b``."""
    return F.array_join(skills, SEPARATOR)


def format_bracketed_skills(skills: Column) -> Column:
    """Format skills as ``['a', 'b']``, which supports skills containing commas and quotes."""
    quoted = F.transform(
        skills,
        lambda skill: F.concat(
            F.lit("'"), F.regexp_replace(skill, r"['\\]", r"\\$0"), F.lit("'")
        ),
    )
    return F.concat(F.lit("["), format_delimited_skills(quoted), F.lit("]"))


def extract_context_skills(lower_text: Column) -> Column:
    """Extract the distinct tokens that directly follow an indicator word, including stop words."""

    def extract_tokens_after(word: str) -> Column:
        token_boundary = f"(?<!{_TOKEN_CHAR}[./-]?{word})(?![./-]?{_TOKEN_CHAR})"
        return F.regexp_extract_all(
            lower_text, F.lit(rf"(?U){word}{token_boundary}(?=\s*+({_TOKEN}))"), 1
        )

    # Use one regex per word: Java matches a literal prefix much faster than an alternation.
    return F.array_distinct(F.concat(*map(extract_tokens_after, INDICATORS)))


def feature_label(feature: Column) -> Column:
    """Build a feature's display name: strip the prefix, replace underscores with spaces and title-case it."""
    words = F.translate(F.regexp_replace(feature, rf"\A{FEATURE_PREFIX}", ""), "_", " ")
    segments = F.regexp_extract_all(words, F.lit(r"\p{L}+|\P{L}+"), 0)

    def capitalize(segment: Column) -> Column:
        first = F.substring(segment, 1, 1)
        rest = F.substr(segment, F.lit(2))
        return F.when(
            segment.rlike(r"\A\p{L}"), F.concat(F.upper(first), F.lower(rest))
        ).otherwise(segment)

    return F.array_join(F.transform(segments, capitalize), "")
