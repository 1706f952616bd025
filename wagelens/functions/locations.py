"""Normalize free-text locations into grouping keys and metro areas."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.text import match_first_rule, strip_whitespace, whole_word

UNKNOWN = "Unknown"

# Unanchored patterns that map a lowercased location to an area; the first match wins.
LOCATION_RULES = (
    (r"remote", "Remote"),
    (r"new york|nyc|brooklyn|manhattan|queens|bronx", "New York, NY"),
    (r"san francisco|sf|bay area|oakland|berkeley", "San Francisco Bay Area, CA"),
    (r"los angeles|la\b|hollywood|santa monica|pasadena", "Los Angeles, CA"),
    (r"seattle|bellevue|redmond|tacoma", "Seattle, WA"),
    (r"boston|cambridge|somerville", "Boston, MA"),
    (r"chicago", "Chicago, IL"),
    (r"austin|texas", "Austin, TX"),
    (r"washington,?\s*d\.?c|dc\b", "Washington, DC"),
)


def location_key(location: Column) -> Column:
    """Strip 'Remote' markers from a location to build the grouping key for city counts."""
    cleaned = F.regexp_replace(location, r"\(Remote\)|" + whole_word("Remote"), "")
    return F.coalesce(strip_whitespace(cleaned), F.lit(UNKNOWN))


def named_area(location: Column) -> Column:
    """Map a location to 'Remote' or a metro area; return 'Unknown' for null input and null if no rule matches."""
    text = F.lower(location)
    return match_first_rule(text, LOCATION_RULES).when(text.isNull(), UNKNOWN)
