"""Parse and validate API response items individually, so a malformed item does not affect the rest."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.json_text import parse_json

VALID_OUTCOMES = ("ok", "no_descriptor")

_DESCRIPTOR_PATH = "$.MatchedObjectDescriptor"
_DESCRIPTOR_SCHEMA = """struct<
    PositionID: string,
    PositionTitle: string,
    OrganizationName: string,
    QualificationSummary: string,
    PublicationStartDate: string,
    ApplyURI: array<string>,
    UserArea: struct<Details: struct<JobSummary: string>>,
    PositionLocation: array<struct<LocationCity: string, LocationState: string>>,
    PositionRemuneration: array<struct<MinimumRange: string, MaximumRange: string, RateIntervalCode: string>>>
"""
# Descriptor paths that must hold objects, arrays or strings when present.
_OBJECT_PATHS = (
    "",
    ".UserArea",
    ".UserArea.Details",
    ".PositionLocation[0]",
    ".PositionRemuneration[0]",
)
_ARRAY_PATHS = (".PositionLocation", ".PositionRemuneration", ".ApplyURI")
_STRING_PATHS = (".QualificationSummary",)
# Any JSON object can be cast to this type; other values become null.
_ANY_OBJECT_SCHEMA = "struct<none: variant>"


def parse_search_result(body: Column, items_type: str = "string") -> Column:
    """Parse the ``SearchResult`` object, keeping ``SearchResultItems`` as JSON text; null if there is none."""
    return parse_json(body, f"SearchResult struct<SearchResultItems: {items_type}>")[
        "SearchResult"
    ]


def parse_items_individually(body: Column) -> Column:
    """Parse a response's items one by one into an array of variants; null unless they are a JSON array.

    Variants do not allow duplicate keys. An item with duplicate keys is reduced to the known fields,
    keeping the last value of each.
    """

    def parse_item(item_json: Column) -> Column:
        known_fields_json = F.to_json(
            parse_json(item_json, f"MatchedObjectDescriptor {_DESCRIPTOR_SCHEMA}")
        )
        repaired = F.when(
            item_json.startswith('{"'), F.try_parse_json(known_fields_json)
        )
        return F.coalesce(
            F.try_parse_json(F.coalesce(item_json, F.lit("null"))),
            repaired,
            item_json.cast("variant"),
        )

    return F.transform(
        parse_search_result(body, "array<string>")["SearchResultItems"], parse_item
    )


def parse_descriptor(item: Column) -> Column:
    """Extract an item's known fields as a struct, with null for missing fields and failed casts."""
    return F.try_variant_get(item, _DESCRIPTOR_PATH, _DESCRIPTOR_SCHEMA)


def item_outcome(item: Column) -> Column:
    """Return the first matching outcome: 'not_object', 'no_descriptor', 'wrong_type' or 'ok'.

    JSON null counts as missing. Extracting a field from a variant copies it, so objects and arrays are
    type-checked in place, and only a field that fails is extracted to check whether it is present.
    """

    def get_field(path: str, data_type: str = "variant") -> Column:
        return F.try_variant_get(item, _DESCRIPTOR_PATH + path, data_type)

    def is_present(path: str) -> Column:
        return get_field(path).isNotNull() & ~F.is_variant_null(get_field(path))

    type_checks = {
        **{
            path: get_field(path, _ANY_OBJECT_SCHEMA).isNotNull()
            for path in _OBJECT_PATHS
        },
        **{
            path: get_field(path, f"array<{_ANY_OBJECT_SCHEMA}>").isNotNull()
            for path in _ARRAY_PATHS
        },
        **{
            path: F.schema_of_variant(get_field(path)).eqNullSafe("STRING")
            for path in _STRING_PATHS
        },
    }
    return (
        F.when(item.try_cast(_ANY_OBJECT_SCHEMA).isNull(), "not_object")
        .when(~type_checks[""] & ~is_present(""), "no_descriptor")
        .when(
            reduce(
                or_,
                (
                    ~is_valid & is_present(path)
                    for path, is_valid in type_checks.items()
                ),
            ),
            "wrong_type",
        )
        .otherwise("ok")
    )
