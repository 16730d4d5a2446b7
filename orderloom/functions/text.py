"""Text cleaning, strict integer parsing and formatting helpers."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    btrim,
    coalesce,
    concat_ws,
    from_json,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    rlike,
    sha2,
    try_element_at,
    when,
)

# Every character with the Unicode White_Space property; plain ``trim`` only removes spaces.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def trimmed(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def folded(text: Column | str) -> Column:
    """Trim and lowercase text for use as a lookup key. Accents are preserved."""
    return lower(trimmed(text))


def is_blank(text: Column | str) -> Column:
    """True if text is null, empty or only whitespace. Never null."""
    return ~rlike(text, lit(r"\P{IsWhite_Space}")).eqNullSafe(True)


def trimmed_or_null(text: Column | str) -> Column:
    """Trim text, returning null if it is blank."""
    return nullif(trimmed(text), lit(""))


def read_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer; anything else is null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_uuid(text: Column) -> Column:
    """True if text is a UUID in 8-4-4-4-12 hexadecimal format (case-insensitive)."""
    return text.rlike(_UUID_PATTERN)


def derive_uuid(text: Column) -> Column:
    """Derive a deterministic version 8 UUID from text, so task and run retries give the same id."""
    groups_pattern = r"(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(sha2(text, 256), groups_pattern, "$1-$2-8$3-8$4-$5")


def map_literal_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up text in a small static mapping, returning null if the key is missing."""
    map_literal = from_json(lit(json.dumps(dict(mapping))), "map<string, string>")
    return try_element_at(map_literal, text)


def first_non_null_element(values: Column | str) -> Column:
    """Return the first non-null element of an array."""
    return get(array_compact(values), 0)


def format_location(city: Column, region: Column) -> Column:
    """Format ``city, region``, omitting a null region. Return null if the city is null."""
    return when(city.isNotNull(), concat_ws(", ", city, region))


def format_cancel_notes(reason: Column, detail: Column) -> Column:
    """Format ``reason - detail``, omitting a null part. Return null if both are null."""
    return when(coalesce(reason, detail).isNotNull(), concat_ws(" - ", reason, detail))
