"""String trimming, join key normalization and lenient numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    is_valid_utf8,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    trim,
    when,
)

_SURROUNDING_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_PLAIN_DECIMAL = r"\A-?(?:\d+(?:\.\d*)?|\.\d+)\z"


def byte_slice(text: Column, position: int, length: Column | int) -> Column:
    """Return a substring by byte position, avoiding the cost of counting characters."""
    return substring(text.cast("binary"), position, length).cast("string")


def strip_text(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` leaves tabs and non-breaking spaces."""
    # The regex is tried at every character, so skip it when both ends are visible ASCII.
    trimmed = trim(text)
    first_ok, last_ok = (
        byte_slice(trimmed, position, 1).between("!", "~") for position in (1, -1)
    )
    return when(first_ok & last_ok & is_valid_utf8(trimmed), trimmed).otherwise(
        regexp_replace(text, _SURROUNDING_WHITESPACE, "")
    )


def is_blank(text: Column) -> Column:
    """Return true for null, empty and whitespace-only strings."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, which is how tables store them."""
    return nullif(text, lit(""))


def fill_text(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def name_key(text: Column) -> Column:
    """Normalize a name or address into a join key by trimming spaces and lowercasing.

    Accents, hyphens and inner spaces are preserved. Blank input becomes null, so it never matches.
    """
    return empty_to_null(lower(trim(text)))


def coerce_number(text: Column, default: float = 0.0) -> Column:
    """Parse a plain decimal; return ``default`` for anything else, such as ``NaN`` or ``90,8``."""
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double")).otherwise(default)
