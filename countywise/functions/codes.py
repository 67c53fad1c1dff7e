"""Helpers for five-digit county codes, whose first two digits identify the state."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from countywise.functions.text import full_match

COUNTY_DIGITS = 5
STATE_DIGITS = 2
# Number of possible well-formed county codes; bounds the size of any table keyed by them.
NUM_COUNTY_CODES = 10**COUNTY_DIGITS


def is_digits(code: Column, length: int) -> Column:
    """Check whether ``code`` is exactly ``length`` ASCII digits. Returns false for null."""
    return code.isNotNull() & full_match(code, f"[0-9]{{{length}}}")


def is_county_code(code: Column) -> Column:
    return is_digits(code, COUNTY_DIGITS)


def zero_pad(code: Column, width: int = COUNTY_DIGITS) -> Column:
    """Left-pad the code with zeros to ``width`` characters. Longer codes are not truncated."""
    text = code.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def state_prefix(code: Column, pad_to: int | None = None) -> Column:
    """Return the first two characters of the code, without padding by default.

    A code missing its leading zero yields the wrong state (50 for 5001) unless ``pad_to`` is set
    to zero-pad it first.
    """
    text = zero_pad(code, pad_to) if pad_to else code.cast("string")
    return F.substring(text, 1, STATE_DIGITS)


def code_from_number(number: Column, least: int = 0) -> Column:
    """Convert an integer from ``least`` to 99999 to a five-digit code; null if out of range."""
    return F.when(number.between(least, NUM_COUNTY_CODES - 1), zero_pad(number))


def code_from_digits(text: Column) -> Column:
    """Convert a string of four or five digits to a five-digit code; null for any other input."""
    return F.when(full_match(text, "[0-9]{4,5}"), zero_pad(text))


def repaired_code(text: Column) -> Column:
    """Trim spaces, drop a trailing ``.0`` and restore a missing leading zero; null if invalid."""
    digits = F.regexp_extract(text, r"\A *([0-9]{4,5})(?:\.0)? *\z", 1)
    return F.lpad(F.nullif(digits, F.lit("")), COUNTY_DIGITS, "0")


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small literal map. Returns null for a missing or null key."""
    if not mapping:
        return F.lit(None).cast("string")
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), key)
