"""Type checks and conversions for parsed JSON values stored in VARIANT columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from countywise.functions.text import full_match

# Prefixes of the Spark type names that correspond to each JSON type.
_TYPE_PREFIXES = {
    "string": ["STR"],
    "number": ["BIG", "DEC", "DOU"],
    "boolean": ["BOO"],
    "array": ["ARR"],
    "object": ["OBJ"],
}


def kind(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'array', 'object' or 'missing' (absent/JSON null)."""
    types = {
        prefix: name for name, prefixes in _TYPE_PREFIXES.items() for prefix in prefixes
    }
    type_by_prefix = F.map_from_arrays(F.lit(list(types)), F.lit(list(types.values())))
    return F.coalesce(
        F.try_element_at(type_by_prefix, _type_prefix(value)), F.lit("missing")
    )


def is_json_type(value: Column, json_type: str) -> Column:
    """Check whether a non-missing value has the given JSON type."""
    return _type_prefix(value).isin(_TYPE_PREFIXES[json_type])


def is_missing(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def is_object(value: Column) -> Column:
    # Only objects can be cast to a struct, and the cast does not need to inspect their contents.
    return value.try_cast("struct<any: variant>").isNotNull()


def is_long(value: Column) -> Column:
    """Check whether the value is a 64-bit integer written without a fraction or exponent."""
    return F.schema_of_variant(value) == "BIGINT"


def as_text(value: Column) -> Column:
    """Return the unquoted content for strings, null for null, and compact JSON otherwise."""
    text = value.cast("string")
    # Spark renders 5001.0 as 5001. A zero-scale decimal that fits in a long must have had a ".0".
    lost_fraction = (
        F.schema_of_variant(value).endswith(",0)") & text.try_cast("long").isNotNull()
    )
    return F.concat(text, F.when(lost_fraction, ".0").otherwise(""))


def is_matching_string(value: Column, pattern: str) -> Column:
    """Check whether the value is a string that fully matches ``pattern``."""
    return is_json_type(value, "string") & full_match(value.cast("string"), pattern)


def _type_prefix(value: Column) -> Column:
    return F.substring(F.schema_of_variant(value), 1, 3)
