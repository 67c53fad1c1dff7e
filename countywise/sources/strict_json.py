"""Strict parsing of strings that must contain exactly one JSON value.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
parsed as the first element of an array and accepted only if the second element is a sentinel. Each
process generates a random sentinel, so a producer cannot predict it and inject it into a payload.
"""

import json
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.operators.columns import with_column_no_pushdown

DOCUMENT_TYPE = "map<string, variant>"
_END_MARK = secrets.token_urlsafe(12)


def decode_utf8(value: Column) -> Column:
    """Decode a binary value as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(value.cast("string"))


def decode_utf8_or_latin1(value: Column) -> Column:
    """Decode a binary value as UTF-8, falling back to Latin-1."""
    return F.coalesce(decode_utf8(value), F.decode(value, "ISO-8859-1"))


def with_json_value(
    df: DataFrame, output_column: str, text: Column, data_type: str
) -> DataFrame:
    """Add a column with ``text`` parsed as ``data_type``. VARIANT fields keep their JSON types.

    The result is null for invalid input. For duplicate keys, the last value is used.
    """
    allow_duplicate_keys(df.sparkSession)
    wrapped_df = df.withColumn(
        output_column, F.try_parse_json(_wrap_with_sentinel(text, _END_MARK))
    )
    is_single_value = F.try_variant_get(output_column, "$[1]", "string") == _END_MARK
    value = F.try_variant_get(output_column, "$[0]", data_type)
    return with_column_no_pushdown(
        wrapped_df, output_column, F.when(is_single_value, value)
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last. Spark only offers this as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_string_maps(df: DataFrame, output_column: str, text: Column) -> DataFrame:
    """Add a column with the JSON array of objects in ``text`` as string maps; null for other input.

    String values are unquoted and other values become compact JSON. Duplicate keys and null
    elements are preserved.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    arrays = F.from_json(
        _wrap_with_sentinel(text, [{_END_MARK: None}]),
        "array<array<map<string, string>>>",
        strict_options,
    )
    is_single_value = F.map_contains_key(F.get(F.get(output_column, 1), 0), _END_MARK)
    return with_column_no_pushdown(
        df.withColumn(output_column, arrays),
        output_column,
        F.when(is_single_value, F.get(output_column, 0)),
    )


def _wrap_with_sentinel(text: Column, sentinel: object) -> Column:
    return F.concat(F.lit("["), text, F.lit(f",{json.dumps(sentinel)}]"))
