"""Encode and decode topic messages: one UTF-8 JSON object per prevalence record."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.functions import json_values
from countywise.functions.text import full_match
from countywise.operators.columns import with_column_no_pushdown
from countywise.sources.strict_json import (
    decode_utf8_or_latin1,
    decode_utf8,
    with_json_value,
)

# Message schema: field names and types, in serialization order.
RECORD_FIELDS = {
    "fips_county": "bigint",
    "county_name": "string",
    "cases_asd": "bigint",
    "pop": "bigint",
    "prevalence_asd": "double",
    "prevalence_asd_ci": "string",
    "map_category": "string",
}
MESSAGE_KEY = ["partition_id", "msg_offset"]

# Fast path for "plain" messages: complete records, as a producer writes them, with no escapes. Most
# messages match, and splitting on quotes takes less than half the time of parsing them as JSON.
_PLAIN_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"
_PLAIN_VALUE_PATTERNS = {
    "bigint": _PLAIN_INTEGER_PATTERN,
    "double": _PLAIN_INTEGER_PATTERN + r"(?:\.[0-9]{1,20})?(?:[eE]-[0-9]{1,2})?",
    "string": r'"[^"\\\x00-\x1f]*+"',
}
_PLAIN_FIELDS_PATTERN = ", ?".join(
    f'"{name}": ?{_PLAIN_VALUE_PATTERNS[data_type]}'
    for name, data_type in RECORD_FIELDS.items()
)


def encode_record() -> Column:
    """Serialize the record fields to a binary JSON ``value`` column, including null fields."""
    json_text = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    return json_text.cast("binary").alias("value")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the binary ``value`` into record fields and ``is_corrupt``. Never fails on bad values.

    A message is valid if it is exactly one UTF-8 JSON object whose record fields are each missing,
    null or correctly typed; extra fields are allowed. All fields of a corrupt message are null.
    """
    return _decode(messages, decode_utf8(F.col("value")), json_values.is_long)


def decode_keeping_corrupt(messages: DataFrame) -> DataFrame:
    """Decode like ``decode_messages``, but keep the raw ``value`` only for corrupt messages."""
    raw_if_corrupt = F.when(F.col("is_corrupt"), F.col("value"))
    return decode_messages(messages).withColumn("value", raw_if_corrupt)


def decode_leniently(messages: DataFrame) -> DataFrame:
    """Decode like ``decode_messages``, but also accept Latin-1 text and quoted integers."""

    def is_integer(value: Column) -> Column:
        return json_values.is_long(value) | json_values.is_matching_string(
            value, "-?[0-9]{1,18}"
        )

    return _decode(messages, decode_utf8_or_latin1(F.col("value")), is_integer)


def _decode(
    messages: DataFrame, text: Column, is_integer: Callable[[Column], Column]
) -> DataFrame:
    tokens = F.when(
        full_match(F.col("_text"), rf"\{{{_PLAIN_FIELDS_PATTERN}\}}"),
        F.split("_text", '"'),
    )
    tokenized_df = with_column_no_pushdown(
        messages.withColumn("_text", text), "_pieces", tokens
    )
    is_plain = F.col("_pieces").isNotNull()
    variant_fields = ", ".join(f"{name}: variant" for name in RECORD_FIELDS)
    fallback_text = F.when(~is_plain, F.col("_text"))
    parsed_df = with_json_value(
        tokenized_df, "_record", fallback_text, f"struct<{variant_fields}>"
    )

    record = F.col("_record")
    plain_values = _extract_plain_values(F.col("_pieces"))
    decoded_columns = [
        F.when(is_plain, plain_values[name].try_cast(data_type))
        .when(~F.col("is_corrupt"), record[name].try_cast(data_type))
        .alias(name)
        for name, data_type in RECORD_FIELDS.items()
    ]
    flagged_df = parsed_df.withColumn(
        "is_corrupt", ~(is_plain | _is_valid_record(record, is_integer))
    )
    return flagged_df.select(*messages.columns, *decoded_columns, "is_corrupt")


def _extract_plain_values(tokens: Column) -> dict[str, Column]:
    """Extract each field's value as a string from a plain message split on double quotes."""
    values, key_index = {}, 1
    for name, data_type in RECORD_FIELDS.items():
        if data_type == "string":
            values[name], key_index = F.get(tokens, key_index + 2), key_index + 4
        else:
            values[name], key_index = (
                F.btrim(F.get(tokens, key_index + 1), F.lit(": ,")),
                key_index + 2,
            )
    return values


def _is_valid_record(record: Column, is_integer: Callable[[Column], Column]) -> Column:
    def matches_type(value: Column, data_type: str) -> Column:
        if data_type == "bigint":
            return is_integer(value)
        return json_values.is_json_type(
            value, "number" if data_type == "double" else "string"
        )

    checks = [
        json_values.is_missing(record[name]) | matches_type(record[name], data_type)
        for name, data_type in RECORD_FIELDS.items()
    ]
    return reduce(operator.and_, checks, record.isNotNull())
