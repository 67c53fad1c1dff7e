"""Parse county feed responses, whose body is a JSON array with one object per report."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.functions import json_values
from countywise.functions.text import full_match
from countywise.operators.columns import with_column_no_pushdown
from countywise.sources.strict_json import (
    DOCUMENT_TYPE,
    allow_duplicate_keys,
    with_json_value,
    with_string_maps,
)

# Feed object keys to extract as columns, mapped to their data types.
FEED_FIELDS = {
    "area_id": "bigint",
    "report_year": "int",
    "fips_county": "string",
    "county_name": "string",
    "cases_asd": "bigint",
    "pop": "bigint",
    "prevalence_asd": "double",
    "prevalence_asd_ci": "string",
    "map_category": "string",
}
RECORD_COLUMNS = ["payload_id", "position", *FEED_FIELDS, "fetched_at"]
OTHER_FIELDS = "other_fields"
FEED_ORDER = ["fetched_at", "payload_id", "position"]
_INTEGER_PATTERN = "-?[0-9]+"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add each response's parsed ``objects`` and rejection ``reason`` (null if accepted).

    The feed quotes numbers inconsistently, so all values are read as strings.
    """
    return _with_rejection_reason(
        with_string_maps(payloads, "objects", _body_if_http_ok()), F.isnotnull
    )


def parse_keeping_kinds(payloads: DataFrame) -> DataFrame:
    """Parse responses like ``parse_payloads``, but preserve JSON value types. This is slower."""
    parsed = with_json_value(payloads, "objects", _body_if_http_ok(), "array<variant>")
    return _with_rejection_reason(parsed, json_values.is_object)


def explode_feed_objects(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode accepted responses into one row per ``object``, with a 0-based ``position``."""
    accepted_df = parsed.filter(F.col("reason").isNull())
    objects = F.posexplode("objects").alias("position", "object")
    return accepted_df.select("payload_id", "fetched_at", *passthrough_cols, objects)


def unpack_records(parsed: DataFrame) -> DataFrame:
    """Explode ``parse_payloads`` output into one row per object and one per rejected response.

    Adds the ``RECORD_COLUMNS``. A value that cannot be cast to its type, such as 'suppressed' or
    '1,234', becomes null without affecting the rest of the record.
    """
    objects = F.posexplode_outer(_null_if_rejected(F.col("objects"))).alias(
        "position", "_object"
    )
    return _with_typed_fields(parsed.select("*", objects).drop("objects"))


def with_whole_objects(parsed: DataFrame) -> DataFrame:
    """Add ``whole_objects``, with JSON types preserved, for responses containing unknown keys."""
    allow_duplicate_keys(parsed.sparkSession)
    keys = F.flatten(F.transform("objects", F.map_keys))
    has_unknown_keys = F.exists(keys, lambda key: ~key.isin(*FEED_FIELDS))
    variants = F.when(
        has_unknown_keys, F.try_parse_json("body").try_cast("array<variant>")
    )
    return parsed.withColumn("whole_objects", F.coalesce(variants, F.array()))


def unpack_whole_records(parsed: DataFrame) -> DataFrame:
    """Unpack ``with_whole_objects`` output like ``unpack_records``, adding ``other_fields``."""
    pairs = _null_if_rejected(F.arrays_zip("objects", "whole_objects"))
    rows = parsed.select("*", F.posexplode_outer(pairs).alias("position", "_pair"))
    document = F.col("_pair.whole_objects").cast(DOCUMENT_TYPE)
    other_fields = F.map_filter(document, lambda key, _: ~key.isin(*FEED_FIELDS))
    columns = {
        "_object": F.col("_pair.objects"),
        OTHER_FIELDS: F.coalesce(other_fields, F.create_map()),
    }
    return _with_typed_fields(
        rows.withColumns(columns).drop("objects", "whole_objects", "_pair")
    )


def extract_feed_records(parsed: DataFrame) -> DataFrame:
    """Return the typed records from accepted responses."""
    return unpack_records(parsed.filter(F.col("reason").isNull())).select(
        *RECORD_COLUMNS
    )


def extract_feed_values(payloads: DataFrame) -> DataFrame:
    """Return one row per object and field, using the union of object keys in each response."""
    keys = F.transform(
        "objects", lambda element: F.map_keys(element.try_cast(DOCUMENT_TYPE))
    )
    fields = F.array_distinct(F.flatten(keys))
    parsed = with_column_no_pushdown(parse_keeping_kinds(payloads), "fields", fields)
    values_df = (
        explode_feed_objects(parsed, "fields")
        .withColumn("object", F.col("object").cast(DOCUMENT_TYPE))
        .withColumn("field", F.explode("fields"))
        .withColumn("value", F.col("object")[F.col("field")])
    )
    kind, value = F.col("kind"), F.col("value")
    return values_df.withColumn("kind", json_values.kind(value)).select(
        "payload_id",
        "position",
        "field",
        "kind",
        F.when(kind.isin("string", "boolean"), value.cast("string")).alias(
            "text_value"
        ),
        F.when(kind == "number", value.try_cast("double")).alias("number_value"),
        F.when(kind.isin("array", "object"), value.cast("string")).alias("nested_json"),
    )


def _null_if_rejected(value: Column) -> Column:
    return F.when(F.col("reason").isNull(), value)


def _with_typed_fields(df: DataFrame) -> DataFrame:
    # Search in reverse so the last occurrence of a duplicate key takes precedence.
    df = with_column_no_pushdown(df, "_keys", F.reverse(F.map_keys("_object")))
    raw_cols = {
        name: F.get(
            F.map_values("_object"), F.size("_keys") - F.array_position("_keys", name)
        )
        for name in FEED_FIELDS
    }
    typed_cols = {
        name: _try_cast_text(F.col(name), data_type)
        for name, data_type in FEED_FIELDS.items()
    }
    return df.withColumns(raw_cols).withColumns(typed_cols).drop("_object", "_keys")


def _is_http_ok() -> Column:
    return F.col("status_code").eqNullSafe(200)


def _body_if_http_ok() -> Column:
    return F.when(_is_http_ok(), F.col("body"))


def _with_rejection_reason(
    parsed: DataFrame, is_object: Callable[[Column], Column]
) -> DataFrame:
    objects = F.col("objects")
    reason = (
        F.when(~_is_http_ok(), "bad_status")
        .when(F.col("body").isNull(), "no_body")
        .when(
            objects.isNull() | ~F.forall(objects, is_object), "not_an_array_of_objects"
        )
        .when(F.size(objects) == 0, "empty_array")
    )
    return parsed.withColumn("reason", reason)


def _try_cast_text(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    pattern = _JSON_NUMBER_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return F.when(full_match(text, pattern), text.try_cast(data_type))
