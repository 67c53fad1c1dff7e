"""Schema inference and flattening for schemaless JSON documents."""

import hashlib
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.functions import json_values
from countywise.operators.columns import quoted
from countywise.sources.strict_json import DOCUMENT_TYPE, with_json_value

STORE_KEY = "_id"
_SUFFIX = re.compile(r"~[0-9a-f]{8}\Z", re.IGNORECASE)
_VALUE_SCHEMA = (
    "struct<field: string, column_type: string, number_value: double, boolean_value: boolean,"
    " text_value: string, nested_json: string>"
)


def parse_documents(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into a ``document`` column, dropping rows that are not one JSON object."""
    return (
        with_json_value(df, "document", text, DOCUMENT_TYPE).select("document").dropna()
    )


def infer_fields(documents: DataFrame) -> DataFrame:
    """Return the type and non-null count (``filled``) of each top-level field except ``STORE_KEY``.

    ``inferred_type`` is the narrowest type that fits all non-null values: 'long', 'double',
    'boolean', 'array' or 'struct', falling back to 'string'.
    """
    value = F.col("value")
    kind_counts = (
        documents.select(F.explode("document").alias("field", "value"))
        .filter(F.col("field") != STORE_KEY)
        .groupBy("field", json_values.kind(value).alias("kind"))
        .agg(
            F.count("*").alias("values"),
            F.count_if(json_values.is_long(value)).alias("longs"),
        )
    )
    is_present = F.col("kind") != "missing"
    non_null_count = F.sum(F.when(is_present, F.col("values")).otherwise(0))
    single_kind = F.when(
        F.count_if(is_present) == 1, F.max(F.when(is_present, F.col("kind")))
    )
    inferred_type = (
        F.when((single_kind == "number") & (F.sum("longs") == non_null_count), "long")
        .when(single_kind == "number", "double")
        .when(single_kind == "object", "struct")
        .otherwise(F.coalesce(single_kind, F.lit("string")))
    )
    return kind_counts.groupBy("field").agg(
        inferred_type.alias("inferred_type"), non_null_count.alias("filled")
    )


def flatten_documents(documents: DataFrame, fields: DataFrame) -> DataFrame:
    """Replace ``document`` with one typed column per inferred field. Nested values stay VARIANT.

    Columns are named by ``column_names``. If no columns would remain, keep an empty ``document``.
    """
    passthrough_cols = documents.drop("document").columns
    types = dict(sorted(fields.select("field", "inferred_type").collect()))
    columns = [
        _cast_to_inferred_type(F.col("document")[field], types[field]).alias(name)
        for field, name in zip(types, column_names(list(types), passthrough_cols))
    ]
    empty_document = F.map_filter("document", lambda key, _: key != STORE_KEY).alias(
        "document"
    )
    return documents.select(
        [*map(quoted, passthrough_cols), *columns] or [empty_document]
    )


def column_names(fields: Sequence[str], existing_cols: Sequence[str] = ()) -> list[str]:
    """Map each JSON key to a unique column name. ``field_of`` reverses the mapping.

    Spark column names are case-insensitive. A key is suffixed with '~' and eight hex digits of its
    hash if it collides with ``existing_cols``, or if it collides with another key and is not itself
    lowercase. Keys that are empty or already end in such a suffix are also suffixed.
    """
    name_counts = Counter(map(_casefold_name, fields))
    reserved = {"", *map(_casefold_name, existing_cols)}

    def to_column_name(field: str) -> str:
        casefolded = _casefold_name(field)
        if (
            casefolded in reserved
            or _SUFFIX.search(field)
            or name_counts[casefolded] > 1
            and field != casefolded
        ):
            return f"{field}~{hashlib.sha256(field.encode()).hexdigest()[:8]}"
        return field

    return list(map(to_column_name, fields))


def field_of(column_name: str) -> str:
    return _SUFFIX.sub("", column_name)


def unpivot_fields(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot inferred ``columns`` to one row per non-null value, with its key and column type."""
    types = dict(df.dtypes)

    def to_value_struct(name: str) -> Column:
        value, null = F.col(quoted(name)), F.lit(None)
        if types[name] == "variant":
            nested_type = F.when(json_values.is_object(value), "struct").otherwise(
                "array"
            )
            parts = [nested_type, null, null, null, F.to_json(value)]
        elif types[name] == "string":
            parts = [F.lit("string"), null, null, value, null]
        elif types[name] == "boolean":
            parts = [F.lit("boolean"), null, value, null, null]
        else:
            parts = [
                F.lit(types[name].replace("bigint", "long")),
                value,
                null,
                null,
                null,
            ]
        return F.when(
            value.isNotNull(),
            F.struct(F.lit(field_of(name)), *parts).cast(_VALUE_SCHEMA),
        )

    values = F.array(*map(to_value_struct, columns)).cast(f"array<{_VALUE_SCHEMA}>")
    return df.select(*passthrough_cols, F.inline(F.array_compact(values)))


def _casefold_name(name: str) -> str:
    return name.upper().casefold()


def _cast_to_inferred_type(value: Column, inferred_type: str) -> Column:
    if inferred_type == "string":
        return json_values.as_text(value)
    if inferred_type in ("array", "struct"):
        return F.when(~json_values.is_missing(value), value)
    return value.cast(inferred_type)
