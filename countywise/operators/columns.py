"""Helpers for validating, renaming and adding columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    df: DataFrame, required: Iterable[str], table: str = "the table"
) -> DataFrame:
    """Return ``df`` if it has all ``required`` columns; otherwise raise, listing its columns."""
    available = df.columns
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks the columns {missing}; it has {available}"
        )
    return df


def rename_columns_strict(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising on a missing column that Spark would silently ignore."""
    return require_columns(df, new_names).withColumnsRenamed(dict(new_names))


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that it is evaluated once per row.

    Catalyst pushes a filter below the projection that defines its input, which duplicates the whole
    expression in the filter. It cannot push the filter below a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
