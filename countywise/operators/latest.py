"""Deduplicate to one row per key.

These operators use aggregations, so map-side partial aggregation shuffles only one row per task for
a hot key. The ``order_by`` columns together must uniquely identify a key's distinct rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return each key with the ``value_cols`` (default: all) of its latest row, including nulls.

    If ``count_as`` is set, add a column of that name with the key's row count.
    """
    value_cols = value_cols or [name for name in df.columns if name not in keys]
    count_cols = [count_as] if count_as else []
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row"),
        *[F.count("*").alias(name) for name in count_cols],
    )
    output_cols = [name for name in df.columns if name in keys or name in value_cols]
    return latest.select(*keys, "_row.*", *count_cols).select(*output_cols, *count_cols)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key."""
    value_cols = [name for name in df.columns if name not in keys]
    first = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return first.select(*keys, "_row.*").select(*df.columns)
