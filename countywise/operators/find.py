"""Query-by-example helpers for filtering rows."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Filter = Column | Mapping[str, object] | None


def build_filter_condition(where: Filter) -> Column:
    """Convert a filter to a condition. A mapping requires null-safe equality on every field."""
    if isinstance(where, Column):
        return where
    predicates = [
        F.col(field).isNull() if value is None else F.col(field) == F.lit(value)
        for field, value in (where or {}).items()
    ]
    return reduce(operator.and_, predicates, F.lit(True))


def find(
    df: DataFrame, where: Filter = None, limit: int = 0, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows matching ``where`` by ``order_by``; 0 returns all matches."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    filtered = df.filter(build_filter_condition(where))
    if not limit:
        return filtered
    return (filtered.orderBy(*order_by) if order_by else filtered).limit(limit)


def find_first(
    df: DataFrame, where: Filter = None, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row matching ``where``, or an empty DataFrame."""
    return find(df, where, 1, order_by)
