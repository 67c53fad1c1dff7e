"""Left joins from a large table to lookup tables. All rows are kept, and null keys never match."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.operators.latest import latest_per_key
from countywise.operators.sizing import broadcast_if_small


def lookup_latest(
    df: DataFrame, lookup: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Left join the latest ``lookup`` row per key, minus ``order_by``. Rows never fan out."""
    latest = latest_per_key(lookup, [key], order_by).drop(*order_by)
    return df.join(broadcast_if_small(latest), key, "left")


def join_normalized(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    normalize: Callable[[Column], Column] = F.upper,
) -> DataFrame:
    """Left join ``lookup`` after normalizing its join key.

    The keys in ``df`` must already be normalized, so only the small side is processed. Keys that
    collide in ``lookup``, such as 'Acre' and 'ACRE', each produce an output row.
    """
    normalized = lookup.withColumn(key, normalize(F.col(key)))
    return df.join(broadcast_if_small(normalized), key, "left")
