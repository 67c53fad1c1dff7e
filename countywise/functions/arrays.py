"""Search helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_index(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based index of the first element matching ``predicate``, or null if none."""
    return F.array_min(
        F.transform(array, lambda element, index: F.when(predicate(element), index))
    )
