"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate a group's non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, _REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)
