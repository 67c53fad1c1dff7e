"""Deterministic pseudorandom values derived only from a seed, a label and the row ID.

Spark's ``rand`` depends on partitioning, so its values change when the input is repartitioned or a
task is retried after a shuffle. Values generated with different labels are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(row_id: Column, label: str, seed: int) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{seed}:{label}"), row_id)


def uniform(row_id: Column, label: str, seed: int, low: float, high: float) -> Column:
    """Return a uniformly distributed double between ``low`` and ``high``."""
    fraction = F.shiftrightunsigned(random_bits(row_id, label, seed), 11) / float(2**53)
    return low + fraction * (high - low)


def uniform_integer(
    row_id: Column, label: str, seed: int, low: int, high: Column | int
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return low + F.pmod(random_bits(row_id, label, seed), F.lit(high - low + 1))
